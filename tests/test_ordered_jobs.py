"""Jobs that depend on the order of rows, against SQL and against plain versions with one huge group."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from corvid.operators.ordered import latest_above, time_sessions
from corvid.operators.substrings import count_substrings
from corvid.plans import activity, logs, records, sequences, snapshots, text, tweets
from corvid.streaming.hashtag_counts import HASHTAG_DAILY_COUNTS_SQL, read_hashtag_counts, start_hashtag_counts
from tests.sql_check import assert_same


def test_sessions_end_after_the_gap_only(spark):
    start = datetime(2024, 3, 31, 1, 30)
    minutes = [0, 30, 60.5, 91, 5000, 5029, 5058.999]
    rows = [(1, None if i % 2 else i, start + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [rows[0], (1, 9, None), (2, 5, start)]
    views = spark.createDataFrame(rows, "user_id long, chapter_id long, viewed_at timestamp_ntz")
    got = sorted(tuple(r) for r in activity.viewing_sessions(views).collect())
    at = [start + timedelta(minutes=m) for m in minutes]
    assert got == [(1, at[0], at[1], 2, 1), (1, at[2], at[2], 1, 1), (1, at[3], at[3], 1, 0), (1, at[4], at[6], 3, 2),
                   (2, start, start, 1, 1)]


def test_one_viewer_with_all_rows_is_ordered_by_slots_only(spark):
    views = spark.range(50_000).select(F.lit(7).alias("k"), F.expr(
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, cast(id % 90000 as decimal(18, 6)))").alias("t"))
    found = time_sessions(views, "k", "t", timedelta(hours=1))
    assert found.select("started_at").distinct().count() == 1
    with pytest.raises(ValueError):
        time_sessions(views, "k", "t", timedelta(0))


def test_the_nearest_value_above_crosses_ranges(spark):
    draw = random.Random(3)
    rows = [(f, n, 1000 * f + n, n if draw.random() < 0.04 else None) for f in range(3) for n in range(300)]
    df = spark.createDataFrame(rows, "f int, n int, id int, v int").repartition(5)
    for span in (1, 7, 1000):
        got = {r.id: r.above for r in latest_above(df, "f", "n", "id", F.col("v"), "above", span).collect()}
        above = None
        for f, n, i, v in rows:
            above = v if v is not None else (None if n == 0 else above)
            assert got[i] == above


def test_log_entries_keep_their_lines_and_reject_impossible_times(spark):
    lines = ["lost", "WARN: Tuesday 4 September 0405", "  at a", " \t", "at b", " error :friday 7 September 1854 : : disk ",
             "INFO: Friday 31 June 1200", "INFO: Friday 30 June 2400", "INFO: Friday 30 June 12001", "DEBUG: Someday 30 June 1200",
             "fatal: monday 1 january 0000:x"]
    df = spark.createDataFrame([(i, "f", i // 2, line) for i, line in enumerate(lines)], "line_id long, source_file string, line_no int, line string")
    got = sorted(tuple(r) for r in logs.event_table(df).collect())
    assert got == [(1, "f", datetime(2024, 9, 4, 4, 5), "WARN", "", ["  at a", "at b"]),
                   (5, "f", datetime(2024, 9, 7, 18, 54), "ERROR", ": disk", lines[6:10]),
                   (10, "f", datetime(2024, 1, 1), "FATAL", "x", [])]
    assert {r.line_id for r in logs.event_table(df, 2023).collect()} == {1, 5, 10}


def _plain_kmers(files, k):
    found = Counter()
    for lines in files:
        sequences_found = [""]
        for line in lines:
            if line.startswith(">"):
                sequences_found.append("")
            else:
                sequences_found[-1] += line.strip(" \t\r").upper()
        for bases in sequences_found:
            found.update(p for i in range(len(bases) - k + 1) if set(p := bases[i:i + k]) <= set("ACGT"))
    return found


def test_substrings_run_across_lines_and_ranges_but_not_records(spark):
    example = [">r", "ACg", "TAC", ">s", "ANACG"]
    draw = random.Random(5)
    long = ["".join(draw.choice("acgtACGTN") for _ in range(draw.choice([0, 1, 2, 30]))) + draw.choice(["", " ", "\r"]) for _ in range(400)]
    long[100], long[101], long[333] = ">x", ">", "> > ACGT"
    df = spark.createDataFrame([(i, f, i, line) for f, lines in (("a", example), ("b", long)) for i, line in enumerate(lines)],
                               "line_id long, source_file string, line_no int, line string")
    assert dict(sequences.kmer_counts(df.where("source_file = 'a'"), 3).collect()) == {"ACG": 2, "CGT": 1, "GTA": 1, "TAC": 1}
    for k, span in ((1, 3), (4, 2), (6, 50), (40, 9)):
        assert dict(sequences.kmer_counts(df, k, span).collect()) == _plain_kmers([example, long], k)


def test_substring_counts_do_not_depend_on_how_they_are_packed():
    text = "ACGTTGCANACGTACGTACGTACGTACGTACGTACGTACGTACGTAC"
    for k in (2, 31, 32):
        want = Counter(p for i in range(len(text) - k + 1) if "N" not in (p := text[i:i + k]))
        assert count_substrings([text], k, "ACGT") == want


def test_case_trend_with_missing_days_and_corrections(spark):
    rows = [("A", "x", "2024-01-01", 10), ("A", "x", "2024-01-01", 12), ("A", "y", "2024-01-02", 5), ("A", "x", "2024-01-08", 9),
            ("A", None, "2024-01-03", 99), ("A", "y", "2024-01-09", None), ("A", "x", "2024-01-20", 9)]
    df = spark.createDataFrame(rows, "country string, state_cleaned string, d string, confirmed long").withColumn("snapshot_date", F.to_date("d"))
    got = [(r.snapshot_date.day, r.confirmed, r.new_confirmed, r.new_7_days) for r in snapshots.case_trend(df).orderBy("snapshot_date").collect()]
    assert got == [(1, 12, 12, 12), (2, 17, 5, 17), (8, 14, -3, 2), (20, 14, 0, 0)]


def test_counted_and_rejected_records_add_up(spark, odd, workdir):
    counted = records.site_busy_hours_job(spark, odd, rejects=f"{workdir}/rejects").agg(F.sum("records")).first()[0]
    rejected = spark.read.parquet(f"{workdir}/rejects")
    assert {r.rejected for r in rejected.select("rejected").distinct().collect()} == {"cell id", "event time"}
    assert counted + rejected.count() == spark.read.parquet(f"{odd}/cell_records.parquet").count()


def test_hashtags_in_any_order_with_repeats_and_restarts(spark, odd, workdir):
    table = spark.read.parquet(f"{odd}/tweets.parquet")
    for wave, share in enumerate([2, 0, 1, 1]):
        table.where(F.pmod(F.xxhash64("tweet_id", "text"), F.lit(3)) == share).write.mode("append").parquet(f"{workdir}/in")
        query = start_hashtag_counts(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/state", available_now=True, max_files_per_trigger=1 + wave)
        query.awaitTermination()
    assert_same(read_hashtag_counts(spark, f"{workdir}/out"), HASHTAG_DAILY_COUNTS_SQL, odd)
