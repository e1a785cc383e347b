"""Physical-plan properties that matter at scale: pruning, pushdown, join strategy, no Python."""

import contextlib
import io

import pytest

from corvid.plans import logs, records, relational, sequences, snapshots, text


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree(p: str) -> str:
    """The operator tree at the top of a formatted plan (each node once)."""
    return p.split("\n\n")[0]


def _scan_blocks(p: str) -> list[str]:
    return [b for b in p.split("\n\n") if "Scan parquet" in b]


@pytest.mark.parametrize("job", [
    text.tweets_by_country_job, text.lines_containing_word_job, text.keyword_ranking_job,
    snapshots.snapshot_country_sorted_job, snapshots.snapshot_top_confirmed_job])
def test_filters_reach_the_scan(spark, sf001, job):
    blocks = _scan_blocks(plan(job(spark, sf001)))
    assert any("PushedFilters: [IsNotNull" in b or "EqualTo" in b or "GreaterThan" in b
               for b in blocks)


@pytest.mark.parametrize("job", [text.first_lines_job, text.keyword_ranking_job,
                                 snapshots.snapshot_top_confirmed_job])
def test_rankings_are_top_k(spark, sf001, job):
    assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_one_newest_row_is_limited_before_the_shuffle(spark, sf001):
    p = plan(snapshots.snapshot_latest_per_region_job(spark, sf001))
    assert "WindowGroupLimit" in p


def test_latest_rows_broadcast_the_maxima(spark, sf001):
    p = plan(snapshots.snapshot_latest_rows_job(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_region_numbers_are_spread_over_dates_and_buckets(spark, sf001):
    p = plan(snapshots.snapshot_row_numbers_job(spark, sf001))
    bucket_shuffles = [line for line in p.splitlines() if "hashpartitioning(__g" in line]
    assert bucket_shuffles
    # The rows cross the network once: every other shuffle carries counts or offsets.
    wide = [line for line in p.splitlines() if "Exchange" in line and "Input [" in line
            and "recovered" in line]
    assert len(wide) <= 1


@pytest.mark.parametrize("job", [
    text.word_count_job, text.corpus_metrics_job,
    text.token_split_job, logs.log_level_counts_job, logs.log_level_date_counts_job,
    logs.log_level_salted_counts_job, sequences.base_counts_job, sequences.symbol_counts_job,
    records.cell_record_normalize_job, snapshots.latest_snapshot_totals_job,
    snapshots.snapshot_confirmed_quantiles_exact_job, relational.visits_join_full_job])
def test_native_jobs_run_no_python(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "PythonUDF"):
        assert node not in p


def test_counts_aggregate_partially_before_shuffling(spark, sf001):
    for job in (logs.log_level_counts_job, text.word_count_job, sequences.base_counts_job):
        p = plan(job(spark, sf001))
        assert "partial_count" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(logs.log_level_counts_job(spark, sf001))
    assert "ReadSchema: struct<line:string>" in p
    p = plan(records.cell_id_conversion_job(spark, sf001))
    assert "ReadSchema: struct<record_id:bigint,cell_id:string>" in p


def test_group_count_reuses_the_level_shuffle(spark, sf001):
    df = logs.log_level_group_sizes_job(spark, sf001)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_words_are_counted_before_a_large_stop_list_applies(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        optimized = text.keyword_ranking_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 0 < optimized.index("LeftAnti") < optimized.index("Aggregate")
