"""Reading frames against a plain search, snapshot deliveries in any order, and cleaned contacts and log problems."""

import random
from datetime import date, datetime

import pytest

from corvid.operators.reading_frames import AMINO_ACIDS, BASES
from corvid.plans import contacts, deliveries, logs, sequences
from tests.sql_check import assert_same

SEQUENCE_LINES = "line_id long, source_file string, line_no int, line string"


def plain_frames(text, shortest):
    """Every frame of one sequence, found by walking from each ATG; the longest per stop."""
    protein = {a + b + c: AMINO_ACIDS[16 * i + 4 * j + k]
               for i, a in enumerate(BASES) for j, b in enumerate(BASES) for k, c in enumerate(BASES)}
    found = {}
    for strand, own in ("+", text), ("-", text[::-1].translate(str.maketrans("ACGT", "TGCA"))):
        for start in range(len(own)):
            if own[start:start + 3] != "ATG":
                continue
            letters = ""
            for at in range(start, len(own) - 2, 3):
                letter = protein.get(own[at:at + 3])
                if letter is None:
                    break
                if letter == "*":
                    if at + 3 - start >= shortest:
                        first, last = (start + 1, at + 3) if strand == "+" else (len(own) - at - 2, len(own) - start)
                        found.setdefault((strand, at), (strand, first, last, letters))
                    break
                letters += letter
    return set(found.values())


def plain_records(rows):
    """{(file, record): sequence} of lines in order."""
    texts = {}
    current = {}
    for line_id, file, _, line in rows:
        if line.startswith(">") or file not in current:
            current[file] = line_id
            texts[file, line_id] = ""
        if not line.startswith(">"):
            texts[file, current[file]] += line.strip(" \t\r").upper()
    return texts


def test_the_worked_frames(spark):
    lines = spark.createDataFrame([(1, "f", 1, ">x"), (2, "f", 2, "CCATGAA"), (3, "f", 3, "ATAGC"),
                                   (4, "f", 4, ">its reverse complement"), (5, "f", 5, "GCTATTTCATGG")], SEQUENCE_LINES)
    for span in (1, 100):
        got = sorted(tuple(r) for r in sequences.open_reading_frames(lines, 9, span).collect())
        assert got == [(1, "+", 3, 11, "f", "MK"), (4, "-", 2, 10, "f", "MK")]


@pytest.mark.parametrize("span", [1, 3, 40, 1000])
def test_frames_cross_lines_and_ranges_but_not_records(spark, span):
    draw = random.Random(span)
    rows = []
    for file in "abc":
        for n in range(150):
            kind = draw.random()
            line = (f">{n}" if kind < (0.04 if file != "c" else 0) else "" if kind < 0.08 else
                    "".join(draw.choices("ACGTacgtN", [9, 3, 6, 6, 3, 3, 3, 3, 0.3], k=draw.randint(1, 40))) + draw.choice(["", " \r"]))
            rows.append((len(rows), file, n, line))
    # Codons without any stop on either strand, longer than several ranges.
    rows += [(len(rows) + i, "d", i, line) for i, line in enumerate(["AT", "GGCC"] + ["GCCGCC"] * 50 + ["GCTA", "A"])]
    got = sequences.open_reading_frames(spark.createDataFrame(rows, SEQUENCE_LINES).repartition(3), 12, span).collect()
    want = {(record, *frame[:3], file, frame[3]) for (file, record), text in plain_records(rows).items()
            for frame in plain_frames(text, 12)}
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_frames_of_the_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/sequence_lines.parquet").select("line_id", "source_file", "line_no", "line")
            .orderBy("source_file", "line_no", "line_id").collect()]
    want = {(record, *frame[:3], file, frame[3]) for (file, record), text in plain_records(rows).items()
            for frame in plain_frames(text, 75)}
    got = sequences.sequence_open_reading_frames_job(spark, odd).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def _table(spark, rows):
    return spark.createDataFrame(rows, deliveries.SNAPSHOT_SCHEMA)


def test_contacts_are_cleaned_and_merged(spark, workdir):
    rows = [(" Ann  Lee ", 30, " (555) 723-8554 ext. 73"), ("ANN LEE", 200, "5557238554 EXT.7 3"), ("ann lee", 31, "555-723-8554ext.73"),
            ("Bo", -1, "+1234567"), ("Bo", None, "1234567"), ("", 1, "1234567"), (None, 1, "1234567"), ("C", 1, "123456"),
            ("C", 1, "1234567 ext. a"), ("C", 1, None), ("D\n", 1, "1234567\n"), ("E", 150, "1234567 ext.")]
    table = spark.createDataFrame(rows, "name string, age int, phone_number string")
    table.write.parquet(f"{workdir}/contacts.parquet")
    got = contacts.contact_list_cleanup_job(spark, workdir, rejects=f"{workdir}/rejects").collect()
    assert sorted(tuple(r) for r in got if r.age) == [("E", "1234567", "", 150, 1), ("ann lee", "5557238554", "73", 31, 3)]
    assert sorted(r.phone for r in got if r.age is None) == ["+1234567", "1234567"]
    rejected = spark.read.parquet(f"{workdir}/rejects")
    assert rejected.columns == [*table.columns, "rejected"] and rejected.where("rejected is null").count() == 0
    assert sum(r.rows for r in got) + rejected.count() == len(rows)


def test_problems_that_differ_in_numbers_count_together(spark):
    lines = [("a", "WARN: Monday 1 January 0100: retrying task 17"), ("b", "warn: Monday 1 January 0300: retrying task 4802"),
             ("a", "ERROR: Monday 1 January 0100: retrying task 1"), ("a", "INFO: Monday 1 January 0100: task 1"),
             ("a", "FATAL: Monday 1 January 0100"), ("a", " at line 3"), ("a", "WARN: Monday 1 January 0200: retrying task 5")]
    df = spark.createDataFrame([(i, f, i, line) for i, (f, line) in enumerate(lines)], SEQUENCE_LINES)
    one = datetime(2024, 1, 1, 1)
    assert sorted(tuple(r) for r in logs.problem_summary(df).collect()) == [
        ("ERROR", "retrying task #", 1, 1, one, one), ("FATAL", "", 1, 1, one, one),
        ("WARN", "retrying task #", 3, 2, one, datetime(2024, 1, 1, 3))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_against_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(logs.log_problem_summary_job(spark, root), logs.LOG_PROBLEM_SUMMARY_SQL, root)
    assert_same(contacts.contact_list_cleanup_job(spark, root), contacts.CONTACT_LIST_CLEANUP_SQL, root)
