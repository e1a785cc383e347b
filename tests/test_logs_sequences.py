import pytest

from corvid.plans import logs, sequences
from tests.sql_check import assert_same


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")


FIVE = ["WARN: Tuesday 4 September 0405", "WARN: Tuesday 4 September 0406",
        "ERROR: Tuesday 4 September 0408", "FATAL: Wednesday 5 September 1632",
        "ERROR: Friday 7 September 1854"]


def test_level_counts_fixture(spark):
    got = {tuple(r) for r in logs.level_counts(_lines(spark, FIVE)).collect()}
    assert got == {("WARN", 2), ("ERROR", 2), ("FATAL", 1)}


def test_salted_equals_plain(spark):
    df = _lines(spark, FIVE * 40 + ["warn: x", "", "no colon", " WARN : y"])
    plain = {tuple(r) for r in logs.level_counts(df).collect()}
    assert {tuple(r) for r in logs.level_salted_counts(df).collect()} == plain
    assert {tuple(r) for r in logs.level_salted_counts(df, salts=3).collect()} == plain


def test_group_sizes(spark):
    df = _lines(spark, FIVE + ["WARN:", "WARN: Tuesday 4 September 0405"])
    sizes = {r.level: (r.size, r.groups) for r in logs.level_group_sizes(df).collect()}
    assert sizes == {"WARN": (4, 3), "ERROR": (2, 3), "FATAL": (1, 3)}


def test_sequence_fixtures(spark):
    df = _lines(spark, [">s1 ab", "ACgt", "aN", ""])
    assert {tuple(r) for r in sequences.base_counts(df).collect()} == {
        ("A", 2), ("C", 1), ("G", 1), ("T", 1), ("N", 1)}
    assert {tuple(r) for r in sequences.symbol_counts(df).collect()} == {
        ("z", 1), ("a", 3), ("b", 1), ("c", 1), ("g", 1), ("t", 1), ("n", 1), ("", 1)}


CASES = {
    "log_level_counts": (logs.log_level_counts_job, logs.LOG_LEVEL_COUNTS_SQL),
    "log_level_salted_counts": (logs.log_level_salted_counts_job, logs.LOG_LEVEL_SALTED_COUNTS_SQL),
    "log_level_dates": (logs.log_level_dates_job, logs.LOG_LEVEL_DATES_SQL),
    "log_level_date_counts": (logs.log_level_date_counts_job, logs.LOG_LEVEL_DATE_COUNTS_SQL),
    "log_level_group_sizes": (logs.log_level_group_sizes_job, logs.LOG_LEVEL_GROUP_SIZES_SQL),
    "log_extract": (logs.log_extract_job, logs.LOG_EXTRACT_SQL),
    "base_counts": (sequences.base_counts_job, sequences.BASE_COUNTS_SQL),
    "symbol_counts": (sequences.symbol_counts_job, sequences.SYMBOL_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root)


def test_log_extract_writes_text(spark, sf001, workdir):
    out = f"{workdir}/extract"
    kept = logs.log_extract_job(spark, sf001, output=out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r.line for r in kept.collect())
