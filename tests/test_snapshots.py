import datetime as dt

import pytest
from pyspark.sql import functions as F

from corvid.operators.quantiles import approximate_quantiles, exact_quantiles
from corvid.plans import snapshots as S
from tests.sql_check import assert_same

SCHEMA = ("sno bigint, snapshot_date date, country string, state string, state_cleaned string, "
          "confirmed bigint, deaths bigint, recovered bigint")


def _fixture(spark):
    d1, d2 = dt.date(2020, 3, 1), dt.date(2020, 3, 2)
    rows = [(1, d1, "X", "a", "a", 10, 1, 2), (2, d2, "X", "a", "a", 20, 2, 5),
            (3, d2, "X", "b", "b", 7, 0, 1), (4, d2, "X", "b", "b", 8, 0, 1),
            (5, d1, "Y", None, None, 5, 0, 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_two_meanings_of_latest(spark):
    df = _fixture(spark)
    assert sorted(r.sno for r in S.latest_rows(df).collect()) == [2, 3, 4]
    per_region = S.latest_per_region(df).collect()
    assert sorted(r.sno for r in per_region) == [2, 3, 5]
    totals = [tuple(r) for r in S.latest_snapshot_totals(df).collect()]
    assert totals == [("X", 35, 2, 7, 26)]


def test_row_numbers_newest_first(spark):
    got = {r.sno: r.row_number for r in S.region_row_numbers(_fixture(spark)).collect()}
    assert got[2] == 1 and got[1] == 2 and {got[3], got[4]} == {1, 2} and got[5] == 1


def test_confirmed_by_date(spark):
    got = {(r.country, r.snapshot_date.day): r.confirmed for r in S.confirmed_by_date(_fixture(spark)).collect()}
    assert got == {("X", 1): 10, ("X", 2): 35, ("Y", 1): 5}


def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(3_000_000).select((F.col("id") * 7919 % 3_000_000).alias("v"))
        got = {r.probability: r.v for r in exact_quantiles(df, "v").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {p: round(p * 3_000_000) - 1 for p in got} and len(got) == 5


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 3, 3, None, 9, 7, 2, 8, 4, 6]], "v long")
    got = {r.probability: r.v for r in exact_quantiles(df, "v", buckets=3).collect()}
    # ten values 1..9 with 3 twice: ranks ceil(p*10) = 3, 5, 8, 9, 10
    assert got == {0.25: 3.0, 0.5: 4.0, 0.75: 7.0, 0.9: 8.0, 0.95: 9.0}
    empty = spark.createDataFrame([(None,)], "v long")
    assert [r.v for r in exact_quantiles(empty, "v").collect()] == [None] * 5
    assert [r.v for r in approximate_quantiles(empty, "v", relative_error=0.5).collect()] == [None] * 5
    nothing = spark.createDataFrame([], "v long")
    assert [r.v for r in approximate_quantiles(nothing, "v").collect()] == [None] * 5
    assert [r.v for r in exact_quantiles(nothing, "v").collect()] == [None] * 5


@pytest.mark.parametrize("err", [0.9, 0.1, 0.01])
def test_approximate_quantiles_rank_bound(spark, sf001, err):
    df = spark.read.parquet(f"{sf001}/case_snapshots.parquet")
    values = sorted(r.confirmed for r in df.where(F.col("confirmed").isNotNull()).collect())
    n = len(values)
    for r in approximate_quantiles(df, "confirmed", relative_error=err).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.confirmed]
        assert ranks and any(abs(k - r.probability * n) <= err * n for k in ranks)


def test_sort_within_partitions_does_not_shuffle(spark, sf001):
    df = S.snapshot_sort_within_partitions_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    for part in df.rdd.glom().collect():
        keys = [(-r.snapshot_date.toordinal(), r.state_cleaned is not None, r.state_cleaned or "")
                for r in part]
        assert keys == sorted(keys)


def test_latest_rows_do_not_shuffle_the_snapshots(spark, sf001):
    plan = S.snapshot_latest_rows_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


CASES = {
    "latest_snapshot_totals": (S.latest_snapshot_totals_job, S.LATEST_SNAPSHOT_TOTALS_SQL, True),
    "snapshot_latest_rows": (S.snapshot_latest_rows_job, S.SNAPSHOT_LATEST_ROWS_SQL, False),
    "snapshot_region_max_dates": (S.snapshot_region_max_dates_job, S.SNAPSHOT_REGION_MAX_DATES_SQL, False),
    "snapshot_max_date": (S.snapshot_max_date_job, S.SNAPSHOT_MAX_DATE_SQL, False),
    "snapshot_active_counts": (S.snapshot_active_counts_job, S.SNAPSHOT_ACTIVE_COUNTS_SQL, False),
    "snapshot_top_confirmed": (S.snapshot_top_confirmed_job, S.SNAPSHOT_TOP_CONFIRMED_SQL, False),
    "snapshot_country_sorted": (S.snapshot_country_sorted_job, S.SNAPSHOT_COUNTRY_SORTED_SQL, True),
    "snapshot_sort_within_partitions": (S.snapshot_sort_within_partitions_job,
                                        S.SNAPSHOT_SORT_WITHIN_PARTITIONS_SQL, False),
    "snapshot_confirmed_quantiles_exact": (S.snapshot_confirmed_quantiles_exact_job,
                                           S.SNAPSHOT_CONFIRMED_QUANTILES_EXACT_SQL, False),
    "snapshot_describe": (S.snapshot_describe_job, S.SNAPSHOT_DESCRIBE_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, name, folder):
    job, sql, ordered = CASES[name]
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), sql, root, ordered=ordered)


def test_per_region_and_row_numbers_on_tables(spark, odd):
    df = spark.read.parquet(f"{odd}/case_snapshots.parquet")
    maxima = {(r.country, r.state_cleaned): r.snapshot_date for r in S.region_max_dates(df).collect()}
    chosen = S.latest_per_region(df).collect()
    assert len(chosen) == len(maxima)
    assert all(maxima[(r.country, r.state_cleaned)] == r.snapshot_date for r in chosen)
    numbered = S.region_row_numbers(df).collect()
    assert len(numbered) == df.count()
    by_region = {}
    for r in numbered:
        by_region.setdefault((r.country, r.state_cleaned), []).append((r.row_number, r.snapshot_date))
    for rows in by_region.values():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        dates = [d for _, d in rows]
        assert dates == sorted(dates, reverse=True)


def test_spread_row_numbers_with_a_hot_group(spark):
    # One region holds most rows, with many ties on date and NULL keys elsewhere.
    rows = [(i, dt.date(2020, 1, 1 + i % 5), "Hot", None, None, i, 0, 0) for i in range(400)]
    rows += [(1000 + i, dt.date(2020, 2, 1 + i), "Cold", "s", "s", i, 0, 0) for i in range(7)]
    df = spark.createDataFrame(rows, SCHEMA)
    from corvid.operators.windows import spread_row_numbers
    for per_task in (1, 7, 1000):
        got = spread_row_numbers(df, S.REGION, "snapshot_date", "sno", rows_per_task=per_task).collect()
        assert len(got) == len(rows)
        by_region = {}
        for r in got:
            by_region.setdefault(r.country, []).append((r.row_number, r.snapshot_date))
        for items in by_region.values():
            items.sort()
            assert [n for n, _ in items] == list(range(1, len(items) + 1))
            dates = [d for _, d in items]
            assert dates == sorted(dates, reverse=True)


def test_small_regions_are_numbered_after_one_shuffle(spark, sf001):
    numbered = S.snapshot_row_numbers_job(spark, sf001)
    numbered.collect()
    run = numbered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert run.count("Exchange hashpartitioning") == 1


def test_row_numbers_keep_missing_dates_and_repeated_rows(spark):
    from corvid.operators.windows import spread_row_numbers
    days = [dt.date(2020, 1, 3), dt.date(2020, 1, 2), dt.date(2020, 1, 2), dt.date(2020, 1, 1), None, None]
    rows = [(i // 2, day, country, None, state, i, 0, 0) for country, state in (("A", None), (None, "s"), (None, None), ("A", "s"))
            for i, day in enumerate(days)]
    df = spark.createDataFrame([*rows, (9, None, "B", None, None, 0, 0, 0)], SCHEMA)
    for per_task in (2, 5, 6, 1000):
        by_region = {}
        for r in spread_row_numbers(df, S.REGION, "snapshot_date", "sno", rows_per_task=per_task).collect():
            by_region.setdefault((r.country, r.state_cleaned), []).append((r.row_number, r.snapshot_date))
        assert by_region.pop(("B", None)) == [(1, None)] and len(by_region) == 4
        assert all(sorted(found, key=lambda f: f[0]) == list(enumerate(days, 1)) for found in by_region.values())


def test_crosstab_counts_pairs(spark, odd):
    df = spark.read.parquet(f"{odd}/case_snapshots.parquet")
    got = S.state_date_counts(df, "Veloria").collect()
    own = df.where("country = 'Veloria'")
    assert sum(r["count"] for r in got) == own.count()
    assert len(got) == own.select("state", "snapshot_date").distinct().count()
