"""Snapshot analytics over cumulative daily counts per country and region.

A region is a (country, state_cleaned) pair compared exactly. "Latest" has two
meanings, kept apart on purpose:

* latest rows: every row on its region's greatest date, ties included; regions
  with a NULL key drop out (``rows_at_group_max``);
* latest per region: exactly one newest row per region, NULL keys forming
  regions of their own (``first_row_per_group``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.quantiles import (
    DEFAULT_PROBABILITIES,
    approximate_quantiles,
    exact_quantiles,
)
from corvid.operators.windows import (
    first_row_per_group,
    group_max,
    net_of,
    rows_at_group_max,
    spread_row_numbers,
)
from corvid.tables import read_table

REGION = ["country", "state_cleaned"]

# Declared layout of snapshot CSV files.
SNAPSHOT_SCHEMA = ("sno BIGINT, snapshot_date DATE, country STRING, state STRING, "
                   "state_cleaned STRING, confirmed BIGINT, deaths BIGINT, recovered BIGINT")

DEFAULT_COUNTRY = "Veloria"


def active_cases(df: DataFrame) -> F.Column:
    """confirmed - recovered - deaths; NULL when any is NULL."""
    return net_of(F.col("confirmed"), F.col("recovered"), F.col("deaths"))


def latest_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows on their region's latest date, ties kept, NULL regions dropped."""
    return rows_at_group_max(snapshots, REGION, "snapshot_date")


def latest_snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """Per country: sums of confirmed, deaths, recovered and active over its regions' latest rows."""
    latest = latest_rows(snapshots).select(
        "country", "confirmed", "deaths", "recovered", active_cases(snapshots).alias("active"))
    return (
        latest.groupBy("country").agg(
            F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"),
            F.sum("recovered").alias("recovered"), F.sum("active").alias("active"))
        .orderBy(F.desc_nulls_last("active"), F.asc("country"))
    )


def latest_per_region(snapshots: DataFrame) -> DataFrame:
    """One newest snapshot row per region, NULL regions included."""
    return first_row_per_group(snapshots, REGION, "snapshot_date", "sno")


def region_row_numbers(snapshots: DataFrame) -> DataFrame:
    """Rows numbered newest first within each region, spread so no region sorts in one task."""
    return spread_row_numbers(snapshots, REGION, "snapshot_date", "sno")


def region_max_dates(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot date per region."""
    return group_max(snapshots, REGION, "snapshot_date")


def max_date(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot date of the whole table."""
    return snapshots.agg(F.max("snapshot_date").alias("max_date"))


def active_counts(snapshots: DataFrame) -> DataFrame:
    """Active cases of every snapshot row, keyed by ``sno``."""
    return snapshots.select("sno", active_cases(snapshots).alias("active"))


def state_date_counts(snapshots: DataFrame, country: str = DEFAULT_COUNTRY,
                      state_col: str = "state") -> DataFrame:
    """Rows per (region name as reported, date) of one country; a pair without rows is absent."""
    return (snapshots.where(F.col("country") == country)
            .groupBy(state_col, "snapshot_date").agg(F.count(F.lit(1)).alias("count")))


def confirmed_by_date(snapshots: DataFrame) -> DataFrame:
    """Sum of confirmed per country and date."""
    return snapshots.groupBy("country", "snapshot_date").agg(F.sum("confirmed").alias("confirmed"))


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max per column, from one aggregation pass.

    Numeric columns get a mean and standard deviation and their extremes as
    decimal text; text columns get NULL mean and deviation and their extremes in
    code-point order. Date and timestamp columns are skipped unless listed.
    """
    types = dict(df.dtypes)
    if columns is None:
        columns = [c for c, t in df.dtypes if t not in ("date", "timestamp", "timestamp_ntz")]
    aggs, entries = [], []
    for i, name in enumerate(columns):
        c = F.col(name)
        is_num = types[name] in ("tinyint", "smallint", "int", "bigint", "float", "double") \
            or types[name].startswith("decimal")
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if is_num else F.lit(None)).cast("double").alias(f"m{i}"),
            (F.stddev_samp(c) if is_num else F.lit(None)).cast("double").alias(f"s{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
        entries.append(F.struct(F.lit(name).alias("column"), F.col(f"n{i}").alias("count"),
                                F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def top_confirmed(snapshots: DataFrame, threshold: int = 10000, k: int = 10) -> DataFrame:
    """The ``k`` rows with the most confirmed cases above ``threshold`` (a per-task top-k)."""
    return (snapshots.where(F.col("confirmed") > threshold)
            .orderBy(F.desc("confirmed"), F.asc("sno")).limit(k))


def country_sorted(snapshots: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's rows, newest date first, then region name with NULL first."""
    return (snapshots.where(F.col("country") == country)
            .orderBy(F.desc("snapshot_date"), F.asc_nulls_first("state_cleaned"), F.asc("sno")))


def country_sorted_within_partitions(snapshots: DataFrame,
                                     country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The same order inside each partition only: no shuffle, no order across partitions."""
    return (snapshots.where(F.col("country") == country)
            .sortWithinPartitions(F.desc("snapshot_date"), F.asc_nulls_first("state_cleaned")))


# ---------------------------------------------------------------- table-folder jobs


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_snapshots")


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot CSV files with a header, read with the declared snapshot schema."""
    from corvid.sources.files import read_csv_declared
    return read_csv_declared(spark, path, SNAPSHOT_SCHEMA)


def latest_snapshot_totals_job(spark: SparkSession, root: str,
                               csv_path: str | None = None) -> DataFrame:
    """Country totals of a table folder, or of snapshot CSV files with a header at ``csv_path``."""
    snaps = read_snapshot_csv(spark, csv_path) if csv_path else _snapshots(spark, root)
    return latest_snapshot_totals(snaps)


def snapshot_latest_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows on their region's latest date."""
    return latest_rows(_snapshots(spark, root))


def snapshot_latest_per_region_job(spark: SparkSession, root: str) -> DataFrame:
    """One newest snapshot row per region."""
    return latest_per_region(_snapshots(spark, root))


def snapshot_row_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows numbered newest first within each region."""
    return region_row_numbers(_snapshots(spark, root))


def snapshot_region_max_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot date per region."""
    return region_max_dates(_snapshots(spark, root))


def snapshot_max_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest snapshot date of the table."""
    return max_date(_snapshots(spark, root))


def snapshot_active_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Active cases of every snapshot row."""
    return active_counts(_snapshots(spark, root))


def snapshot_state_date_crosstab_job(spark: SparkSession, root: str,
                                     country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Row counts per (region name, date) within one country."""
    return state_date_counts(_snapshots(spark, root), country)


def snapshot_confirmed_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases per country and date, one row for each pair."""
    return confirmed_by_date(_snapshots(spark, root))


def snapshot_describe_job(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, stddev, min and max of every snapshot column but the date."""
    return describe_columns(_snapshots(spark, root))


def snapshot_top_confirmed_job(spark: SparkSession, root: str, threshold: int = 10000) -> DataFrame:
    """The ten snapshot rows with the most confirmed cases above ``threshold``."""
    return top_confirmed(_snapshots(spark, root), threshold)


def snapshot_country_sorted_job(spark: SparkSession, root: str,
                                country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's snapshots, newest first, then by region name."""
    return country_sorted(_snapshots(spark, root), country)


def snapshot_sort_within_partitions_job(spark: SparkSession, root: str,
                                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's snapshots sorted inside each partition only."""
    return country_sorted_within_partitions(_snapshots(spark, root), country)


def snapshot_confirmed_quantiles_job(spark: SparkSession, root: str,
                                     relative_error: float = 0.9) -> DataFrame:
    """Confirmed-case quantiles within ``relative_error`` of rank."""
    return approximate_quantiles(_snapshots(spark, root), "confirmed", DEFAULT_PROBABILITIES,
                                 relative_error)


def snapshot_confirmed_quantiles_exact_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact confirmed-case quantiles (rank ceil(p*N))."""
    return exact_quantiles(_snapshots(spark, root), "confirmed", DEFAULT_PROBABILITIES)


def case_trend(snapshots: DataFrame) -> DataFrame:
    """Each country's running total, new cases and new cases of seven days, on dates with a report.

    A region's total on a date is the greatest that it reports there; regions without a name and rows without a number
    drop out. New cases are the difference to the region's previous report, negative after a correction. A region
    that does not report keeps its total. Days without a report add nothing to the seven days.
    """
    totals = (snapshots.where(F.col("state_cleaned").isNotNull() & F.col("confirmed").isNotNull())
              .groupBy(*REGION, "snapshot_date").agg(F.max("confirmed").alias("total")))
    before = F.lag("total", 1, 0).over(Window.partitionBy(*REGION).orderBy("snapshot_date"))
    daily = (totals.withColumn("new", F.col("total") - before)
             .groupBy("country", "snapshot_date").agg(F.sum("new").alias("new_confirmed")))
    days = Window.partitionBy("country").orderBy(F.unix_date("snapshot_date"))
    return daily.select(
        "country", "snapshot_date", F.sum("new_confirmed").over(days.rangeBetween(Window.unboundedPreceding, 0)).alias("confirmed"),
        "new_confirmed", F.sum("new_confirmed").over(days.rangeBetween(-6, 0)).alias("new_7_days"))


def country_case_trend_job(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Daily trend of each country in a table folder, or in snapshot CSV files with a header at ``csv_path``."""
    return case_trend(read_snapshot_csv(spark, csv_path) if csv_path else _snapshots(spark, root))


# ---------------------------------------------------------------- SQL statements of the results

_LATEST_ROWS_CTE = """
m AS (SELECT country, state_cleaned, max(snapshot_date) AS d FROM case_snapshots GROUP BY 1, 2),
l AS (SELECT s.* FROM case_snapshots s JOIN m
      ON s.country = m.country AND s.state_cleaned = m.state_cleaned AND s.snapshot_date = m.d)
"""

LATEST_SNAPSHOT_TOTALS_SQL = "WITH " + _LATEST_ROWS_CTE + """
SELECT country, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(confirmed - recovered - deaths) AS BIGINT) AS active
FROM l GROUP BY country ORDER BY active DESC NULLS LAST, country
"""

SNAPSHOT_LATEST_ROWS_SQL = "WITH " + _LATEST_ROWS_CTE + "SELECT * FROM l"

SNAPSHOT_REGION_MAX_DATES_SQL = """
SELECT country, state_cleaned, max(snapshot_date) AS snapshot_date FROM case_snapshots GROUP BY 1, 2
"""

SNAPSHOT_MAX_DATE_SQL = "SELECT max(snapshot_date) AS max_date FROM case_snapshots"

SNAPSHOT_ACTIVE_COUNTS_SQL = """
SELECT sno, CAST(confirmed - recovered - deaths AS BIGINT) AS active FROM case_snapshots
"""

SNAPSHOT_STATE_DATE_CROSSTAB_SQL = """
SELECT state, snapshot_date, count(*) AS count FROM case_snapshots WHERE country = 'Veloria' GROUP BY 1, 2
"""

SNAPSHOT_CONFIRMED_PIVOT_SQL = """
SELECT country, snapshot_date, CAST(sum(confirmed) AS BIGINT) AS confirmed FROM case_snapshots GROUP BY 1, 2
"""

SNAPSHOT_TOP_CONFIRMED_SQL = """
SELECT * FROM case_snapshots WHERE confirmed > 10000 ORDER BY confirmed DESC, sno LIMIT 10
"""

SNAPSHOT_COUNTRY_SORTED_SQL = """
SELECT * FROM case_snapshots WHERE country = 'Veloria'
ORDER BY snapshot_date DESC, state_cleaned ASC NULLS FIRST, sno
"""

SNAPSHOT_SORT_WITHIN_PARTITIONS_SQL = "SELECT * FROM case_snapshots WHERE country = 'Veloria'"

SNAPSHOT_CONFIRMED_QUANTILES_EXACT_SQL = """
WITH s AS (SELECT confirmed, row_number() OVER (ORDER BY confirmed) AS r, count(*) OVER () AS n
           FROM case_snapshots WHERE confirmed IS NOT NULL),
p AS (SELECT unnest([0.25, 0.5, 0.75, 0.9, 0.95]) AS probability)
SELECT CAST(p.probability AS DOUBLE) AS probability, CAST(s.confirmed AS DOUBLE) AS confirmed
FROM p LEFT JOIN s ON s.r = ceil(p.probability * s.n)
"""


def _describe_sql() -> str:
    parts = []
    for name in ("sno", "country", "state", "state_cleaned", "confirmed", "deaths", "recovered"):
        numeric = name in ("sno", "confirmed", "deaths", "recovered")
        mean = f"CAST(avg({name}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        std = f"CAST(stddev_samp({name}) AS DOUBLE)" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(f"SELECT '{name}' AS \"column\", count({name}) AS count, {mean} AS mean, "
                     f"{std} AS stddev, CAST(min({name}) AS VARCHAR) AS min, "
                     f"CAST(max({name}) AS VARCHAR) AS max FROM case_snapshots")
    return "\nUNION ALL\n".join(parts)


SNAPSHOT_DESCRIBE_SQL = _describe_sql()

COUNTRY_CASE_TREND_SQL = """
WITH t AS (
  SELECT country, state_cleaned, snapshot_date, max(confirmed) AS total FROM case_snapshots
  WHERE state_cleaned IS NOT NULL AND confirmed IS NOT NULL GROUP BY ALL),
n AS (SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY country, state_cleaned ORDER BY snapshot_date) AS new FROM t),
d AS (SELECT country, snapshot_date, CAST(sum(new) AS BIGINT) AS new_confirmed FROM n GROUP BY ALL)
SELECT country, snapshot_date, CAST(sum(new_confirmed) OVER (PARTITION BY country ORDER BY snapshot_date) AS BIGINT) AS confirmed,
       new_confirmed, (SELECT CAST(sum(e.new_confirmed) AS BIGINT) FROM d e WHERE e.country = d.country
                       AND e.snapshot_date BETWEEN d.snapshot_date - 6 AND d.snapshot_date) AS new_7_days
FROM d
"""
