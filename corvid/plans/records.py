"""Network record normalisation: cell ids to eNodeB-cell form, compact times to epoch seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.conversions import (
    DEFAULT_ZONE,
    compact_time_to_epoch,
    decode_cell_id,
    decode_cell_id_strict,
)
from corvid.tables import read_table


def cell_id_conversion(records: DataFrame) -> DataFrame:
    """Each record's cell id beside its eNodeB-cell form (classic converter)."""
    return records.select("record_id", "cell_id",
                          decode_cell_id(F.col("cell_id")).alias("converted_cell_id"))


def cell_id_conversion_strict(records: DataFrame) -> DataFrame:
    """Each record's cell id beside its eNodeB-cell form, NULL when invalid."""
    return records.select("record_id", "cell_id",
                          decode_cell_id_strict(F.col("cell_id")).alias("converted_cell_id"))


def event_epochs(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each record's compact local time beside its epoch seconds in ``zone``."""
    return records.select("record_id", "event_time",
                          compact_time_to_epoch(F.col("event_time"), zone).alias("epoch_seconds"))


def normalize_records(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Both conversions in one projection; no row is dropped for an invalid field."""
    return records.select(
        "record_id",
        decode_cell_id(F.col("cell_id")).alias("converted_cell_id"),
        compact_time_to_epoch(F.col("event_time"), zone).alias("epoch_seconds"),
        "bytes_down",
    )


def with_rejection(records: DataFrame) -> DataFrame:
    """``records`` with ``rejected``: why a record has no site or time ('cell id', 'event time'), or NULL if it has both."""
    return records.withColumn("rejected", F.when(decode_cell_id_strict(F.col("cell_id")).isNull(), "cell id").when(
        compact_time_to_epoch(F.col("event_time"), "UTC").isNull(), "event time"))


def site_busy_hours(records: DataFrame) -> DataFrame:
    """Per site and day: records, bytes, and the hour with the most bytes, the earliest on a tie.

    ``records`` must hold usable records only (see ``with_rejection``). Days and hours are those written in the
    event time; NULL bytes count as 0. Each hour is summed first, so a busy site sends one row per hour and task.
    """
    time = F.col("event_time")
    hours = records.groupBy(
        F.floor(F.col("cell_id").cast("bigint") / 256).alias("site"), F.to_date(F.substring(time, 1, 8), "yyyyMMdd").alias("day"),
        F.substring(time, 9, 2).cast("int").alias("hour")).agg(F.count("*").alias("records"), F.sum(F.coalesce("bytes_down", F.lit(0))).alias("bytes"))
    best = F.max(F.struct("bytes", (-F.col("hour")).alias("earliest")))
    return hours.groupBy("site", "day").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"), best.alias("best")).select(
        "site", "day", "records", "bytes", (-F.col("best.earliest")).alias("busy_hour"), F.col("best.bytes").alias("busy_hour_bytes"))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_records")


def cell_id_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Cell-id conversion of the network records in a table folder."""
    return cell_id_conversion(_records(spark, root))


def cell_id_conversion_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Strict cell-id conversion of the network records."""
    return cell_id_conversion_strict(_records(spark, root))


def compact_time_to_epoch_job(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Epoch seconds of the records' compact local times in ``zone``."""
    return event_epochs(_records(spark, root), zone)


def cell_record_normalize_job(spark: SparkSession, root: str, output: str | None = None,
                              zone: str = DEFAULT_ZONE) -> DataFrame:
    """Normalised records; with ``output``, the rows are also written there as Parquet,
    replacing an earlier run's output."""
    normalized = normalize_records(_records(spark, root), zone)
    if output:
        normalized.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return normalized


def site_busy_hours_job(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Busiest hours per site and day; with ``rejects``, records that do not count are written there with the reason."""
    judged = with_rejection(_records(spark, root))
    if rejects:
        judged.where(F.col("rejected").isNotNull()).write.mode("overwrite").parquet(rejects)
    return site_busy_hours(judged.where(F.col("rejected").isNull()))


# ---------------------------------------------------------------- SQL statements of the results
# Strict ids and compact times can be stated directly; the classic-converter id
# conversion is checked against the same arithmetic written out below.

CELL_ID_CONVERSION_STRICT_SQL = """
SELECT record_id, cell_id,
       CASE WHEN regexp_full_match(cell_id, '[0-9]{1,10}') AND CAST(cell_id AS BIGINT) < 4294967296
            THEN CAST(CAST(cell_id AS BIGINT) // 256 AS VARCHAR) || '-' || CAST(CAST(cell_id AS BIGINT) % 256 AS VARCHAR)
       END AS converted_cell_id
FROM cell_records
"""

_EPOCH_SQL = ("CASE WHEN regexp_full_match(event_time, '[0-9]{14}') THEN "
              "CAST(epoch(try_strptime(event_time, '%Y%m%d%H%M%S')) AS BIGINT) - 19800 END")

COMPACT_TIME_TO_EPOCH_SQL = f"SELECT record_id, event_time, {_EPOCH_SQL} AS epoch_seconds FROM cell_records"

_CELL_SQL = """
WITH p AS (
  SELECT record_id, cell_id, bytes_down, event_time,
         starts_with(ltrim(cell_id, ' '), '-') AS neg,
         ltrim(regexp_extract(ltrim(cell_id, ' '), '^-?([0-9]*)', 1), '0') AS d
  FROM cell_records),
v AS (
  SELECT *, CASE WHEN length(d) > 20 OR (length(d) = 20 AND d > '18446744073709551615')
                 THEN CAST('18446744073709551615' AS UHUGEINT)
                 WHEN d = '' THEN CAST(0 AS UHUGEINT) ELSE CAST(d AS UHUGEINT) END AS m
  FROM p),
u AS (
  SELECT *, CASE WHEN NOT neg OR m = 0 THEN m
                 WHEN m >= CAST('9223372036854775808' AS UHUGEINT) THEN CAST('18446744073709551615' AS UHUGEINT)
                 ELSE CAST('18446744073709551616' AS UHUGEINT) - m END AS w
  FROM v),
h AS (
  SELECT *, left(lpad(CASE WHEN w = 0 THEN '0' ELSE upper(ltrim(hex(w), '0')) END, 8, '0'), 8) AS h8 FROM u)
"""

CELL_ID_CONVERSION_SQL = _CELL_SQL + """
SELECT record_id, cell_id,
       CASE WHEN cell_id IS NULL OR trim(cell_id, ' ') = '' THEN ''
            ELSE CAST(CAST(('0x' || substr(h8, 1, 6)) AS BIGINT) AS VARCHAR) || '-' ||
                 CAST(CAST(('0x' || substr(h8, 7, 2)) AS BIGINT) AS VARCHAR) END AS converted_cell_id
FROM h
"""

CELL_RECORD_NORMALIZE_SQL = _CELL_SQL + f"""
SELECT record_id,
       CASE WHEN cell_id IS NULL OR trim(cell_id, ' ') = '' THEN ''
            ELSE CAST(CAST(('0x' || substr(h8, 1, 6)) AS BIGINT) AS VARCHAR) || '-' ||
                 CAST(CAST(('0x' || substr(h8, 7, 2)) AS BIGINT) AS VARCHAR) END AS converted_cell_id,
       {_EPOCH_SQL} AS epoch_seconds, bytes_down
FROM h
"""

SITE_BUSY_HOURS_SQL = """
WITH r AS (
  SELECT CAST(cell_id AS BIGINT) // 256 AS site, try_strptime(event_time, '%Y%m%d%H%M%S') AS moment, coalesce(bytes_down, 0) AS bytes
  FROM cell_records WHERE regexp_full_match(cell_id, '[0-9]{1,10}') AND CAST(cell_id AS BIGINT) < 4294967296
    AND regexp_full_match(event_time, '[0-9]{14}') AND try_strptime(event_time, '%Y%m%d%H%M%S') IS NOT NULL),
h AS (SELECT site, CAST(moment AS DATE) AS day, hour(moment) AS hour, count(*) AS records, CAST(sum(bytes) AS BIGINT) AS bytes FROM r GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY site, day ORDER BY bytes DESC, hour) AS place FROM h)
SELECT site, day, CAST(sum(records) AS BIGINT) AS records, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(max(hour) FILTER (place = 1) AS INTEGER) AS busy_hour, max(bytes) FILTER (place = 1) AS busy_hour_bytes
FROM b GROUP BY site, day
"""
