"""A stored table of case snapshots that deliveries of new, late and corrected rows bring up to date.

The table folder holds two Parquet tables. ``rows`` has one folder per load and snapshot date; a load
writes whole dates, those that its delivery touches, and never changes earlier files. ``loads`` lists the
dates of each completed load and is written last, in one file. Readers take every date from the newest load listed for
it, so a load that fails leaves the table as it was, and running it again completes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.plans.snapshots import REGION, SNAPSHOT_SCHEMA
from corvid.sources.files import read_csv_declared

_LOADS = "number BIGINT, load STRING, snapshot_date DATE"
_COLUMNS = [field.split()[0] for field in SNAPSHOT_SCHEMA.split(", ")]


def _newest(df: DataFrame) -> DataFrame:
    """The row with the greatest ``sno`` for each region and date; a NULL region is one of its own."""
    rest = [c for c in _COLUMNS if c not in (*REGION, "snapshot_date")]
    return (df.groupBy(*REGION, "snapshot_date").agg(F.max(F.struct("sno", *(c for c in rest if c != "sno"))).alias("row"))
            .select(*REGION, "snapshot_date", "row.*").select(*_COLUMNS))


def _loads(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_LOADS).parquet(f"{table}/loads")


def read_snapshot_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored snapshots: one row per country, region and date."""
    current = _loads(spark, table).groupBy("snapshot_date").agg(F.max_by("load", "number").alias("load"))
    rows = spark.read.schema(f"{SNAPSHOT_SCHEMA}, load STRING").parquet(f"{table}/rows")
    return rows.join(F.broadcast(current), ["load", "snapshot_date"]).select(*_COLUMNS)


def load_snapshot_delivery(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Load the snapshot CSV files (with a header) at ``delivery`` into the folder ``table`` and return the stored rows.

    Of several rows for one country, region and date, the one with the greatest ``sno`` stays, whole, so neither the
    order of deliveries nor loading one again changes the table. Only dates with delivered rows are written. ``table`` is created
    where it is missing; one load may run on it at a time.
    """
    spark.createDataFrame([], _LOADS).write.mode("ignore").parquet(f"{table}/loads")
    spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("ignore").parquet(f"{table}/rows")
    delivered = read_csv_declared(spark, delivery, SNAPSHOT_SCHEMA)
    dates = delivered.select("snapshot_date").distinct()
    stored = read_snapshot_table(spark, table).join(dates, "snapshot_date", "left_semi")
    load = uuid.uuid4().hex
    # One task per date, or several where a date holds much.
    (_newest(stored.unionByName(delivered)).hint("rebalance", "snapshot_date")
     .write.partitionBy("snapshot_date").parquet(f"{table}/rows/load={load}"))
    number = (_loads(spark, table).agg(F.max("number")).first()[0] or 0) + 1
    (dates.select(F.lit(number).cast("long").alias("number"), F.lit(load).alias("load"), "snapshot_date")
     .coalesce(1).write.mode("append").parquet(f"{table}/loads"))
    return read_snapshot_table(spark, table)


SNAPSHOT_DELIVERY_LOAD_SQL = """
SELECT * FROM case_snapshots
QUALIFY row_number() OVER (PARTITION BY country, state_cleaned, snapshot_date ORDER BY sno DESC) = 1
"""
