"""Session helpers shared by the stand-alone jobs and the library."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings applied when the submitter has not chosen its own. Scan splits of
# 256 MB keep a task's input well inside executor memory; adaptive execution
# coalesces shuffle partitions toward 128 MB and splits skewed join partitions.
# The shuffle partition count is an upper bound that adaptive execution
# reduces, sized for hundreds of terabytes; small runs should lower it.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8192",
}


def build_session(app_name: str = "corvid", master: str | None = None) -> SparkSession:
    """Return the active session or start one with settings suited to these jobs.

    Settings given to spark-submit win; ``SCALE_DEFAULTS`` fill the gaps. On a
    cluster the master and memory come from spark-submit; ``master`` is only
    for local runs, which also get a shuffle partition count matching the cores.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    conf = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    if master and master.startswith("local") and not conf.contains("spark.sql.shuffle.partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism * 2))
    return spark


def ship_by_value(module) -> None:
    """Send ``module``'s functions to Python workers by value, not by import path.

    Executor-side code (``mapInPandas`` bodies and their helpers) then runs even
    where this package is not installed on the executors. Installing it there,
    or passing it with ``--py-files``, works as well.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)


def _on_one_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). When neither is set, a session that runs on one
    machine gets a folder of its own; on a cluster this raises, because
    executors would not see each other's files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and _on_one_machine(spark):
        root = tempfile.mkdtemp(prefix="corvid-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def materialize(df):
    """Write a small, reused intermediate result as a table in the shared checkpoint folder.

    The result is computed once by the write, its lineage is cut (a lost
    executor rereads the files instead of recomputing the scan) and every later
    use reads the files. An eager ``checkpoint()`` would compute it twice, once
    to count and once to save. On a cluster without a checkpoint folder this raises,
    as callers rely on the rows staying as they were written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint root for one run's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/corvid-{label}-{uuid.uuid4().hex}"

