"""Continuous extraction of marked log lines with Structured Streaming.

New files in the source folder are read as they arrive; the kept lines are
appended to a text folder. The file sink records each committed batch in its
metadata log and the checkpoint records the files already read, so after a
stop (or a lost executor) the query resumes where it left off and no line is
written twice or lost. Readers of the output should go through Spark, which
honours the sink's metadata log.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_MARKER = "AUDIT-7Q"

LOG_LINE_SCHEMA = "line_id BIGINT, source_file STRING, line_no INT, line STRING"


def start_log_extract(spark: SparkSession, source: str, output: str, checkpoint: str,
                      marker: str = DEFAULT_MARKER, source_format: str = "parquet",
                      schema: str = LOG_LINE_SCHEMA, available_now: bool = False,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has arrived and then stops."""
    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source)
    kept = lines.where(F.col("line").contains(marker)).select(F.col("line").alias("value"))
    writer = (kept.writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_extracted(spark: SparkSession, output: str):
    """Lines committed by the stream so far (only files recorded in the sink's log)."""
    return spark.read.text(output, lineSep="\n").select(F.col("value").alias("line"))
