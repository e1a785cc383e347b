"""Daily hashtag counts that are kept up to date while tweets arrive.

The stream's state holds every (day, hashtag, tweet) once, so repeated and late deliveries never count
twice, however late they are. Each batch appends the counts that it changed, in a folder of its own that a
rerun of the same batch replaces. As counts only grow, the current count is the greatest one written.
State lives in RocksDB on the executors, not in memory, unless the session names another store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TWEET_SCHEMA = "tweet_id BIGINT, created_at TIMESTAMP_NTZ, country STRING, location STRING, text STRING"
COUNTS_SCHEMA = "day DATE, hashtag STRING, tweets BIGINT, batch BIGINT"

# A '#' at the start or after white space, then letters, digits and underscores.
_HASHTAG = r"(?<![^ \t\n\r])#([\p{L}0-9_]+)"
_STORE = "spark.sql.streaming.stateStore.providerClass"


def hashtag_uses(tweets: DataFrame) -> DataFrame:
    """(day, hashtag, tweet_id) for each hashtag in a tweet, in lower case; tweets without time or text give none."""
    tags = F.regexp_extract_all("text", F.lit(_HASHTAG), F.lit(1))
    return tweets.where(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("day"), F.explode(F.transform(tags, F.lower)).alias("hashtag"), "tweet_id")


def start_hashtag_counts(spark: SparkSession, source: str, output: str, checkpoint: str, source_format: str = "parquet",
                         available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` counts what has arrived and then stops. A restart with the same
    ``checkpoint`` goes on where the last run left off."""
    if not spark.conf.get(_STORE, "").strip() or spark.conf.get(_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.format(source_format).schema(TWEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = (hashtag_uses(reader.load(source)).dropDuplicates(["day", "hashtag", "tweet_id"])
              .groupBy("day", "hashtag").agg(F.count("*").alias("tweets")))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hashtag_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current number of distinct tweets per day and hashtag."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(output).groupBy("day", "hashtag").agg(F.max("tweets").alias("tweets"))


HASHTAG_DAILY_COUNTS_SQL = r"""
WITH t AS (
  SELECT CAST(created_at AS DATE) AS day, tweet_id, lower(unnest(regexp_extract_all(text, '(^|[ \t\n\r])#([\p{L}0-9_]+)', 2))) AS hashtag
  FROM tweets WHERE created_at IS NOT NULL)
SELECT day, hashtag, count(DISTINCT tweet_id) AS tweets FROM t GROUP BY day, hashtag
"""
