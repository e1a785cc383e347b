"""Turn raw documents into training sequences, one stage after the other.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables, and returns
what it keeps. All but the last return the columns of ``documents``. ``run`` writes every
stage's result as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import decontamination, jaccard, packing, pii, toxicity
from corvid.session import scratch_path
from corvid.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that are likely toxic."""
    machine = toxicity.fit_from_tables(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    scored = toxicity.score_texts(docs, machine, into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that repeat benchmark questions."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packing.pack(packing.tokenized_pieces(docs, packing.tokenizer_file()))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark documents", drop_contaminated),
    ("mask personal data", mask_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all kept documents of ``root``: token ids, piece by piece, and their places."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
