"""From raw documents to token ids: the stages of corpus preparation, in order.

Every stage takes what its predecessor kept and returns the columns of the
documents table; the last one adds the encoded text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import without_benchmark
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.pieces import encoded
from ledgerflow.llm.quality import judged
from ledgerflow.llm.repeated_passages import without_repeated_passages
from ledgerflow.llm.store import documents, saved


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judged(docs).where("kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    dropped = saved(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def said_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that earlier ones have."""
    return without_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece ids, and whether these decode to the same text."""
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded(docs).withColumn("exact", exact).drop("decoded")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", said_once),
    ("benchmark overlaps", not_in_benchmark),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
