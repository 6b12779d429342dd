"""Intermediate tables in the shared work folder.

Writing a step's result cuts its lineage (a lost executor costs one task, not
the whole job) and gives Spark true sizes, so that it broadcasts what is small
and splits what is skewed in the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.config import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back."""
    path = fresh_dir(df.sparkSession, f"llm/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")
