"""Helpers shared by the named jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.config import fresh_dir, partitions_for_paths
from ledgerflow.operators.records import distinct_records
from ledgerflow.sources.tables import read_stream_table, read_table, table_path


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_stream_table(spark, base, name)


def transfers(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """The transfer log with redelivered copies removed; with ``columns``,
    only ``seq`` and those columns (see ``distinct_records``)."""
    return distinct_records(read_table(spark, base, "transfer_log"), list(columns) or None)


def user_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_log")


def stream_partitions(spark: SparkSession, base: str, *names: str) -> int:
    """State and shuffle partitions for a stream over tables ``names``, sized
    from their bytes (a checkpoint keeps the count it started with)."""
    return partitions_for_paths(spark, *[table_path(base, n) for n in names])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the session's work folder."""
    return fresh_dir(spark, job)
