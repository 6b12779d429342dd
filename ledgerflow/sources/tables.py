"""Reading the log tables, as batch DataFrames or as streams.

A topic is stored as Parquet: either one file or a folder of part files that
grows by appends. Tables are read with their declared schema, never inferred,
so that a stream and a batch over the same data have identical columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of table ``name`` below ``base`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_log(spark: SparkSession, path: str, name: str | None = None, stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic stored as Parquet at ``path`` (a file or a folder).

    With ``stream=True`` the result is a streaming DataFrame that picks up new
    part files as they land; ``max_files_per_trigger`` bounds a micro-batch.
    """
    schema = TABLE_SCHEMAS.get(name) if name else None
    if not stream:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    reader = spark.readStream
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder, restricted to that file name.
    parent, fname = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", fname).parquet(parent)


def read_stream_table(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of table ``name`` below ``base``."""
    return read_log(spark, table_path(base, name), name, stream=True,
                    max_files_per_trigger=max_files_per_trigger)
