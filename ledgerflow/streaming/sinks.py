"""Sinks with exactly-once visibility on plain files.

``BatchLog`` is a table written one micro-batch at a time: batch ``N`` goes to
``<dir>/batch_id=N`` with overwrite, so a retried batch replaces its own
earlier attempt, and readers only see folders whose write committed (the
``_SUCCESS`` marker written last by the committer). Everything one micro-batch
produced becomes visible together: the two legs of a transfer, or all
updates of one increment. A table keyed by some columns is the latest row
per key across committed batches, the file counterpart of a compacted topic.

A long-running log is compacted by ``BatchLog.compact``: the latest row per
key up to some batch is written once as ``compacted_upto=N``, and readers then
read that folder plus the batches after it. Older folders are left in place
(they stay valid history) and are simply no longer read.

``publish_snapshot`` replaces a whole table atomically: the new version is
written to a fresh folder and then named by a new pointer file, so a reader
sees either the old version or the new one, never a mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole: it is written under a
    temporary name and renamed to ``path``, which must not exist yet."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def _pointers(spark: SparkSession, table_dir: str) -> list[str]:
    """Published version pointers of a snapshot table, oldest first."""
    d = f"{table_dir.rstrip('/')}/_versions"
    if not _exists(spark, d):
        return []
    fs, p = _fs(spark, d)
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(n for n in names if n.endswith(".ptr"))


class BatchLog:
    """A folder of committed micro-batch outputs (see module docstring)."""

    def __init__(self, path: str, schema: T.StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def _listing(self, spark: SparkSession) -> tuple[dict[int, str], dict[int, str]]:
        """Committed batch folders and compacted folders by batch number. A
        listing of the table's metadata: one entry per micro-batch."""
        batches: dict[int, str] = {}
        compacted: dict[int, str] = {}
        if not _exists(spark, self.path):
            return batches, compacted
        fs, p = _fs(spark, self.path)
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not st.isDirectory() or not fs.exists(jpath(st.getPath(), "_SUCCESS")):
                continue
            if name.startswith("batch_id="):
                batches[int(name.split("=", 1)[1])] = st.getPath().toString()
            elif name.startswith("compacted_upto="):
                compacted[int(name.split("=", 1)[1])] = st.getPath().toString()
        return batches, compacted

    def committed(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """Folders to read: the newest usable compaction, then later batches;
        with ``before``, only batches numbered below it."""
        batches, compacted = self._listing(spark)
        limit = before if before is not None else max(batches, default=-1) + 1
        usable = [n for n in compacted if n < limit]
        base = max(usable) if usable else -1
        out = [compacted[base]] if usable else []
        return out + [batches[n] for n in sorted(batches) if base < n < limit]

    def compact(self, spark: SparkSession, key: list[str], order: list[str] = (),
                schema: T.StructType | None = None) -> str | None:
        """Write the latest row per key over all committed batches as one
        folder; later reads start from it."""
        batches, _ = self._listing(spark)
        if not batches:
            return None
        upto = max(batches)
        latest = self.latest(spark, key, order, schema, before=upto + 1)
        out = f"{self.path}/compacted_upto={upto}"
        latest.withColumn("batch_id", F.lit(upto).cast("long")).write.mode("overwrite").parquet(out)
        return out

    def read(self, spark: SparkSession, schema: T.StructType | None = None,
             before: int | None = None) -> DataFrame:
        """Committed rows, with ``batch_id`` (see ``committed``)."""
        paths = self.committed(spark, before)
        schema = schema or self.schema
        if not paths:
            if schema is None:
                raise ValueError(f"no committed batch in {self.path} and no schema given")
            fields = schema.fields + [T.StructField("batch_id", T.LongType())]
            return spark.createDataFrame([], T.StructType(fields))
        def reader():
            # batch_id is a stored column in a compaction and the folder
            # name (a partition column) in a batch.
            return spark.read if schema is None else spark.read.schema(
                T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))

        frames = []
        base = [p for p in paths if "/compacted_upto=" in p]
        batches = [p for p in paths if "/compacted_upto=" not in p]
        if base:
            frames.append(reader().parquet(*base).withColumn("batch_id", F.col("batch_id").cast("long")))
        if batches:
            df = reader().option("basePath", self.path).parquet(*batches)
            frames.append(df.withColumn("batch_id", F.col("batch_id").cast("long")))
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def latest(self, spark: SparkSession, key: Sequence[str], order: Sequence[str] = (),
               schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """Latest row per key: greatest batch id, then greatest ``order``."""
        df = self.read(spark, schema, before)
        cols = [c for c in df.columns if c != "batch_id"]
        pos = F.struct("batch_id", *order)
        return (df.groupBy(*key).agg(F.max_by(F.struct(*cols), pos).alias("_r"))
                .select("_r.*"))


def publish_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and make it
    current atomically: the data goes to a fresh folder, then one new pointer
    file, named to sort after all earlier ones, names it. Returns the folder."""
    spark = df.sparkSession
    d = table_dir.rstrip("/")
    version = f"{d}/v-{uuid.uuid4().hex}"
    df.write.parquet(version)
    existing = _pointers(spark, d)
    n = int(existing[-1].split("-", 1)[0]) + 1 if existing else 0
    _write_text(spark, f"{d}/_versions/{n:020d}-{uuid.uuid4().hex}.ptr", version)
    return version


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a table written by ``publish_snapshot``."""
    ptrs = _pointers(spark, table_dir)
    if not ptrs:
        raise FileNotFoundError(f"no published version in {table_dir}")
    version = _read_text(spark, f"{table_dir.rstrip('/')}/_versions/{ptrs[-1]}")
    return spark.read.parquet(version)


def has_snapshot(spark: SparkSession, table_dir: str) -> bool:
    return bool(_pointers(spark, table_dir))


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
