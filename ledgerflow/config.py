"""Session settings and the shared work folder.

Jobs that persist state (stream checkpoints, sink tables, graph iterations)
write below the folder the cluster names in ``spark.checkpoint.dir``. The
folder is read from the session, never invented here, so that on a cluster
it is shared storage every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session options every job relies on: UTC time, adaptive execution with
# skew-join splitting, RocksDB for streaming state that outgrows memory, and
# removal by Spark of the checkpoint files of DataFrames no longer referenced
# (ordered scans and graph iterations checkpoint often).
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for a block only."""
    old = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    This is the folder named by ``spark.checkpoint.dir``. Where the session
    names none, a folder below the session's warehouse directory is used
    (on a cluster that is the shared table storage) and set as the checkpoint
    folder; a machine-local temporary folder is never invented.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerflow_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    """The session's shuffle partition count: the upper bound for explicit
    partition counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


TARGET_PARTITION_BYTES = 64 * 1024 * 1024


def _clamp(spark: SparkSession, size_bytes: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    upper = max(default_parallelism(spark), cores)
    want = -(-int(size_bytes) // TARGET_PARTITION_BYTES)
    return max(cores, min(upper, want))


def partitions_for_size(spark: SparkSession, size_bytes: int) -> int:
    """Partitions for ``size_bytes`` of data: about 64 MB each, at least one
    per core, at most the session's shuffle partition count."""
    return _clamp(spark, size_bytes)


def partitions_for(df, growth: int = 1) -> int:
    """Partitions for a DataFrame, from Catalyst's size estimate of its plan
    (no job runs), for a step that holds ``growth`` times as much."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return _clamp(df.sparkSession, int(str(size)) * growth)


def partitions_for_paths(spark: SparkSession, *paths: str) -> int:
    """Partitions for a stream over the files below ``paths``, from their byte
    count. Shuffled rows take two to four times the bytes of Parquet."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return _clamp(spark, total * 4)
