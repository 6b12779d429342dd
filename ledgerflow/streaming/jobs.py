"""Long-running stream jobs: alerts, enrichment, balances, deduplication and
the maintained user table.

Each function takes a streaming DataFrame (see ``sources.tables.read_log``),
the destination folder and a checkpoint folder, and starts the query. The
checkpoint records source offsets and operator state, so a stopped job
resumes where it left off; every sink here is idempotent per micro-batch,
so a batch replayed after a failure is not published twice.

``trigger`` is passed to ``writeStream.trigger``: ``{"availableNow": True}``
drains what is there and stops (catch-up and tests); ``{"processingTime":
"10 seconds"}`` runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.config import TARGET_PARTITION_BYTES, settings
from ledgerflow.functions.amounts import is_countable, to_cents
from ledgerflow.operators.alerts import (big_amount_alerts, different_location,
                                         operations_per_window, too_many_operations)
from ledgerflow.operators.balances import top_balances
from ledgerflow.operators.enrich import enrich_current
from ledgerflow.operators.quality import print_lines
from ledgerflow.operators.records import distinct_stream_records, transfer_legs
from ledgerflow.streaming.sinks import BatchLog, publish_snapshot

AVAILABLE_NOW = {"availableNow": True}
# Streams run without adaptive execution. A micro-batch's own join needs it, so that a busy key is split over tasks,
# whatever the size of other partitions.
SPLIT_JOINS = {"spark.sql.adaptive.enabled": "true",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES)}
# Windows stay open for a little over 3 days, so that a record exactly that late still counts.
WINDOW_LATENESS = "3 days 1 second"

BALANCE_SCHEMA = T.StructType([T.StructField("client", T.StringType()),
                               T.StructField("cents", T.LongType()),
                               T.StructField("amount", T.DoubleType())])
UPDATE_SCHEMA = T.StructType([T.StructField("client", T.StringType()),
                              T.StructField("seq", T.LongType()),
                              T.StructField("leg", T.IntegerType()),
                              T.StructField("ts", T.TimestampType()),
                              T.StructField("cents", T.LongType()),
                              T.StructField("balance", T.DoubleType())])


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return w.queryName(name) if name else w


_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(writer, spark, trigger: dict | None, path: str | None = None,
           partitions: int | None = None) -> StreamingQuery:
    """Start a query. A run that drains what is there (``availableNow``) skips
    the extra micro-batch that only moves the watermark: every output here is
    final when emitted, and state is evicted on the next run. Continuous
    triggers keep those batches so that idle state still expires.
    ``partitions`` sets the shuffle and state partition count of a new query
    (a checkpoint keeps the count it started with). A query takes its
    settings when it starts, so both changes are scoped to the start."""
    drain = (trigger or AVAILABLE_NOW).get("availableNow", False)
    scoped = {}
    if drain:
        scoped[_IDLE_BATCHES] = "false"
    if partitions:
        scoped[_PARTITIONS] = str(partitions)
    old = {k: spark.conf.get(k, None) for k in scoped}
    for k, v in scoped.items():
        spark.conf.set(k, v)
    try:
        return writer.start(path) if path else writer.start()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def each_batch(df: DataFrame, checkpoint: str, handle, trigger: dict | None = None,
               partitions: int | None = None) -> StreamingQuery:
    """Call ``handle(rows, number)`` for each micro-batch; it must be repeatable."""
    w = _writer(df, checkpoint, trigger, None).foreachBatch(handle)
    return _start(w, df.sparkSession, trigger, partitions=partitions)


def write_log(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
              name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Append records to a Parquet topic folder. The file sink keeps a commit
    log next to the data, so each record is published exactly once."""
    w = _writer(df, checkpoint, trigger, name).format("parquet").outputMode("append")
    return _start(w, df.sparkSession, trigger, path, partitions)


def write_batches(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                  trigger: dict | None = None, name: str | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Write each micro-batch to a ``BatchLog``."""
    w = _writer(df, checkpoint, trigger, name).outputMode(output_mode).foreachBatch(BatchLog(path).write_batch)
    return _start(w, df.sparkSession, trigger, partitions=partitions)


def debug_print(df: DataFrame, lines, trigger: dict | None = None) -> StreamingQuery:
    """Print ``key, value`` lines of each record to the console."""
    return (lines(df).writeStream.foreachBatch(lambda batch, _: print_lines(batch))
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# ----------------------------------------------------------------- alerts

def big_amount_alert_job(transfers: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Publish every transfer above the threshold, unchanged and keyed as the
    input. The filter runs first, so only alerting offsets are remembered to
    drop redelivered copies."""
    alerts = distinct_stream_records(big_amount_alerts(transfers))
    return write_log(alerts, path, checkpoint, trigger, partitions=partitions)


def burst_alert_job(transfers: DataFrame, path: str, checkpoint: str,
                    lateness: str = WINDOW_LATENESS, trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Upsert burst alerts per key and 3-second window. Counts are emitted in
    update mode, so an alert appears as soon as a window reaches the minimum;
    a window's state is dropped once the watermark (``lateness`` behind the
    greatest ts) passes its end."""
    t = distinct_stream_records(transfers).withWatermark("ts", lateness)
    windows = operations_per_window(t)
    alerts = too_many_operations(windows)
    return write_batches(alerts, path, checkpoint, "update", trigger, partitions=partitions)


def burst_alert_table(spark, path: str) -> DataFrame:
    """The alert table: the latest count per key and window."""
    from ledgerflow.schemas import S, TS, L, _struct
    schema = _struct(("key", S), ("window_start", TS), ("window_end", TS), ("count", L))
    return BatchLog(path).latest(spark, ["key", "window_start"], ["count"], schema)


def enriched_transfer_job(transfers: DataFrame, users_table: str, path: str, checkpoint: str,
                          alerts_only: bool = False,
                          trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Join each transfer to the current users table and publish the
    flattened records (or only away-from-home alerts). ``users_table`` is the
    table that ``user_table_job`` maintains. It is read again at every
    micro-batch, so a changed city counts without a restart."""
    spark = transfers.sparkSession
    log = BatchLog(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        joined = enrich_current(batch, user_table(spark, users_table))
        with settings(batch.sparkSession, SPLIT_JOINS):
            log.write_batch(different_location(joined) if alerts_only else joined, batch_id)

    return each_batch(distinct_stream_records(transfers), checkpoint, handle, trigger, partitions)


def location_alert_as_of_job(transfers: DataFrame, user_log: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Away-from-home alerts against the user version in force at each
    transfer's time. Transfers and the user changelog are both streams; a user
    version that arrives late replaces or takes back earlier alerts. New and
    replaced alerts are published at ``path``; ``versions.location_alert_table``
    gives those that hold."""
    from ledgerflow.streaming.versions import both_logs, judge_batch
    log = BatchLog(path)

    def handle(part: DataFrame, batch: int) -> None:
        changed = judge_batch(part, batch, path)
        log.write_batch(changed.where("alert").drop("alert"), batch)
        changed.unpersist()

    return each_batch(both_logs(distinct_stream_records(transfers), user_log), checkpoint, handle, trigger, partitions)


# ---------------------------------------------------------------- balances

def balance_changes(transfers: DataFrame) -> DataFrame:
    """Streaming balance per client, in whole cents, from both legs of each
    counted transfer; in update mode each micro-batch emits the absolute
    balances it changed."""
    t = distinct_stream_records(transfers.where(is_countable("amount")))
    legs = transfer_legs(t).select("client", to_cents("amount").alias("cents"))
    return legs.groupBy("client").agg(F.sum("cents").alias("cents"))


def user_balance_job(transfers: DataFrame, path: str, checkpoint: str,
                     leaderboard: str | None = None, top_n: int = 10, trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Maintain the balance table (``client, cents, amount``) as a batch log of
    absolute balances: every changed balance of a micro-batch is committed
    together, so no reader sees one leg of a transfer without the other, and
    a replayed batch overwrites its own output. With ``leaderboard``, the top
    ``top_n`` balances are republished after each micro-batch."""
    spark = transfers.sparkSession
    changes = balance_changes(transfers)
    log = BatchLog(path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch.select("client", "cents",
                                     (F.col("cents").cast("double") / 100.0).alias("amount")), batch_id)
        if leaderboard:
            publish_snapshot(top_balances(balance_view(spark, path), top_n), leaderboard)

    w = _writer(changes, checkpoint, trigger, None).outputMode("update").foreachBatch(per_batch)
    return _start(w, spark, trigger, partitions=partitions)


def balance_view(spark, path: str) -> DataFrame:
    """The queryable balance table: the latest balance per client."""
    return BatchLog(path).latest(spark, ["client"], schema=BALANCE_SCHEMA).select("client", "amount")


def balance_updates_job(transfers: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Publish the running balance after every leg, per client in (ts, seq,
    leg) order, as a batch log of ``client, seq, leg, ts, cents, balance``.

    The log is its own state: a micro-batch starts from each client's last
    published balance in earlier batches (a replayed batch never sees its own
    output), adds the legs of the batch in order with the skew-safe running
    sum, and commits all its updates together. The latest update per client is
    the balance table. Equal to the batch changelog when each client's
    records arrive in time order across micro-batches.
    """
    from ledgerflow.operators.balances import cent_legs
    from ledgerflow.operators.ordered import running_sum
    spark = transfers.sparkSession
    t = distinct_stream_records(transfers.where(is_countable("amount")))
    log = BatchLog(path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        legs = cent_legs(batch)
        prev = (log.latest(spark, ["client"], ["ts", "seq", "leg"], UPDATE_SCHEMA, before=batch_id)
                .join(legs.select("client").distinct(), "client", "left_semi")
                .select("client", F.col("cents").alias("_prev")))
        run = running_sum(legs, "client", ["ts", "seq", "leg"], "cents", "_run")
        cents = F.coalesce(F.col("_prev"), F.lit(0)) + F.col("_run")
        out = run.join(prev, "client", "left").select(
            "client", "seq", "leg", "ts", cents.alias("cents"),
            (cents.cast("double") / 100.0).alias("balance"))
        log.write_batch(out, batch_id)

    w = _writer(t, checkpoint, trigger, None).outputMode("append").foreachBatch(per_batch)
    return _start(w, spark, trigger, partitions=partitions)


def balance_update_log(spark, path: str) -> DataFrame:
    """Every published update: ``client, seq, leg, ts, balance``."""
    return BatchLog(path).read(spark, UPDATE_SCHEMA).select("client", "seq", "leg", "ts", "balance")


def compact_balances(spark, path: str) -> str | None:
    """Compact a balance log (balances or updates) to the latest row per client."""
    log = BatchLog(path)
    files = log.committed(spark)
    schema = UPDATE_SCHEMA if files and "seq" in spark.read.parquet(files[-1]).columns else BALANCE_SCHEMA
    order = ["ts", "seq", "leg"] if schema is UPDATE_SCHEMA else []
    return log.compact(spark, ["client"], order, schema)


# ----------------------------------------------------- dedup and user table

def dedup_job(transfers: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Write each record once; copies in later batches are dropped."""
    return write_log(distinct_stream_records(transfers), path, checkpoint, trigger,
                     partitions=partitions)


def user_table_job(user_log: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None,
        partitions: int | None = None) -> StreamingQuery:
    """Maintain the users table from changelog increments: per key the row
    with the greatest seq wins, deletes kept as tombstones so that an older
    record arriving later cannot revive a deleted key. Each micro-batch emits
    only the keys it changed."""
    latest = (user_log.groupBy("key")
              .agg(F.max_by(F.struct("seq", "ts", "city", "deleted"), "seq").alias("r"))
              .select("key", "r.seq", "r.ts", "r.city", "r.deleted"))
    return write_batches(latest, path, checkpoint, "update", trigger, partitions=partitions)


def user_table(spark, path: str) -> DataFrame:
    """Current users from the maintained table: ``key, city, seq, ts``."""
    from ledgerflow.schemas import B, L, S, TS, _struct
    schema = _struct(("key", S), ("seq", L), ("ts", TS), ("city", S), ("deleted", B))
    latest = BatchLog(path).latest(spark, ["key"], ["seq"], schema)
    return latest.where(~F.col("deleted")).select("key", "city", "seq", "ts")
