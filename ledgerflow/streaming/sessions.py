"""Alerts on sessions of activity, published as the sessions close.

Records of a key belong to one session while neighbours are at most ``gap``
seconds apart. A late record can make a session longer or join two. Each
micro-batch therefore merges its records with the sessions of their keys that
reach its earliest time, and replaces those that change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.ordered import carry_last, running_max_before
from ledgerflow.operators.records import distinct_stream_records
from ledgerflow.schemas import L, S, TS, _struct
from ledgerflow.streaming.batches import LatestRows, read_batches, write_batch
from ledgerflow.streaming.jobs import each_batch

# state: open (later records may still come in time), closed, or gone (joined to an earlier session).
SESSION = _struct(("key", S), ("session_start", TS), ("last", TS), ("count", L), ("state", S))
ALERT = _struct(("key", S), ("session_start", TS), ("session_end", TS), ("count", L))
HIGH = _struct(("ts", TS))


def _after(ts: Column, seconds: int) -> Column:
    return ts + F.make_interval(secs=F.lit(seconds))


def merged_sessions(parts: DataFrame, gap: int) -> DataFrame:
    """Join sessions and single records (``key, session_start, last, count, state``) that touch.

    ``state`` is null for new records. Returns each part's row with ``into``, the start of its session.
    """
    parts = parts.withColumn("new", F.col("state").isNull())
    order = ["session_start", "new"]
    parts = running_max_before(parts, "key", order, "last", "before")
    first = F.col("before").isNull() | (F.col("session_start") > _after(F.col("before"), gap))
    return carry_last(parts.withColumn("first", F.when(first, F.col("session_start"))), "key", order, "first", "into")


def session_alert_job(transfers: DataFrame, out: str, checkpoint: str, min_count: int = 2, gap: int = 3,
                      trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Publish sessions of at least ``min_count`` records at ``out/alerts`` once they are closed.

    A session closes when a record of any key is more than ``gap`` seconds later
    than its last one. A session that a late record changes is published again;
    one that became part of an earlier session is published with a count of 0.
    """
    spark = transfers.sparkSession
    table = LatestRows(f"{out}/sessions", ["key", "session_start"], SESSION)

    def handle(part: DataFrame, batch: int) -> None:
        now = part.where(F.col("key").isNotNull()).groupBy("key", F.col("ts").alias("session_start")).agg(
            F.max("ts").alias("last"), F.count("*").alias("count")).withColumn("state", F.lit(None).cast("string")).persist()
        write_batch(now.agg(F.max("last").alias("ts")).where("ts is not null"), f"{out}/high", batch)
        low, high = now.agg(F.min("session_start"), F.max("last")).first()
        before = read_batches(spark, f"{out}/high", HIGH, batch).agg(F.max("ts")).first()[0]
        high = max((t for t in (high, before) if t is not None), default=None)
        held = table.read(spark, batch).where("state <> 'gone'")
        near = held.join(now.select("key").distinct(), "key", "left_semi").where(_after(F.col("last"), gap) >= F.lit(low))
        both = merged_sessions(near.unionByName(now), gap).persist()
        grown = both.groupBy("key", F.col("into").alias("session_start")).agg(
            F.max("last").alias("last"), F.sum("count").alias("count"), F.max("new").alias("new")).where("new").drop("new")
        # Open sessions without a new record may have closed by now.
        idle = held.where("state = 'open'").join(grown.select("key", "session_start"), ["key", "session_start"], "left_anti").join(
            both.where("session_start <> into").select("key", "session_start"), ["key", "session_start"], "left_anti").drop("state")
        state = F.when(_after(F.col("last"), gap) < F.lit(high), "closed").otherwise("open")
        changed = grown.withColumn("state", state).unionByName(idle.withColumn("state", state).where("state = 'closed'"))
        gone = both.where("not new and session_start <> into")
        rows = changed.unionByName(gone.select(
            "key", "session_start", "last", F.lit(0).cast("long").alias("count"), F.lit("gone").alias("state"))).persist()
        table.write(rows, batch)
        told = gone.where((F.col("state") == "closed") & (F.col("count") >= min_count)).select("key", "session_start")
        closed = rows.where((F.col("state") == "closed") & (F.col("count") >= min_count)).unionByName(
            rows.where("state = 'gone'").join(told, ["key", "session_start"], "left_semi").select(rows.columns))
        write_batch(_shown(closed, gap), f"{out}/alerts", batch)
        for df in (rows, both, now):
            df.unpersist()

    return each_batch(distinct_stream_records(transfers), checkpoint, handle, trigger, partitions)


def _shown(sessions: DataFrame, gap: int) -> DataFrame:
    return sessions.select("key", "session_start", _after(F.col("last"), gap).alias("session_end"), "count")


def session_alerts(spark: SparkSession, out: str, min_count: int = 2, gap: int = 3) -> DataFrame:
    """All sessions of at least ``min_count`` records; those still open count as closed."""
    rows = LatestRows(f"{out}/sessions", ["key", "session_start"], SESSION).current(spark)
    return _shown(rows.where((F.col("state") != "gone") & (F.col("count") >= min_count)), gap)
