"""Behavioural patterns over time: sessions, dormancy, repeats, round trips.

Order-dependent steps use the skew-safe scans of ``ordered``; the interval
join for round trips adds an hour bucket to the equi-join keys so that a
busy pair of parties is matched only against nearby transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import carry_last, previous_row

_US_PER_S = 1_000_000


def activity_sessions(transfers: DataFrame, gap_seconds: int = 3, min_count: int = 2,
                      key: str = "key", num_chunks: int | None = None) -> DataFrame:
    """Per key, records ordered by ts form one session while consecutive ts
    differ by at most ``gap_seconds``. Sessions of at least ``min_count``:
    ``key, session_start, session_end (last ts + gap), count, total``."""
    t = transfers.where(F.col(key).isNotNull()).select(key, "ts", "seq", "amount")
    t = previous_row(t, key, ["ts", "seq"], "ts", "_prev", num_chunks)
    gap = F.unix_micros("ts") - F.unix_micros("_prev")
    t = t.withColumn("_start", F.when(F.col("_prev").isNull() | (gap > gap_seconds * _US_PER_S),
                                      F.col("ts")))
    t = carry_last(t, key, ["ts", "seq"], "_start", "session_start", num_chunks)
    return (t.groupBy(key, "session_start")
            .agg(F.count(F.lit(1)).alias("count"), F.max("ts").alias("_last"),
                 F.sum("amount").alias("total"))
            .where(F.col("count") >= min_count)
            .select(key, "session_start",
                    (F.col("_last") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                    "count", "total"))


def dormant_reactivation(transfers: DataFrame, idle_days: int = 30,
                         num_chunks: int | None = None) -> DataFrame:
    """Records whose receiver's previous record (by ts, then seq) is at least
    ``idle_days`` earlier."""
    t = transfers.select("seq", "credit", "ts")
    t = previous_row(t, "credit", ["ts", "seq"], "ts", "previous_ts", num_chunks)
    idle_us = F.unix_micros("ts") - F.unix_micros("previous_ts")
    day_us = 86400 * _US_PER_S
    return (t.where(F.col("previous_ts").isNotNull() & (idle_us >= idle_days * day_us))
            .select("seq", "credit", "ts", "previous_ts",
                    F.floor(idle_us / day_us).cast("long").alias("idle_days")))


def duplicate_payments(transfers: DataFrame, within_seconds: int = 600,
                       num_chunks: int | None = None) -> DataFrame:
    """Payments repeating an earlier one with the same debtor, receiver and
    amount within ``within_seconds``. The latest earlier match is the previous
    record of the same triple in (ts, seq) order, so one ordered scan finds it."""
    t = transfers.where(~F.isnan("amount")).select(
        "seq", "ts", F.struct("debtor", "credit", "amount").alias("_k"))
    t = previous_row(t, "_k", ["ts", "seq"], F.struct("ts", "seq"), "_prev", num_chunks)
    gap_us = F.unix_micros("ts") - F.unix_micros("_prev.ts")
    return (t.where(F.col("_prev").isNotNull() & (gap_us <= within_seconds * _US_PER_S))
            .select("seq", F.col("_prev.seq").alias("original_seq"),
                    F.floor(gap_us / 1000).cast("long").alias("gap_ms")))


def round_trips(transfers: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Pairs (a, b) where b pays a's receiver's money back to a's payer within
    ``within_seconds`` after a (a.ts < b.ts <= a.ts + span). Self-transfers are
    left out. An equi-join on the two parties plus a span bucket: b is looked
    up only in a's bucket and the next one."""
    span_us = within_seconds * _US_PER_S
    t = transfers.where(F.col("debtor") != F.col("credit")).select(
        "seq", "ts", "debtor", "credit", "amount",
        F.floor(F.unix_micros("ts") / span_us).cast("long").alias("_b"))
    a = t.select(F.col("seq").alias("first_seq"), F.col("ts").alias("a_ts"),
                 F.col("debtor").alias("p"), F.col("credit").alias("q"),
                 F.col("amount").alias("first_amount"),
                 F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_b"))
    b = t.select(F.col("seq").alias("return_seq"), F.col("ts").alias("b_ts"),
                 F.col("credit").alias("p"), F.col("debtor").alias("q"),
                 F.col("amount").alias("return_amount"), "_b")
    gap = F.unix_micros("b_ts") - F.unix_micros("a_ts")
    return (a.join(b, ["p", "q", "_b"], "inner")
            .where((gap > 0) & (gap <= span_us))
            .select("first_seq", "return_seq", "first_amount", "return_amount",
                    F.floor(gap / 1000).cast("long").alias("gap_ms")))
