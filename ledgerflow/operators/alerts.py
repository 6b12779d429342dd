"""Alert rules: large amounts, bursts of activity, transfers away from home.

Each rule is a DataFrame transformation that works on a batch table or a
stream. Window counts aggregate partially before the shuffle, so a receiver
with a large share of the traffic does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import partitions_for
from ledgerflow.functions.amounts import BIG_AMOUNT_THRESHOLD, above
from ledgerflow.functions.text import normal_form

BURST_WINDOW = "3 seconds"
BURST_MIN_COUNT = 2


def big_amount_alerts(transfers: DataFrame, threshold: float = BIG_AMOUNT_THRESHOLD) -> DataFrame:
    """Transfers with amount strictly above ``threshold``; NaN never alerts.
    Rows pass unchanged, so the filter reaches the Parquet scan."""
    return transfers.where(above("amount", threshold))


def operations_per_window(transfers: DataFrame, duration: str = BURST_WINDOW,
                          slide: str | None = None, key: str = "key") -> DataFrame:
    """Count records per key in epoch-aligned windows ``[start, end)`` on ts.
    Tumbling by default; ``slide`` gives overlapping windows. Null keys are
    left out.

    Overlapping windows make several rows of each record and few of them share
    a window. They are counted only after the shuffle, over so many tasks that the
    counts of each stay small in memory."""
    w = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    rows = transfers.where(F.col(key).isNotNull()).select(key, w.alias("w"))
    if slide and not transfers.isStreaming:
        rows = rows.repartition(partitions_for(transfers, growth=32), key, "w")
    return (rows.groupBy(key, "w")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count"))


def too_many_operations(windows: DataFrame, min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Windows holding at least ``min_count`` records (inclusive)."""
    return windows.where(F.col("count") >= min_count)


def burst_alerts(transfers: DataFrame, duration: str = BURST_WINDOW,
                 min_count: int = BURST_MIN_COUNT, slide: str | None = None) -> DataFrame:
    return too_many_operations(operations_per_window(transfers, duration, slide), min_count)


def different_location(joined: DataFrame) -> DataFrame:
    """Joined transfers made somewhere other than the user's city, compared as
    exact text (no trimming, case or accent folding)."""
    return joined.where(F.col("banktransfer_location") != F.col("user_city"))


def different_location_normalized(joined: DataFrame) -> DataFrame:
    """As ``different_location``, but both sides compared after NFC, outer
    blank removal and lower-casing; accents themselves still count.

    The normal form (partly a Python UDF) is computed once per distinct
    spelling, a set that grows with the number of places rather than with the
    traffic, and joined back by the stored text."""
    def normals(col: str, name: str) -> DataFrame:
        d = joined.select(col).distinct()
        return d.withColumn(name, normal_form(col))

    j = (joined.join(normals("banktransfer_location", "_nl"), "banktransfer_location")
         .join(normals("user_city", "_nc"), "user_city"))
    return j.where(F.col("_nl") != F.col("_nc")).drop("_nl", "_nc")


def debtor_velocity(transfers: DataFrame, limit: float = BIG_AMOUNT_THRESHOLD,
                    duration: str = "1 hour") -> DataFrame:
    """Debtors whose finite positive payments in a tumbling window sum to more
    than ``limit``."""
    from ledgerflow.functions.amounts import is_finite
    t = transfers.where(is_finite("amount") & (F.col("amount") > 0))
    return (t.groupBy("debtor", F.window("ts", duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total"))
            .where(F.col("total") > limit)
            .select("debtor", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "count", "total"))


def structuring(transfers: DataFrame, low: float = 9000.0, high: float = BIG_AMOUNT_THRESHOLD,
                span_seconds: int = 86400, min_count: int = 3,
                num_chunks: int | None = None) -> DataFrame:
    """Near-threshold transfers (low <= amount <= high) with at least
    ``min_count`` near-threshold transfers of the same debtor in
    ``(ts - span, ts]``, themselves included: ``seq, debtor, ts, count_24h,
    sum_24h``.

    A window count is a difference of running totals: the debtor's total up
    to ``ts`` (all records at that instant included) minus its total up to
    ``ts - span``, found by an as-of lookup. Both come from skew-safe ordered
    scans, so a debtor with a large share of the traffic is spread over many
    tasks. Sums run in decimals, so the difference is exact.
    """
    from ledgerflow.operators.ordered import carry_last, running_sums
    near = (transfers.where((F.col("amount") >= low) & (F.col("amount") <= high))
            .select("seq", "debtor", "ts", "amount",
                    F.col("amount").cast("decimal(38,18)").alias("_x")))
    run = running_sums(near, "debtor", ["ts", "seq"], {"_n": F.lit(1).cast("long"), "_s": F.col("_x")},
                       num_chunks)
    # Totals up to each instant: the last record of the same (debtor, ts).
    at = (run.groupBy("debtor", "ts")
          .agg(F.max_by(F.struct("_n", "_s"), "_n").alias("_upto")))
    run = run.join(at, ["debtor", "ts"])
    data = run.select("debtor", "ts", F.lit(0).alias("_side"), "seq",
                      F.struct("_n", "_s").alias("_v"), F.lit(None).cast("long").alias("_probe"))
    probes = run.select("debtor", (F.col("ts") - F.make_interval(secs=F.lit(span_seconds))).alias("ts"),
                        F.lit(1).alias("_side"), "seq", F.lit(None).cast(data.schema["_v"].dataType)
                        .alias("_v"), F.col("seq").alias("_probe"))
    before = carry_last(data.unionByName(probes), "debtor", ["ts", "_side", "seq"], "_v", "_before",
                        num_chunks)
    before = before.where(F.col("_side") == 1).select(F.col("_probe").alias("seq"), "_before")
    res = run.join(before, "seq", "left")
    n = F.col("_upto._n") - F.coalesce(F.col("_before._n"), F.lit(0))
    total = F.col("_upto._s") - F.coalesce(F.col("_before._s"), F.lit(0).cast("decimal(38,18)"))
    return (res.select("seq", "debtor", "ts", n.alias("count_24h"), total.cast("double").alias("sum_24h"))
            .where(F.col("count_24h") >= min_count))
