"""Approximate summaries with bounded memory per group.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
rank error is at most n / accuracy and whose results are values of the data.
Distinct counts per day use HyperLogLog++ (``approx_count_distinct``): one
fixed-size register array per day. Distinct payers per receiver are counted
exactly through two aggregations, because receivers are many and mostly small:
a dense HLL register array per receiver and task would cost more memory than
the distinct pairs it summarises, and small counts must be exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_finite
from ledgerflow.functions.dates import utc_date

QUANTILE_ACCURACY = 10000


def approx_quantiles(transfers: DataFrame, group: str = "location",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    t = transfers.where(is_finite("amount"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (t.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(group, "n", *[F.get("_q", i).alias(n)
                                  for i, n in enumerate(["q25", "q50", "q75", "q99"])]))


def distinct_counterparties(transfers: DataFrame) -> DataFrame:
    pairs = transfers.groupBy("credit", "debtor").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("credit").agg(F.sum("_n").alias("transfers"),
                                       F.count(F.lit(1)).alias("payers"))


def heavy_receivers(transfers: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers with more than ``share`` of all records. Counts are exact
    (partial aggregation per task); the total is a scalar subquery."""
    total = transfers.agg(F.count(F.lit(1)))
    counts = transfers.groupBy("credit").agg(F.count(F.lit(1)).alias("est"))
    return counts.where(F.col("est") > total.scalar() * F.lit(share))


def daily_active_parties(transfers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: records (exact) and distinct parties, payer or receiver
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    parties = F.posexplode(F.array("debtor", "credit"))
    t = transfers.select(utc_date("ts").alias("day"), parties.alias("side", "party"))
    return (t.groupBy("day")
            .agg(F.count(F.when(F.col("side") == 0, 1)).alias("transfers"),
                 F.approx_count_distinct("party", rsd).alias("parties")))
