"""A per-party model of normal transfer behaviour, used to score new
transfers for fraud review.

The model is learned from history before a cutoff and applied after it. Per
debtor it keeps the count, mean and standard deviation of log amounts, the
usual hours of the day and the set of known receivers (as pairs). A new
transfer's score adds up: how many standard deviations its log amount lies
above the debtor's mean, a penalty for a receiver never paid before, for an
unusual hour, and for a location away from the receiving user's city at
that time. Everything is aggregation and equi-joins on the payer, so it
scales with the data and the busiest payers pre-aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_finite
from ledgerflow.functions.dates import utc_hour_of_day, utc_instant
from ledgerflow.operators.enrich import enrich_as_of

NEW_RECEIVER_WEIGHT = 2.0
ODD_HOUR_WEIGHT = 1.0
AWAY_WEIGHT = 1.0
MIN_HISTORY = 5


def fit_profiles(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(per-debtor amount profile, known debtor-receiver pairs, usual hours)."""
    h = history.where(is_finite("amount") & (F.col("amount") > 0)) \
        .withColumn("_la", F.log10("amount"))
    prof = h.groupBy("debtor").agg(F.count(F.lit(1)).alias("n_hist"),
                                   F.avg("_la").alias("mu"), F.stddev_pop("_la").alias("sigma"))
    pairs = h.groupBy("debtor", "credit").agg(F.count(F.lit(1)).alias("pair_n"))
    hours = h.groupBy("debtor", utc_hour_of_day("ts").alias("hour")).agg(F.count(F.lit(1)).alias("hour_n"))
    return prof, pairs, hours


def score_transfers(new: DataFrame, prof: DataFrame, pairs: DataFrame, hours: DataFrame,
                    user_log: DataFrame) -> DataFrame:
    t = new.where(is_finite("amount") & (F.col("amount") > 0))
    away = (enrich_as_of(t.select("seq", "key", "ts", "amount", "location"), user_log)
            .select("seq", (F.col("location") != F.col("user_city")).alias("away_from_home")))
    s = (t.join(prof, "debtor", "left")
         .join(pairs, ["debtor", "credit"], "left")
         .join(hours, [t["debtor"] == hours["debtor"], utc_hour_of_day(t["ts"]) == hours["hour"]], "left")
         .drop(hours["debtor"])
         .join(away, "seq", "left"))
    known = F.col("n_hist") >= MIN_HISTORY
    z = F.when(known & (F.col("sigma") > 0),
               (F.log10("amount") - F.col("mu")) / F.col("sigma")).otherwise(F.lit(0.0))
    new_recv = known & F.col("pair_n").isNull()
    odd_hour = known & F.col("hour_n").isNull()
    away_b = F.coalesce(F.col("away_from_home"), F.lit(False))
    score = (F.greatest(z, F.lit(0.0)) + F.when(new_recv, NEW_RECEIVER_WEIGHT).otherwise(0.0)
             + F.when(odd_hour, ODD_HOUR_WEIGHT).otherwise(0.0)
             + F.when(away_b, AWAY_WEIGHT).otherwise(0.0))
    return s.select("seq", "debtor", "credit", "amount", "ts",
                    F.coalesce(F.col("n_hist"), F.lit(0)).alias("history"),
                    z.alias("amount_z"), new_recv.alias("new_receiver"),
                    odd_hour.alias("odd_hour"), away_b.alias("away_from_home"),
                    score.alias("score"))


def anomaly_scores(transfers: DataFrame, user_log: DataFrame, cutoff) -> DataFrame:
    """Fit on transfers before ``cutoff``, score those at or after it."""
    at = utc_instant(cutoff)
    prof, pairs, hours = fit_profiles(transfers.where(F.col("ts") < at))
    return score_transfers(transfers.where(F.col("ts") >= at), prof, pairs, hours, user_log)
