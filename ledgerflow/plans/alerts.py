"""Alert jobs: large amounts, bursts, away-from-home transfers and the
behavioural rules built on the same windows and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import alerts as A
from ledgerflow.operators import patterns as P
from ledgerflow.operators.changelog import current_users
from ledgerflow.operators.enrich import JOINED_COLUMNS, enrich_current
from ledgerflow.operators.history import transfer_history
from ledgerflow.operators.quality import late_records
from ledgerflow.plans.common import run_dir, stream, stream_partitions, transfers, user_log
from ledgerflow.schemas import TRANSFER_LOG
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming.sinks import BatchLog, publish_snapshot, run_to_end
from ledgerflow.streaming.versions import location_alert_table


def big_amount_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the transfer log and publish transfers above 15000 unchanged."""
    out = run_dir(spark, "big_amount_alerts")
    run_to_end(J.big_amount_alert_job(stream(spark, base, "transfer_log"),
                                      f"{out}/alerts", f"{out}/checkpoint",
                                      partitions=stream_partitions(spark, base, "transfer_log")))
    return (spark.read.schema(TRANSFER_LOG).parquet(f"{out}/alerts")
            .select("seq", "key", "amount", "debtor", "credit", "date", "location"))


def burst_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the transfer log and upsert keys with 2+ transfers in a
    3-second window."""
    out = run_dir(spark, "burst_alerts")
    run_to_end(J.burst_alert_job(stream(spark, base, "transfer_log"),
                                 f"{out}/alerts", f"{out}/checkpoint",
                                 partitions=stream_partitions(spark, base, "transfer_log")))
    return J.burst_alert_table(spark, f"{out}/alerts")


def operations_per_window(spark: SparkSession, base: str) -> DataFrame:
    return A.operations_per_window(transfers(spark, base, "key", "ts"))


def sliding_window_bursts(spark: SparkSession, base: str) -> DataFrame:
    return A.burst_alerts(transfers(spark, base, "key", "ts"), slide="1 second")


def late_transfer_report(spark: SparkSession, base: str) -> DataFrame:
    return late_records(transfers(spark, base, "key", "ts"))


def activity_sessions(spark: SparkSession, base: str) -> DataFrame:
    return P.activity_sessions(transfers(spark, base, "key", "ts", "amount"))


def structuring_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.structuring(transfers(spark, base, "debtor", "ts", "amount"))


def round_trip_transfers(spark: SparkSession, base: str) -> DataFrame:
    return P.round_trips(transfers(spark, base, "ts", "debtor", "credit", "amount"))


def duplicate_payment_suspects(spark: SparkSession, base: str) -> DataFrame:
    return P.duplicate_payments(transfers(spark, base, "ts", "debtor", "credit", "amount"))


def debtor_velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.debtor_velocity(transfers(spark, base, "debtor", "ts", "amount"))


def dormant_reactivation(spark: SparkSession, base: str) -> DataFrame:
    return P.dormant_reactivation(transfers(spark, base, "credit", "ts"))


def _location_alerts(spark: SparkSession, base: str) -> DataFrame:
    return A.different_location(enrich_current(transfers(spark, base, "key", "location"),
                                               current_users(user_log(spark, base))))


def all_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every alert over the whole history: ``kind, key, alert_id, count``. Each
    rule reads only the columns it needs, as removing copies shuffles them all."""
    big = A.big_amount_alerts(transfers(spark, base, "key", "amount")).select(F.lit("big_amount").alias("kind"), "key",
                                        F.col("seq").cast("string").alias("alert_id"),
                                        F.lit(1).cast("long").alias("count"))
    burst = A.burst_alerts(transfers(spark, base, "key", "ts")).select(
        F.lit("burst").alias("kind"), "key",
        F.unix_millis("window_start").cast("string").alias("alert_id"), "count")
    loc = _location_alerts(spark, base).select(
        F.lit("different_location").alias("kind"), "key",
        F.col("seq").cast("string").alias("alert_id"), F.lit(1).cast("long").alias("count"))
    return big.unionByName(burst).unionByName(loc)


def merge_alerts(alerts: DataFrame, table_dir: str) -> DataFrame:
    """Merge alerts into the alert table by identity (kind, key, alert_id):
    new identities are added, known ones take the recomputed count. The new
    version replaces the table atomically, so a rerun adds nothing twice."""
    from ledgerflow.streaming.sinks import has_snapshot, read_snapshot
    spark = alerts.sparkSession
    ident = ["kind", "key", "alert_id"]
    if has_snapshot(spark, table_dir):
        old = read_snapshot(spark, table_dir)
        kept = old.join(alerts, [old[c].eqNullSafe(alerts[c]) for c in ident], "left_anti")
        merged = kept.unionByName(alerts)
    else:
        merged = alerts
    publish_snapshot(merged, table_dir)
    return merged


def alert_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Recompute all alerts in batch and merge them into the alert table; run
    twice to show that the merge is idempotent."""
    from ledgerflow.streaming.sinks import read_snapshot
    out = run_dir(spark, "alert_backfill")
    merge_alerts(all_alerts(spark, base), f"{out}/alerts")
    merge_alerts(all_alerts(spark, base), f"{out}/alerts")
    return read_snapshot(spark, f"{out}/alerts")


def alerts_per_key_summary(spark: SparkSession, base: str) -> DataFrame:
    a = all_alerts(spark, base).where(F.col("key").isNotNull())
    s = (a.groupBy("key").pivot("kind", ["big_amount", "burst", "different_location"])
         .agg(F.count(F.lit(1))).na.fill(0))
    return s.select("key", F.col("big_amount").cast("long").alias("big_amount"),
                    F.col("burst").cast("long").alias("burst_windows"),
                    F.col("different_location").cast("long").alias("different_location"),
                    (F.col("big_amount") + F.col("burst") + F.col("different_location"))
                    .cast("long").alias("total"))


def multi_rule_transfers(spark: SparkSession, base: str) -> DataFrame:
    t = transfers(spark, base, "key", "ts", "amount", "debtor", "credit", "date", "location")
    loc = A.different_location(enrich_current(A.big_amount_alerts(t),
                                              current_users(user_log(spark, base))))
    bursts = A.burst_alerts(t).select("key", "window_start", F.lit(True).alias("_b"))
    ts = t.select("seq", "ts")
    j = (loc.join(ts, "seq")
         .withColumn("window_start", F.window("ts", "3 seconds").start)
         .join(bursts, ["key", "window_start"], "left"))
    return j.select("seq", "key", F.col("banktransfer_amount").alias("amount"),
                    F.col("banktransfer_location").alias("location"), "user_city",
                    F.coalesce("_b", F.lit(False)).alias("in_burst"))


def enriched_transfer_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream transfers, join them to the current users table and publish."""
    return _enriched(spark, base, alerts_only=False)


def location_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream transfers and publish those made away from the user's city."""
    return _enriched(spark, base, alerts_only=True)


def _enriched(spark: SparkSession, base: str, alerts_only: bool) -> DataFrame:
    out = run_dir(spark, "location_alerts" if alerts_only else "enriched_transfers")
    run_to_end(J.user_table_job(stream(spark, base, "user_log"), f"{out}/users", f"{out}/users-checkpoint",
                                partitions=stream_partitions(spark, base, "user_log")))
    run_to_end(J.enriched_transfer_job(stream(spark, base, "transfer_log"), f"{out}/users",
                                       f"{out}/records", f"{out}/checkpoint", alerts_only,
                                       partitions=stream_partitions(spark, base, "transfer_log")))
    return _read_joined(spark, f"{out}/records")


def _read_joined(spark: SparkSession, path: str) -> DataFrame:
    from ledgerflow.schemas import BANK_TRANSFER_WITH_USER, L, S, _struct
    schema = _struct(("seq", L), ("key", S),
                     *[(f.name, f.dataType) for f in BANK_TRANSFER_WITH_USER.fields])
    return BatchLog(path).read(spark, schema).select(*JOINED_COLUMNS)


def location_alert_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream transfers and alert on those away from the city in force at
    their time."""
    out = run_dir(spark, "location_alerts_as_of")
    run_to_end(J.location_alert_as_of_job(stream(spark, base, "transfer_log"),
                                          stream(spark, base, "user_log"),
                                          f"{out}/records", f"{out}/checkpoint",
                                          partitions=stream_partitions(spark, base, "transfer_log",
                                                                       "user_log")))
    return location_alert_table(spark, f"{out}/records")


def normalized_location_alerts(spark: SparkSession, base: str) -> DataFrame:
    j = enrich_current(transfers(spark, base, "key", "amount", "debtor", "credit", "date", "location"), current_users(user_log(spark, base)))
    return A.different_location_normalized(j).select(
        "seq", "key", F.col("banktransfer_location").alias("location"), "user_city")



def transfer_history_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every transfer with what was known of its debtor and receiver just before it."""
    return transfer_history(transfers(spark, base, "ts", "debtor", "credit", "amount"))
