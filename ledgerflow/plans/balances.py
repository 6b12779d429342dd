"""Balance jobs: the live balance table and the reports built on legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import cents_to_amount, is_finite, to_cents
from ledgerflow.operators import balances as B
from ledgerflow.operators.changelog import current_users
from ledgerflow.operators.records import transfer_legs as split_legs
from ledgerflow.plans.common import run_dir, stream, stream_partitions, table, transfers, user_log
from ledgerflow.sources.wire import decode_records, field_value, has_fields
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming.sinks import publish_snapshot, read_snapshot, run_to_end

DEFAULT_AS_OF = "2024-02-15 00:00:00"
DEFAULT_PARTY = "Veloria Énergie"
BALANCE_TOPIC = "user-balance"


def legs(spark: SparkSession, base: str) -> DataFrame:
    return B.cent_legs(transfers(spark, base, "debtor", "credit", "amount", "ts"))


def user_balance_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream transfers into the exactly-once balance table; return the view."""
    out = run_dir(spark, "user_balance")
    run_to_end(J.user_balance_job(stream(spark, base, "transfer_log"), f"{out}/balances",
                                  f"{out}/checkpoint",
                                  partitions=stream_partitions(spark, base, "transfer_log")))
    return J.balance_view(spark, f"{out}/balances")


def live_balance_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Stream transfers, refreshing the top-10 balances after each batch."""
    out = run_dir(spark, "balance_leaderboard")
    run_to_end(J.user_balance_job(stream(spark, base, "transfer_log"), f"{out}/balances",
                                  f"{out}/checkpoint", leaderboard=f"{out}/leaderboard",
                                  partitions=stream_partitions(spark, base, "transfer_log")))
    return read_snapshot(spark, f"{out}/leaderboard")


def transfer_legs(spark: SparkSession, base: str) -> DataFrame:
    return split_legs(transfers(spark, base, "debtor", "credit", "amount", "ts"))


def balance_updates(spark: SparkSession, base: str) -> DataFrame:
    """Publish the running balance after every leg to a changelog folder, each client's in order; return it."""
    updates = B.balance_updates(legs(spark, base)).drop("balance_cents")
    path = f"{run_dir(spark, 'balance_updates')}/{BALANCE_TOPIC}"
    updates.repartitionByRange("client", "ts", "seq", "leg").sortWithinPartitions("client", "ts", "seq", "leg").write.parquet(path)
    return spark.read.schema(updates.schema).parquet(path)


def balance_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    req = table(spark, base, "balance_requests").select("request_id", "client")
    return B.lookup(req, B.balances(legs(spark, base))).select("request_id", "client", "balance")


def balance_lookup_one(spark: SparkSession, base: str, name: str = DEFAULT_PARTY) -> DataFrame:
    """Balance of one party. Only records naming the party are kept, before
    copies are removed, so the filter reaches the Parquet scan."""
    t = transfers(spark, base, "debtor", "credit", "amount", "ts").where(
        (F.col("debtor") == F.lit(name)) | (F.col("credit") == F.lit(name)))
    return B.balances(B.cent_legs(t).where(F.col("client") == F.lit(name)))


def balance_as_of_time(spark: SparkSession, base: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    return B.balances_as_of(legs(spark, base), at)


def daily_closing_balances(spark: SparkSession, base: str) -> DataFrame:
    return B.daily_closing(legs(spark, base))


def closing_balance_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Daily closing balances that late transfers made wrong, with the right ones."""
    return B.closing_restatements(transfers(spark, base, "debtor", "credit", "amount", "ts"))


def uncounted_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Transfers that no balance counts, because their amount is no number, infinite or too large."""
    return B.uncounted_transfers(transfers(spark, base, "debtor", "credit", "amount"))


def first_negative_balance(spark: SparkSession, base: str) -> DataFrame:
    return B.first_negative(B.balance_updates(legs(spark, base)))


def monthly_statements(spark: SparkSession, base: str) -> DataFrame:
    return B.monthly_statements(legs(spark, base))


def balance_conservation_check(spark: SparkSession, base: str) -> DataFrame:
    return B.conservation(legs(spark, base))


def balances_by_city(spark: SparkSession, base: str) -> DataFrame:
    bal = B.balance_cents(legs(spark, base))
    users = current_users(user_log(spark, base)).select(F.col("key").alias("client"), "city")
    j = bal.join(users, "client")
    return j.groupBy("city").agg(F.count(F.lit(1)).alias("users"),
                                 cents_to_amount(F.sum("cents")).alias("total"),
                                 F.count(F.when(F.col("cents") < 0, 1)).alias("negative_users"))


def _published_balances(spark: SparkSession, base: str) -> DataFrame:
    """Decoded user-balance records: ``log_pos, key, client, amount`` (null
    client and amount for a tombstone)."""
    raw = table(spark, base, "raw_records").where(F.col("topic") == BALANCE_TOPIC)
    rows, _ = decode_records(raw, table(spark, base, "schema_registry"))
    rows = rows.where(F.col("value_json").isNull() | has_fields(["client", "amount"]))
    return rows.select("log_pos", "key", field_value(rows, "client", "string").alias("client"),
                       field_value(rows, "amount", "double").alias("amount"),
                       F.col("value_json").isNull().alias("tombstone"))


def balance_view_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the balance table from the published changelog and replace it
    atomically: latest decodable record per key; a tombstone removes it."""
    p = _published_balances(spark, base).where(F.col("key").isNotNull())
    latest = (p.groupBy("key").agg(F.max_by(F.struct("client", "amount", "log_pos", "tombstone"),
                                            "log_pos").alias("r"))
              .where(~F.col("r.tombstone")).select("r.client", "r.amount", "r.log_pos"))
    out = run_dir(spark, "balance_view")
    publish_snapshot(latest, f"{out}/balances")
    return read_snapshot(spark, f"{out}/balances")


def published_balance_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    p = _published_balances(spark, base).where(F.col("key").isNotNull())
    pub = (p.groupBy("key").agg(F.max_by(F.struct("client", "amount", "tombstone"), "log_pos")
                                .alias("r"))
           .where(~F.col("r.tombstone"))
           .select(F.col("r.client").alias("client"), F.col("r.amount").alias("published")))
    comp = B.balance_cents(legs(spark, base)).select("client", F.col("cents").alias("_cc"),
                                                      cents_to_amount("cents").alias("computed"))
    j = pub.join(comp, "client", "full_outer")
    # A published balance that is no amount of cents (NaN, say) differs from any computed one.
    sane = is_finite("published") & (F.abs("published") < 1e16)
    same = F.when(sane, to_cents(F.when(sane, F.col("published")))) == F.col("_cc")
    status = (F.when(F.col("published").isNull(), "only_computed")
              .when(F.col("computed").isNull(), "only_published")
              .when(same, "match").otherwise("differ"))
    return j.select("client", "published", "computed", status.alias("status"))
