"""Balances: legs, running and point-in-time balances, statements, lookups.

Each counted transfer (finite amount) gives two legs, rounded to cents half
away from zero: minus the amount for the debtor, plus it for the receiver.
Sums run over whole cents in BIGINT, so they are exact and independent of the
order in which Spark combines partial sums; results are returned as doubles.
Aggregations per client pre-aggregate before the shuffle, so the busiest
parties do not overload a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import cents_to_amount, is_countable, is_finite, to_cents
from ledgerflow.functions.dates import utc_date, utc_instant, utc_month
from ledgerflow.operators.ordered import running_sum
from ledgerflow.operators.records import transfer_legs


def cent_legs(transfers: DataFrame) -> DataFrame:
    """Legs of transfers with an amount that counts: ``seq, leg, client, cents, ts``."""
    t = transfers.where(is_countable("amount"))
    legs = transfer_legs(t)
    return legs.select("seq", "leg", "client", to_cents("amount").alias("cents"), "ts")


def uncounted_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers that no balance counts, with the reason: ``seq, debtor, credit, amount, reason``."""
    reason = F.when(F.isnan("amount"), "not_a_number").when(~is_finite("amount"), "infinite").otherwise("too_large")
    return transfers.where(~is_countable("amount")).select("seq", "debtor", "credit", "amount", reason.alias("reason"))


def balances(legs: DataFrame) -> DataFrame:
    """Balance per client: ``client, amount`` (exact sum of its legs)."""
    return (legs.groupBy("client").agg(F.sum("cents").alias("_c"))
            .select("client", cents_to_amount("_c").alias("amount")))


def balance_cents(legs: DataFrame) -> DataFrame:
    return legs.groupBy("client").agg(F.sum("cents").alias("cents"))


def balance_updates(legs: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Running balance after every leg, per client in (ts, seq, leg) order."""
    r = running_sum(legs, "client", ["ts", "seq", "leg"], "cents", "_run", num_chunks)
    return r.select("client", "seq", "leg", "ts", cents_to_amount("_run").alias("balance"),
                    F.col("_run").alias("balance_cents"))


def balances_as_of(legs: DataFrame, at) -> DataFrame:
    """Balances counting only legs with ts <= ``at`` (pushed to the scan)."""
    return balances(legs.where(F.col("ts") <= utc_instant(at)))


def _client_periods(legs: DataFrame, period: str) -> DataFrame:
    """Per client and period: net cents, positive and negative cents; then the
    running total over the client's periods. The window runs over one row per
    (client, period), a count bounded by the calendar, not by the traffic."""
    g = legs.groupBy("client", (utc_month("ts") if period == "month" else utc_date("ts")).alias("period"))
    per = g.agg(F.sum("cents").alias("net"),
                F.sum(F.when(F.col("cents") > 0, F.col("cents")).otherwise(0)).alias("pos"),
                F.sum(F.when(F.col("cents") < 0, -F.col("cents")).otherwise(0)).alias("neg"))
    w = Window.partitionBy("client").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("closing", F.sum("net").over(w))


def daily_closing(legs: DataFrame) -> DataFrame:
    p = _client_periods(legs, "day")
    return p.select("client", F.col("period").alias("day"),
                    cents_to_amount("net").alias("day_net"),
                    cents_to_amount("closing").alias("closing"))


def closing_restatements(transfers: DataFrame) -> DataFrame:
    """Daily closing balances that legs arriving after the close made wrong.

    A UTC day closes with the first record, in order of ``seq``, from at least 24
    hours after its end. Legs of the day or earlier days that come later are
    missing from its published balance. Returns ``client, day, published,
    restated, late_legs`` where the two balances differ, for days on which the
    client has a leg. ``transfers`` has one row per ``seq``.
    """
    arrived = transfers.groupBy(utc_date("ts").alias("day")).agg(F.min("seq").alias("seq"))
    closed, first = [], None
    for row in sorted(arrived.collect(), key=lambda r: r.day, reverse=True):       # one row per calendar day
        first = row.seq if first is None else min(first, row.seq)
        closed.append((row.day - dt.timedelta(days=2), first))
    closed.reverse()
    # By day number: the record that closes it. A day without records of its own closes with the next one that has.
    closes = F.array(*(F.struct(F.lit(day).alias("day"), F.lit(seq).alias("seq")) for day, seq in closed)) \
        if closed else F.array().cast("array<struct<day:date,seq:bigint>>")
    legs = cent_legs(transfers).select("client", "seq", "cents", utc_date("ts").alias("day"))
    # The last day that was closed before the leg came; the leg is late from its own day to that one.
    until = F.array_max(F.transform(F.filter(closes, lambda c: c["seq"] <= F.col("seq")), lambda c: c["day"]))
    own = legs.groupBy("client", "day").agg(F.sum("cents").alias("net"), F.lit(0).cast("long").alias("late"),
                                            F.lit(0).cast("long").alias("n"))
    late = legs.withColumn("until", until).where(F.col("until") >= F.col("day"))
    none = F.lit(None).cast("long")
    enter = late.groupBy("client", "day").agg(none.alias("net"), F.sum("cents").alias("late"), F.count("*").alias("n"))
    leave = late.groupBy("client", F.date_add("until", 1).alias("day")).agg(
        none.alias("net"), (-F.sum("cents")).alias("late"), (-F.count("*")).alias("n"))
    days = own.unionByName(enter).unionByName(leave).groupBy("client", "day").agg(
        *(F.sum(c).alias(c) for c in ("net", "late", "n")))
    w = Window.partitionBy("client").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = days.select("client", "day", "net", *(F.sum(c).over(w).alias(f"all_{c}") for c in ("net", "late", "n")))
    return sums.where(F.col("net").isNotNull() & (F.col("all_late") != 0)).select(
        "client", "day", cents_to_amount(F.col("all_net") - F.col("all_late")).alias("published"),
        cents_to_amount("all_net").alias("restated"), F.col("all_n").alias("late_legs"))


def monthly_statements(legs: DataFrame) -> DataFrame:
    p = _client_periods(legs, "month")
    return p.select("client", F.col("period").alias("month"),
                    cents_to_amount(F.col("closing") - F.col("net")).alias("opening"),
                    cents_to_amount("pos").alias("money_in"),
                    cents_to_amount("neg").alias("money_out"),
                    cents_to_amount("closing").alias("closing"))


def first_negative(updates: DataFrame) -> DataFrame:
    """Per client, the first leg after which its running balance is below 0."""
    first = F.min_by(F.struct("seq", "leg", "ts", "balance"), F.struct("ts", "seq", "leg"))
    return (updates.where(F.col("balance_cents") < 0).groupBy("client").agg(first.alias("f"))
            .select("client", "f.seq", "f.leg", "f.ts", "f.balance"))


def conservation(legs: DataFrame) -> DataFrame:
    """Per UTC day: legs, distinct transfers, net (must be 0) and ok."""
    return (legs.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("legs"), F.countDistinct("seq").alias("transfers"),
                 F.sum("cents").alias("_net"))
            .select("day", "legs", "transfers", cents_to_amount("_net").alias("net"),
                    (F.col("_net") == 0).alias("ok")))


def lookup(requests: DataFrame, balance_table: DataFrame, client_col: str = "client") -> DataFrame:
    """Bulk balance lookup: each request keeps its row; balance is null for
    an unknown or null client. Exact name match."""
    b = balance_table.select(F.col("client").alias("_c"), F.col("amount").alias("balance"))
    return requests.join(b, requests[client_col] == b["_c"], "left").drop("_c")


def top_balances(balance_table: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` greatest balances, ties by client; a global top-n keeps only
    n rows per task before the final merge."""
    top = balance_table.orderBy(F.col("amount").desc(), F.col("client").asc()).limit(n)
    w = Window.orderBy(F.col("amount").desc(), F.col("client").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client", "amount")
