"""Money that comes back through other parties, and cases of linked suspicious payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import work_dir
from ledgerflow.functions.amounts import is_finite
from ledgerflow.functions.dates import utc_date
from ledgerflow.operators.alerts import structuring
from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.patterns import duplicate_payments, round_trips

DAY_US = 86_400 * 1_000_000


def _fixed(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _rings(payments: DataFrame) -> DataFrame:
    """``span, a, b, c``: parties with payments a to b, b to c and c to a in one span of two days.

    Works on the distinct pairs of parties. Every ring is found from its party
    with the fewest counterparties, so a party that pays and receives a large
    share of all money hardly ever has its payers paired with its receivers.
    """
    pairs = _fixed(payments.select("span", "debtor", "credit").distinct())
    ends = pairs.select("span", F.explode(F.array("debtor", "credit")).alias("party"))
    rank = _fixed(ends.groupBy("span", "party").agg(F.count("*").alias("n")).select(
        "span", "party", F.struct("n", "party").alias("rank")))
    ranked = pairs.join(rank.select("span", F.col("party").alias("debtor"), F.col("rank").alias("from")), ["span", "debtor"]).join(
        rank.select("span", F.col("party").alias("credit"), F.col("rank").alias("to")), ["span", "credit"])
    out = ranked.where(F.col("from") < F.col("to")).select("span", F.col("debtor").alias("a"), F.col("credit").alias("b"))
    back = ranked.where(F.col("to") < F.col("from")).select("span", F.col("credit").alias("a"), F.col("debtor").alias("c"))
    closing = pairs.select("span", F.col("debtor").alias("b"), F.col("credit").alias("c"))
    return out.join(back, ["span", "a"]).where(F.col("b") != F.col("c")).join(closing, ["span", "b", "c"]).select(
        "span", "a", "b", "c")


def three_party_cycles(transfers: DataFrame) -> DataFrame:
    """Money that returns to its first payer through three parties within 24 hours.

    Three payments, each later than the one before, where every receiver pays
    next and the last one pays the first payer; amounts need not match. Payments
    without a positive finite amount are left out. Every cycle is listed, also
    where cycles share payments. ``transfers`` has one row per ``seq``.
    """
    t = transfers.where(is_finite("amount") & (F.col("amount") > 0) & (F.col("debtor") != F.col("credit"))).select(
        "seq", "ts", "debtor", "credit", "amount", F.unix_date(utc_date("ts")).alias("day"))
    # A cycle that starts on a day ends on that day or the next: both are one span, named by the first.
    t = t.withColumn("span", F.explode(F.array("day", F.col("day") - 1)))
    rings = _fixed(_rings(t))
    turned = [rings.select("span", *(F.col(x).alias(y) for x, y in zip(order, ("p1", "p2", "p3"))))
              for order in (("a", "b", "c"), ("b", "c", "a"), ("c", "a", "b"))]
    rings = turned[0].unionByName(turned[1]).unionByName(turned[2])

    def step(n: int, payer: str, receiver: str) -> DataFrame:
        return t.select("span", F.col("debtor").alias(payer), F.col("credit").alias(receiver), F.col("seq").alias(f"seq{n}"),
                        F.unix_micros("ts").alias(f"at{n}"), F.col("amount").alias(f"amount{n}"), F.col("day").alias(f"day{n}"))

    found = (rings.join(step(1, "p1", "p2").where("day1 = span"), ["span", "p1", "p2"])
             .join(step(2, "p2", "p3"), ["span", "p2", "p3"]).where((F.col("at1") < F.col("at2")) & (F.col("at2") <= F.col("at1") + DAY_US))
             .join(step(3, "p3", "p1"), ["span", "p3", "p1"]).where((F.col("at2") < F.col("at3")) & (F.col("at3") <= F.col("at1") + DAY_US)))
    return found.select(
        F.col("seq1").alias("first_seq"), F.col("seq2").alias("second_seq"), F.col("seq3").alias("third_seq"),
        F.col("p1").alias("payer"), F.col("p2").alias("second_party"), F.col("p3").alias("third_party"),
        F.col("amount1").alias("first_amount"), F.col("amount3").alias("returned_amount"),
        F.floor((F.col("at3") - F.col("at1")) / 1000).cast("long").alias("gap_ms"))


RULES = ("structuring", "repeated", "returned", "cycled")


def laundering_cases(transfers: DataFrame) -> DataFrame:
    """Payments that a money-laundering rule marks, grouped into cases.

    Rules: several payments just under the reporting threshold within a day;
    a payment repeated within ten minutes; money returned within an hour; money
    that went round three parties within a day. Marked payments with a party in
    common belong to one case, named by its smallest ``seq``.
    """
    pairs, rings = round_trips(transfers), three_party_cycles(transfers)
    marks = {
        "structuring": structuring(transfers).select("seq"),
        "repeated": duplicate_payments(transfers).select("seq"),
        "returned": pairs.select(F.explode(F.array("first_seq", "return_seq")).alias("seq")),
        "cycled": rings.select(F.explode(F.array("first_seq", "second_seq", "third_seq")).alias("seq")),
    }
    marked = None
    for rule, seqs in marks.items():
        rows = seqs.select("seq", *(F.lit(r == rule).alias(r) for r in RULES))
        marked = rows if marked is None else marked.unionByName(rows)
    flags = marked.groupBy("seq").agg(*(F.max(r).alias(r) for r in RULES))
    found = _fixed(transfers.select("seq", "ts", "debtor", "credit", "amount").join(flags, "seq"))
    party = connected_components(found).select(F.col("party").alias("debtor"), "component")
    found = _fixed(found.join(party, "debtor"))
    cases = found.groupBy("component").agg(F.min("seq").alias("case_id"), F.count("*").alias("case_records"))
    return found.join(cases, "component").select("seq", "ts", "debtor", "credit", "amount", *RULES, "case_id", "case_records")
