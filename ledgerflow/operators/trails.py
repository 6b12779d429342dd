"""Which received money each payment passes on, oldest first.

Laid end to end, the money that a party receives covers a line, and so does the
money that its payments take from it. A payment spends from a receipt where their
stretches of the line overlap. Running sums give the stretches, and one ordered
scan finds the overlaps, so no payment is compared with all receipts of a party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import cents_to_amount, is_countable, to_cents
from ledgerflow.operators.ordered import carry_lasts, running_max_before, running_sums


def money_trails(transfers: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """``seq, source_seq, client, amount, held_ms``: payment ``seq`` spends ``amount`` of what ``client`` got by ``source_seq``.

    A payment spends what its debtor received before it (by ``ts``, then ``seq``)
    and has not spent yet, the oldest first. What that does not cover comes from
    elsewhere and gives no row; money received later does not make up for it.
    Amounts count in cents; those that balances leave out, that are not above 0
    or that go from a party to itself are left out. ``transfers`` has one row per ``seq``.
    """
    t = transfers.where(is_countable("amount") & (F.col("debtor") != F.col("credit"))).select(
        "seq", F.unix_micros("ts").alias("at"), "debtor", "credit", to_cents("amount").alias("cents")).where("cents > 0")
    nothing = F.lit(0).cast("long")
    leg = lambda client, got, paid: F.struct(F.col(client).alias("client"), got.alias("got"), paid.alias("paid"))
    legs = t.select("seq", "at", F.explode(F.array(
        leg("credit", F.col("cents"), nothing), leg("debtor", nothing, F.col("cents")))).alias("l")).select("seq", "at", "l.*")

    # Money from elsewhere: the most by which payments have exceeded receipts so far.
    order = ["at", "seq"]
    legs = running_sums(legs, "client", order, {"all_got": "got", "all_paid": "paid"}, num_chunks)
    legs = running_max_before(legs.withColumn("lacking", F.col("all_paid") - F.col("all_got")),
                              "client", order, "lacking", "most_lacking", num_chunks)
    before = F.greatest("most_lacking", nothing)
    receipt = F.col("got") > 0
    stretches = legs.select(
        "client", "seq", "at", receipt.alias("receipt"),
        F.when(receipt, F.col("all_got") - F.col("got")).otherwise(F.col("all_paid") - F.col("paid") - before).alias("start"),
        F.when(receipt, F.col("all_got")).otherwise(F.col("all_paid") - F.greatest(before, "lacking")).alias("end"),
    ).where("end > start")

    # Two stretches overlap from the later start on; there, both are the last ones begun.
    stretch = F.struct("seq", "at", "end")
    last = carry_lasts(stretches.select("client", "start", (~F.col("receipt")).alias("spent"),
                                        F.when(F.col("receipt"), stretch).alias("source"),
                                        F.when(~F.col("receipt"), stretch).alias("payment")),
                       "client", ["start", "spent"], {"from_source": "source", "by_payment": "payment"}, num_chunks)
    cents = F.least("from_source.end", "by_payment.end") - F.col("start")
    return last.where(F.col("by_payment").isNotNull() & F.col("from_source").isNotNull()).withColumn("cents", cents).where(
        "cents > 0").select(
        F.col("by_payment.seq").alias("seq"), F.col("from_source.seq").alias("source_seq"), "client",
        cents_to_amount("cents").alias("amount"), F.expr("(by_payment.at - from_source.at) div 1000").alias("held_ms"))
