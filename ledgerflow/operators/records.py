"""Per-record operators on the transfer log: copies, keys and legs.

The log redelivers some records as exact copies under the same offset
(``seq``), so every job that counts records reduces them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(transfers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``seq``. Copies are identical, so any one may stay.

    With ``columns``, only ``seq`` and those columns are kept and the copies
    are removed by a distinct over them: a hash aggregation, and filters on
    those columns can move below it to the Parquet scan. Without, every
    column is kept as stored. Streams use ``distinct_stream_records``.
    """
    if columns is None:
        return transfers.dropDuplicates(["seq"])
    return transfers.select("seq", *[c for c in columns if c != "seq"]).distinct()


def distinct_stream_records(transfers: DataFrame) -> DataFrame:
    """Streaming form of ``distinct_records``: a copy arriving in a later
    micro-batch is dropped. Offsets are never forgotten, so a record counts
    however late it comes; the state holds one offset per record."""
    return transfers.dropDuplicates(["seq"])


def redelivered_records(transfers: DataFrame) -> DataFrame:
    """Records delivered more than once: ``seq, copies, credit, amount``.
    Copies are identical, so grouping by the offset with the reported fields
    counts them with a hash aggregation."""
    return (transfers.groupBy("seq", "credit", "amount")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("seq", "copies", "credit", "amount"))


def self_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers whose payer and receiver are the same exact text."""
    return (distinct_records(transfers, ["credit", "debtor", "amount", "ts"])
            .where(F.col("debtor") == F.col("credit"))
            .select("seq", "credit", "amount", "ts"))


def key_by(df: DataFrame, field: str) -> DataFrame:
    """Set the record key from a value field (``name``, ``credit``, ``client``)."""
    return df.withColumn("key", F.col(field))


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Split each transfer into a debit leg (0) for the debtor, with minus the
    amount, and a credit leg (1) for the receiver. One scan, no shuffle."""
    legs = F.array(
        F.struct(F.col("debtor").alias("client"), (-F.col("amount")).alias("amount")),
        F.struct(F.col("credit").alias("client"), F.col("amount").alias("amount")))
    return (transfers.select("seq", "ts", F.posexplode(legs).alias("leg", "l"))
            .select("seq", F.col("leg").cast("int").alias("leg"),
                    F.col("l.client").alias("client"), F.col("l.amount").alias("amount"), "ts"))
