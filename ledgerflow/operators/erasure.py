"""Erasure requests: deleted users' names give way to pseudonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.changelog import compact_log


def erased_names(user_log: DataFrame) -> DataFrame:
    """``key`` of every user whose latest record is a delete; users created again stay."""
    return compact_log(user_log.select("key", "seq", "deleted")).where("deleted").select("key")


def with_pseudonyms(transfers: DataFrame, names: DataFrame, secret: str,
                    columns: tuple[str, ...] = ("key", "debtor", "credit")) -> DataFrame:
    """``transfers`` with a pseudonym wherever ``columns`` hold one of ``names``.

    The pseudonym is the SHA-256 of the secret and the name. One name has one
    pseudonym everywhere, so counts and balances per party stay as they were.
    """
    out = transfers
    for column in columns:
        found = names.select(F.col("key").alias("_erased"))
        out = out.join(found, F.col(column) == F.col("_erased"), "left").withColumn(column, F.when(
            F.col("_erased").isNotNull(), F.sha2(F.concat(F.lit(secret), column), 256)).otherwise(F.col(column))).drop("_erased")
    return out.select(transfers.columns)
