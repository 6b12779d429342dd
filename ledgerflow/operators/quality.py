"""Data-quality reports on the logs: spellings, unknown parties, late and
misplaced records, the loader's date text, and printable lines.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_date_text
from ledgerflow.functions.render import json_object
from ledgerflow.functions.text import normal_form
from ledgerflow.operators.ordered import running_max_before

LOG_PARTITIONS = 3


def location_variants(transfers: DataFrame) -> DataFrame:
    """Stored locations whose normal form (NFC, trimmed, lower case) is shared
    with another stored spelling: ``normal, location, transfers``."""
    per = transfers.groupBy("location").agg(F.count(F.lit(1)).alias("transfers")) \
        .withColumn("normal", normal_form("location"))
    multi = per.groupBy("normal").agg(F.count(F.lit(1)).alias("_spellings")) \
        .where(F.col("_spellings") > 1)
    return per.join(multi.select("normal"), "normal").select("normal", "location", "transfers")


def near_miss_names(transfers: DataFrame, user_log: DataFrame) -> DataFrame:
    """Receivers matching no user key exactly but matching one after
    normalisation: ``credit, matched_key, candidates, transfers``."""
    keys = user_log.where(F.col("key").isNotNull()).select("key").distinct()
    credits = transfers.groupBy("credit").agg(F.count(F.lit(1)).alias("transfers"))
    unmatched = credits.join(keys.withColumnRenamed("key", "credit"), "credit", "left_anti")
    nk = keys.withColumn("normal", normal_form("key")).groupBy("normal").agg(
        F.min("key").alias("matched_key"), F.count(F.lit(1)).alias("candidates"))
    return (unmatched.withColumn("normal", normal_form("credit")).join(nk, "normal")
            .select("credit", "matched_key", "candidates", "transfers"))


def unknown_parties(transfers: DataFrame, users: DataFrame) -> DataFrame:
    """Transfers whose receiver or payer is not a current user key."""
    known = users.select(F.col("key").alias("_u"), F.lit(True).alias("_known"))
    c = known.select(F.col("_u").alias("credit"), F.col("_known").alias("credit_known"))
    d = known.select(F.col("_u").alias("debtor"), F.col("_known").alias("debtor_known"))
    j = transfers.join(c, "credit", "left").join(d, "debtor", "left")
    ck = F.coalesce("credit_known", F.lit(False))
    dk = F.coalesce("debtor_known", F.lit(False))
    return (j.where(~ck | ~dk)
            .select("seq", "credit", "debtor", ck.alias("credit_known"), dk.alias("debtor_known"),
                    (F.col("key").isNull() | (F.col("key") != F.col("credit"))).alias("key_mismatch")))


def expected_partition(key, partitions: int = LOG_PARTITIONS):
    """The log partition a key hashes to: CRC-32 of its UTF-8 bytes modulo the
    partition count; null keys have none."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.crc32(k.cast("binary")) % partitions).cast("int")


def key_partition_audit(transfers: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Per log partition: records, null keys, keys that differ from the
    receiver, and records stored in another partition than their key hashes
    to."""
    exp = expected_partition("key", partitions)
    return (transfers.groupBy("part").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("key").isNotNull() & (F.col("key") != F.col("credit")), 1))
        .alias("key_not_credit"),
        F.count(F.when(F.col("key").isNotNull() & (exp != F.col("part")), 1))
        .alias("wrong_partition"))
        .orderBy("part"))


def late_records(transfers: DataFrame, grace_seconds: int = 86400,
                 num_chunks: int | None = None) -> DataFrame:
    """Records whose ts is more than ``grace_seconds`` behind the greatest ts
    of all records with a smaller seq. The running maximum over the whole log
    in seq order is a range-partitioned scan, not a single-task window."""
    t = transfers.select("seq", "key", "ts", F.lit(0).alias("_all"))
    t = running_max_before(t, "_all", ["seq"], "ts", "high_ts", num_chunks)
    lag_us = F.unix_micros("high_ts") - F.unix_micros("ts")
    return (t.where(F.col("high_ts").isNotNull() & (lag_us > grace_seconds * 1_000_000))
            .select("seq", "key", "ts", "high_ts", F.floor(lag_us / 1000).cast("long").alias("lateness_ms")))


def date_text_lag(transfers: DataFrame) -> DataFrame:
    t = transfers.withColumn("date_ts", parse_date_text("date"))
    lag_us = F.unix_micros("date_ts") - F.unix_micros("ts")
    lag_ms = F.when(lag_us >= 0, F.floor(lag_us / 1000)).otherwise(F.ceil(lag_us / 1000))
    return t.select("seq", "date_ts", lag_ms.cast("long").alias("lag_ms"))


def debug_lines(transfers: DataFrame) -> DataFrame:
    """``key, {json value}`` per record, fields in schema order."""
    value = json_object([("amount", F.col("amount"), "double"),
                         ("debtor", F.col("debtor"), "string"),
                         ("credit", F.col("credit"), "string"),
                         ("date", F.col("date"), "string"),
                         ("location", F.col("location"), "string")])
    line = F.concat(F.coalesce(F.col("key"), F.lit("null")), F.lit(", "), value)
    return transfers.select("seq", line.alias("line"))


def print_lines(lines: DataFrame) -> None:
    """Print every ``line`` to the console of the executor that holds it."""

    def show(rows) -> None:
        for row in rows:
            print(row.line)
        sys.stdout.flush()

    lines.select("line").foreachPartition(show)


def location_mismatch_rate(joined: DataFrame) -> DataFrame:
    """Per key, the share of joined transfers made away from the user's city."""
    away = F.col("location") != F.col("user_city")
    return (joined.groupBy("key").agg(F.count(F.lit(1)).alias("transfers"),
                                      F.count(F.when(away, 1)).alias("away"))
            .withColumn("rate", F.col("away") / F.col("transfers")))
