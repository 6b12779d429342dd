"""Changelogs read as tables: latest version per key, compaction, history.

A changelog row with ``deleted = true`` is a tombstone for its key. The
latest version is the row with the greatest log offset ``seq``, whatever its
record time. ``max_by`` aggregates partially before the shuffle, so a key
with many versions costs no more than one with few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import next_row


def compact_log(changelog: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """Keep only the latest row per key, tombstones included; columns unchanged."""
    cols = changelog.columns
    latest = F.max_by(F.struct(*cols), F.col(order))
    return (changelog.where(F.col(key).isNotNull())
            .groupBy(key).agg(latest.alias("_r")).select("_r.*"))


def latest_by_key(changelog: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """The current table: latest row per key, keys whose latest row is a
    delete removed."""
    return compact_log(changelog, key, order).where(~F.col("deleted"))


def current_users(user_log: DataFrame) -> DataFrame:
    """Current users: ``key, city, seq, ts`` of each live key's latest version."""
    return latest_by_key(user_log).select("key", "city", "seq", "ts")


def user_change_counts(user_log: DataFrame) -> DataFrame:
    """Per key: versions, deletes, distinct cities, first/last ts, and whether
    the key exists now."""
    return user_log.groupBy("key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("deleted"), 1)).alias("deletes"),
        F.countDistinct("city").alias("cities"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (~F.max_by("deleted", "seq")).alias("current"))


def city_history(user_log: DataFrame, num_chunks: int | None = None) -> DataFrame:
    """Validity intervals: each non-delete version is in force from its ts to
    the ts of the key's next version (by ts, then seq), open when last.
    Versions superseded at the same instant are left out."""
    v = next_row(user_log, "key", ["ts", "seq"], "ts", "valid_to", num_chunks)
    return (v.where(~F.col("deleted"))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ts")))
            .select("key", "city", "seq", F.col("ts").alias("valid_from"), "valid_to"))


def upsert_current(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changelog rows into a current table (``key, city, seq, ts``):
    per key the greatest seq wins; a delete removes the key. Applying the
    same changes twice gives the same table."""
    held = current.select("key", "city", "seq", "ts", F.lit(False).alias("deleted"))
    new = changes.select("key", "city", "seq", "ts", "deleted")
    return latest_by_key(held.unionByName(new)).select("key", "city", "seq", "ts")
