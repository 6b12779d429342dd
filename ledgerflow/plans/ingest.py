"""Ingest jobs: raw text files and binary topic records into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import cents_to_amount
from ledgerflow.functions.dates import utc_instant
from ledgerflow.operators.balances import balance_cents, cent_legs
from ledgerflow.operators.ordered import running_sum
from ledgerflow.operators.quality import expected_partition
from ledgerflow.plans.common import run_dir, table, transfers
from ledgerflow.sources import text_lines as TL
from ledgerflow.sources.wire import (BALANCE_FIELDS, TRANSFER_FIELDS, USER_FIELDS, decode_records, encode_records,
                                     encode_transfers, field_value, has_fields, registry_fields)

TRANSFER_SCHEMA_ID = 101
USER_SCHEMA_ID = 102
BALANCE_SCHEMA_ID = 106
USER_TOPIC = "user"


def _held(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, made empty with the columns of ``like`` if there is none."""
    like.limit(0).write.mode("ignore").parquet(path)
    return spark.read.schema(like.schema).parquet(path)


def load_files(lines: DataFrame, parse, out: str, name: str = "log", after: int = -1) -> DataFrame:
    """Append the accepted lines of files to the log ``out/name.parquet`` and return the whole log.

    Rows get their own ``seq``, from ``after`` on in file order, the partition of
    their key and a load time, so that every job on that log can read them.
    Rejected lines go to ``out/quarantine`` with a reason. A line is known by its
    file and number: a rerun adds nothing, a file that grew gives only its new
    lines, and a load that broke off is completed by the next one.
    """
    spark = lines.sparkSession
    ok, bad = parse(lines)
    if "ts" not in ok.columns:
        ok = ok.withColumn("ts", F.current_timestamp())
    ok = ok.withColumns({"seq": F.lit(0).cast("long"), "part": expected_partition("key")})
    line = ["path", "line_no"]
    for rows, path in ((bad, f"{out}/quarantine"), (ok, f"{out}/{name}.parquet")):
        held = _held(spark, path, rows)
        new = rows.join(held.select(line), line, "left_anti")
        if rows is ok:
            last = max(after, held.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0])
            numbered = running_sum(new.withColumn("_all", F.lit(0)), "_all", [*line, "line_id"],
                                   F.lit(1).cast("long"), "_n")
            new = numbered.withColumn("seq", F.col("_n") + last)
        if not new.isEmpty():
            new.select(held.columns).write.mode("append").parquet(path)
    return spark.read.schema(ok.schema).parquet(f"{out}/{name}.parquet")


def load_user_files(spark: SparkSession, base: str) -> DataFrame:
    """Append raw user files to a user changelog."""
    res = load_files(table(spark, base, "user_lines"), TL.parse_user_lines, run_dir(spark, "load_user_files"), "user_log")
    return res.select("line_id", "key", "name", "city", "deleted")


def load_transfer_files(spark: SparkSession, base: str) -> DataFrame:
    """Append raw transfer files to a transfer log."""
    res = load_files(table(spark, base, "transfer_lines"), TL.parse_transfer_lines,
                     run_dir(spark, "load_transfer_files"), "transfer_log")
    return res.select("line_id", "key", "ts", "amount", "debtor", "credit", "date", "location")


def post_transfer_files(lines: DataFrame, log: DataFrame, out: str) -> DataFrame:
    """Post transfer files on top of a transfer log and report what that does to balances.

    The new records go to ``out/transfer_log.parquet`` with offsets after those
    of ``log``. Returns ``client, lines, opening, posted, closing`` for every
    party that an accepted line names: the lines naming it, its balance over
    ``log``, the sum of its new legs, and both together.
    """
    last = log.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
    posted = load_files(lines, TL.parse_transfer_lines, out, "transfer_log", last)
    named = posted.select("seq", F.explode(F.array_distinct(F.array("debtor", "credit"))).alias("client"))
    counts = named.groupBy("client").agg(F.count("*").alias("lines"))
    cents = lambda rows, name: balance_cents(cent_legs(rows)).withColumnRenamed("cents", name)
    return (counts.join(cents(posted, "_posted"), "client", "left").join(cents(log, "_opening"), "client", "left")
            .na.fill(0, ["_posted", "_opening"]).select(
                "client", "lines", cents_to_amount("_opening").alias("opening"), cents_to_amount("_posted").alias("posted"),
                cents_to_amount(F.col("_opening") + F.col("_posted")).alias("closing")))


def post_transfer_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Post the landed transfer files after the transfer log; balances of all parties they name."""
    log = transfers(spark, base, "debtor", "credit", "amount", "ts")
    return post_transfer_files(table(spark, base, "transfer_lines"), log, run_dir(spark, "post_transfer_files"))


def publish_files_job(spark: SparkSession, base: str, load_time: str = "2024-04-01 00:00:00") -> DataFrame:
    """Publish the landed user and transfer files as binary records, users first.

    Records are numbered without gaps by kind, path (in byte order), line number
    and line id, and written to one folder per topic; rejected lines are set
    aside with a reason.
    """
    out = run_dir(spark, "publish_files")
    users, bad_users = TL.parse_user_lines(table(spark, base, "user_lines"))
    moved, bad_moved = TL.parse_transfer_lines(table(spark, base, "transfer_lines"), utc_instant(load_time))
    bad_users.unionByName(bad_moved).write.parquet(f"{out}/quarantine")
    keep = ["topic", "kind", "path", "line_no", "line_id"]
    parts = [encode_records(rows.withColumns({"topic": F.lit(topic), "kind": F.lit(n)}), "key", fields, schema, keep)
             for n, (rows, topic, fields, schema) in enumerate((
                 (users, USER_TOPIC, USER_FIELDS, USER_SCHEMA_ID), (moved, "bank-transfer", TRANSFER_FIELDS, TRANSFER_SCHEMA_ID)))]
    rows = parts[0].unionByName(parts[1]).withColumn("_all", F.lit(0))
    numbered = running_sum(rows, "_all", keep[1:], F.lit(1).cast("long"), "log_pos")
    numbered.select("log_pos", "topic", "line_id", "key", "value").write.partitionBy("topic").parquet(f"{out}/topics")
    return spark.read.parquet(f"{out}/topics").select("log_pos", "topic", "line_id", "key", "value")


def ingest_reject_report(spark: SparkSession, base: str) -> DataFrame:
    return TL.reject_report(table(spark, base, "user_lines"), table(spark, base, "transfer_lines"))


def user_file_latest(spark: SparkSession, base: str) -> DataFrame:
    return TL.latest_user_lines(table(spark, base, "user_lines"))


def write_typed(rows: DataFrame, registry: DataFrame, out: str) -> None:
    """Write decoded records to one table per schema, ``out/<subject>-v<version>``, with the schema's own columns."""
    for schema in registry_fields(registry).collect():                 # one row per registered schema
        fields = [field_value(rows, name, kind).alias(name)
                  for name, kind in zip(schema.field_names, schema.field_types)]
        rows.where(F.col("schema_id") == schema.schema_id).select(
            "log_pos", "topic", "part", "ts", F.col("key").alias("record_key"), *fields).write.parquet(
            f"{out}/{schema.subject}-v{schema.version}")


def decode_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Decode all topics, write a typed table per schema and set the rest aside with a reason."""
    out = run_dir(spark, "decode_topic_records")
    return decode_topics(table(spark, base, "raw_records"), table(spark, base, "schema_registry"), out).select(
        "log_pos", "topic", "key", "schema_id", "value_json")


def decode_topics(raw: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Decode records once to ``out/decoded`` and ``out/quarantine``, then write typed tables from there."""
    rows, rejects = decode_records(raw, registry)
    rows.write.parquet(f"{out}/decoded")
    rejects.write.parquet(f"{out}/quarantine")
    rows = raw.sparkSession.read.schema(rows.schema).parquet(f"{out}/decoded")
    write_typed(rows, registry, f"{out}/typed")
    return rows


def decode_user_topic(spark: SparkSession, base: str) -> DataFrame:
    """The typed user changelog of the binary user topic; skipped records are set aside with a reason."""
    out = run_dir(spark, "decode_user_topic")
    return decode_users(table(spark, base, "raw_records").where(F.col("topic") == USER_TOPIC),
                        table(spark, base, "schema_registry"), out)


def decode_users(raw: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Decode user records to ``out/user_log.parquet``, a record without a value as a delete, the rest to ``out/quarantine``."""
    rows, rejects = decode_records(raw, registry)
    reason = F.when(F.col("key").isNull(), "no_key").when(
        F.col("value_json").isNotNull() & ~has_fields(["name", "city"]), "other_schema")
    rows = rows.withColumn("reason", reason)
    rejects.unionByName(rows.where("reason is not null").select("log_pos", "topic", "reason")).write.parquet(f"{out}/quarantine")
    users = rows.where("reason is null").select(
        F.col("log_pos").alias("seq"), "part", "key", "ts", field_value(rows, "name", "string").alias("name"),
        field_value(rows, "city", "string").alias("city"), F.col("value_json").isNull().alias("deleted"))
    users.write.parquet(f"{out}/user_log.parquet")
    return raw.sparkSession.read.schema(users.schema).parquet(f"{out}/user_log.parquet")


def encode_topic_records(spark: SparkSession, base: str) -> DataFrame:
    # All columns as stored: a distinct would normalise NaN payloads and -0.0.
    return encode_transfers(transfers(spark, base), TRANSFER_SCHEMA_ID)


def encode_balance_records(spark: SparkSession, base: str) -> DataFrame:
    """Current balances as binary user-balance records keyed by client, ready
    to publish to the compacted balance topic."""
    from ledgerflow.operators.balances import balances, cent_legs
    b = balances(cent_legs(transfers(spark, base, "debtor", "credit", "amount", "ts")))
    return encode_records(b, "client", BALANCE_FIELDS, BALANCE_SCHEMA_ID, keep=["client"])


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected line of the raw user and transfer files, with a reason."""
    _, bad_users = TL.parse_user_lines(table(spark, base, "user_lines"))
    _, bad_transfers = TL.parse_transfer_lines(table(spark, base, "transfer_lines"))
    return (bad_users.withColumn("kind", F.lit("user"))
            .unionByName(bad_transfers.withColumn("kind", F.lit("transfer")))
            .select("kind", "line_id", "path", "line_no", "line", "reason"))


def undecodable_records(spark: SparkSession, base: str) -> DataFrame:
    """Binary topic records set aside by the decoder, with the reason."""
    _, rejects = decode_records(table(spark, base, "raw_records"), table(spark, base, "schema_registry"))
    return rejects
