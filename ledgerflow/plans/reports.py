"""Reports over the transfer log: rankings, volumes, distributions, sketches,
record-level checks and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import utc_date
from ledgerflow.operators import quality as Q
from ledgerflow.operators import records as R
from ledgerflow.operators import sketches as K
from ledgerflow.operators import volume as V
from ledgerflow.plans.common import run_dir, stream, stream_partitions, table, transfers
from ledgerflow.schemas import TRANSFER_LOG
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming.sinks import run_to_end


def top_receivers(spark: SparkSession, base: str) -> DataFrame:
    return V.top_parties(transfers(spark, base, "credit", "amount"), "credit", "received")


def top_payers(spark: SparkSession, base: str) -> DataFrame:
    return V.top_parties(transfers(spark, base, "debtor", "amount"), "debtor", "paid")


def hourly_volume_by_location(spark: SparkSession, base: str) -> DataFrame:
    return V.hourly_by_location(transfers(spark, base, "location", "ts", "amount"))


def volume_rollup(spark: SparkSession, base: str) -> DataFrame:
    return V.volume_rollup(transfers(spark, base, "location", "ts", "amount"))


def counterparty_pairs(spark: SparkSession, base: str) -> DataFrame:
    return V.counterparty_pairs(transfers(spark, base, "debtor", "credit", "amount", "ts"))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    return V.amount_histogram(transfers(spark, base, "amount"))


def amount_percentiles_by_location(spark: SparkSession, base: str) -> DataFrame:
    return V.percentiles_by_location(transfers(spark, base, "location", "amount"))


def first_digit_profile(spark: SparkSession, base: str) -> DataFrame:
    return V.first_digit_profile(transfers(spark, base, "credit", "amount"))


def amount_outliers_by_receiver(spark: SparkSession, base: str) -> DataFrame:
    return V.robust_outliers(transfers(spark, base, "credit", "amount"))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return K.approx_quantiles(transfers(spark, base, "location", "amount"))


def approx_distinct_counterparties(spark: SparkSession, base: str) -> DataFrame:
    return K.distinct_counterparties(transfers(spark, base, "credit", "debtor"))


def approx_heavy_receivers(spark: SparkSession, base: str) -> DataFrame:
    return K.heavy_receivers(transfers(spark, base, "credit"))


def approx_daily_active_parties(spark: SparkSession, base: str) -> DataFrame:
    return K.daily_active_parties(transfers(spark, base, "ts", "debtor", "credit"))


def self_transfers(spark: SparkSession, base: str) -> DataFrame:
    return R.self_transfers(table(spark, base, "transfer_log"))


def location_variant_report(spark: SparkSession, base: str) -> DataFrame:
    return Q.location_variants(transfers(spark, base, "location"))


def key_partition_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per log partition: records, null keys, keys differing from the
    receiver, and records whose key hashes to another partition."""
    return Q.key_partition_audit(transfers(spark, base, "part", "key", "credit"))


def redelivered_records_report(spark: SparkSession, base: str) -> DataFrame:
    return R.redelivered_records(table(spark, base, "transfer_log"))


def date_text_parse(spark: SparkSession, base: str) -> DataFrame:
    return Q.date_text_lag(transfers(spark, base, "date", "ts"))


def debug_print_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Print one line per stored row (copies included) and return the lines."""
    lines = Q.debug_lines(table(spark, base, "transfer_log"))
    Q.print_lines(lines)
    return lines


def dedup_transfer_log(spark: SparkSession, base: str) -> DataFrame:
    """Stream the log, dropping redelivered copies, into a table."""
    out = run_dir(spark, "dedup_transfer_log")
    run_to_end(J.dedup_job(stream(spark, base, "transfer_log"), f"{out}/transfers",
                           f"{out}/checkpoint",
                           partitions=stream_partitions(spark, base, "transfer_log")))
    return spark.read.schema(TRANSFER_LOG).parquet(f"{out}/transfers")


def export_by_day(df: DataFrame, path: str) -> None:
    """Write records into ``path`` partitioned by UTC day; only the days
    present in ``df`` are replaced (dynamic partition overwrite). A range
    exchange on (day, ts) gives each task a contiguous slice of time, so a
    busy day is split over several tasks and each task writes few files."""
    (df.withColumn("day", utc_date("ts"))
     .repartitionByRange("day", "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def transfer_log_daily_export(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "daily_export")
    export_by_day(transfers(spark, base), f"{out}/transfers")
    return spark.read.parquet(f"{out}/transfers").select(*TRANSFER_LOG.fieldNames(), "day")
