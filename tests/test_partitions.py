"""Steps over more data get more tasks, and shuffle only what they need."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.operators.alerts import operations_per_window
from ledgerflow.plans.alerts import all_alerts


def test_sliding_windows_are_counted_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(config, "TARGET_PARTITION_BYTES", 1000)
    rows = spark.range(500).select(F.col("id").cast("string").alias("key"), F.timestamp_seconds("id").alias("ts"))
    assert operations_per_window(rows, slide="1 second").rdd.getNumPartitions() == 8


def test_streams_get_partitions_for_rows_larger_than_their_files(spark, scratch, monkeypatch):
    with open(os.path.join(scratch, "part"), "wb") as f:
        f.write(bytes(2000))
    monkeypatch.setattr(config, "TARGET_PARTITION_BYTES", 1000)
    assert config.partitions_for_paths(spark, scratch) == 8


def test_alerts_read_only_the_columns_of_their_rules(spark, data_dir):
    plan = all_alerts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "debtor" not in plan
