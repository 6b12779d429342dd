"""Files posted to the logs, decoded tables read back, and files published as records."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.alerts import big_amount_alerts
from ledgerflow.plans import alerts, ingest
from ledgerflow.schemas import TRANSFER_LOG
from ledgerflow.sources.tables import read_table


def lines(spark, *texts, path="f1"):
    return spark.createDataFrame([(i, path, i, t) for i, t in enumerate(texts)], "line_id long, path string, line_no long, line string")


def test_posted_files_move_balances_and_raise_alerts(spark, scratch):
    log = spark.createDataFrame([(7, "Al", "Bo", 10.0)], "seq long, debtor string, credit string, amount double").withColumn(
        "ts", F.timestamp_seconds(F.lit(0)))
    first = lines(spark, "Bo;Al;20000.005;Rome", "Bo;Bo;1;Oslo", "Cy;Al;x;Rome", "Cy; Al;0.5;Rome")
    want = {("Al", 1, -10.0, -20000.01, -20010.01), ("Bo", 2, 10.0, 20000.01, 20010.01),
            (" Al", 1, 0.0, -0.5, -0.5), ("Cy", 1, 0.0, 0.5, 0.5)}
    for _ in range(2):                                                      # a rerun posts nothing
        assert {tuple(r) for r in ingest.post_transfer_files(first, log, scratch).collect()} == want
    posted = read_table(spark, scratch, "transfer_log")
    assert [r.seq for r in posted.orderBy("seq").collect()] == [8, 9, 10] and set(posted.columns) == set(TRANSFER_LOG.names)
    assert posted.where("part is null or ts is null").count() == 0
    assert [r.seq for r in big_amount_alerts(posted).collect()] == [8]
    assert [r.seq for r in alerts.big_amount_alert_job(spark, scratch).collect()] == [8]
    more = first.unionByName(lines(spark, "Bo;Al;5;Rome", path="f2"))
    assert {r.client: r.posted for r in ingest.post_transfer_files(more, log, scratch).collect()}["Al"] == -20005.01
    assert read_table(spark, scratch, "transfer_log").count() == 4
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [(2, "bad_amount")]


def test_typed_tables_and_quarantine(spark, data_dir, scratch):
    raw, registry = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("raw_records", "schema_registry"))
    rows = ingest.decode_topics(raw, registry, scratch)
    typed = spark.read.parquet(f"{scratch}/typed/bank-transfer-value-v1")
    assert typed.columns[5:] == ["amount", "debtor", "credit", "date", "location"]
    assert typed.count() == rows.where("schema_id = 101").count() > 0
    aside = spark.read.parquet(f"{scratch}/quarantine")
    assert aside.count() + rows.count() == raw.count() and aside.where("reason is null").count() == 0
    users = ingest.decode_users(raw.where("topic = 'user'"), registry, f"{scratch}/users")
    reasons = spark.read.parquet(f"{scratch}/users/quarantine")
    assert users.count() + reasons.count() == raw.where("topic = 'user'").count()
