"""The four pipelines on stable folders: a second start resumes and adds nothing."""

from __future__ import annotations

from ledgerflow.operators import alerts as A
from ledgerflow.operators import balances as B
from ledgerflow.operators.records import distinct_records
from ledgerflow.plans import pipelines
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming.sinks import BatchLog, run_to_end


def test_pipelines_resume_without_repeating(spark, data_dir, scratch):
    topics = f"{data_dir}/sf0.001"
    for _ in range(2):
        for q in pipelines.start_all(spark, topics, scratch):
            run_to_end(q)
    t = distinct_records(read_table(spark, topics, "transfer_log"))
    big = spark.read.parquet(f"{scratch}/alert-huge-amount")
    assert big.count() == A.big_amount_alerts(t).count() == big.select("seq").distinct().count()
    bursts = J.burst_alert_table(spark, f"{scratch}/alert-too-many-operations")
    assert bursts.count() == A.burst_alerts(t).count()
    away = BatchLog(f"{scratch}/alert-different-location").read(spark)
    assert away.count() == away.select("seq").distinct().count() > 0
    got = {r["client"]: r["amount"] for r in J.balance_view(spark, f"{scratch}/user-balance").collect()}
    want = {r["client"]: r["amount"] for r in B.balances(B.cent_legs(t)).collect()}
    assert got == want
