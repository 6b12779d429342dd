"""Stream jobs over several micro-batches equal the batch results, and a
restart after a failure neither loses nor repeats work."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import alerts as A
from ledgerflow.operators import balances as B
from ledgerflow.operators.changelog import current_users
from ledgerflow.operators.records import distinct_records
from ledgerflow.sources.tables import read_log, read_table
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming import sinks as S

PARTS = 4


def _split(spark, base, name, folder, parts=range(PARTS)):
    """Write the table as several files in arrival (seq) order."""
    df = read_table(spark, base, name)
    lo_hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (lo_hi[1] - lo_hi[0]) // PARTS + 1
    for i in parts:
        part = df.where((F.col("seq") >= lo_hi[0] + i * step) & (F.col("seq") < lo_hi[0] + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _stream(spark, folder, name):
    return read_log(spark, folder, name, stream=True, max_files_per_trigger=1)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_balances_stream_equals_batch(spark, small, scratch):
    src = _split(spark, small, "transfer_log", f"{scratch}/in")
    q = J.user_balance_job(_stream(spark, src, "transfer_log"), f"{scratch}/bal", f"{scratch}/ck",
                           leaderboard=f"{scratch}/top")
    S.run_to_end(q)
    assert len(S.BatchLog(f"{scratch}/bal").committed(spark)) == PARTS
    got = {r["client"]: r["amount"] for r in J.balance_view(spark, f"{scratch}/bal").collect()}
    want = {r["client"]: r["amount"] for r in
            B.balances(B.cent_legs(distinct_records(read_table(spark, small, "transfer_log")))).collect()}
    assert got == pytest.approx(want)
    top = S.read_snapshot(spark, f"{scratch}/top").orderBy("rank").collect()
    assert [r["client"] for r in top] == [c for c, _ in sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]]


def test_balance_restart_after_failure(spark, small, scratch, monkeypatch):
    src = _split(spark, small, "transfer_log", f"{scratch}/in", parts=range(2))
    real = S.BatchLog.write_batch
    failed = {"done": False}

    def flaky(self, df, batch_id):
        real(self, df, batch_id)
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("made-up failure after the write, before the commit")

    monkeypatch.setattr(S.BatchLog, "write_batch", flaky)
    with pytest.raises(Exception):
        S.run_to_end(J.user_balance_job(_stream(spark, src, "transfer_log"), f"{scratch}/bal", f"{scratch}/ck"))
    # Restart on the same checkpoint, with the rest of the files landed meanwhile.
    _split(spark, small, "transfer_log", src, parts=range(2, PARTS))
    S.run_to_end(J.user_balance_job(_stream(spark, src, "transfer_log"), f"{scratch}/bal", f"{scratch}/ck"))
    got = {r["client"]: r["amount"] for r in J.balance_view(spark, f"{scratch}/bal").collect()}
    want = {r["client"]: r["amount"] for r in
            B.balances(B.cent_legs(distinct_records(read_table(spark, small, "transfer_log")))).collect()}
    assert got == pytest.approx(want)
    assert sum(got.values()) == pytest.approx(0.0, abs=1e-6)


def test_bursts_and_dedup_stream_equal_batch(spark, small, scratch):
    src = _split(spark, small, "transfer_log", f"{scratch}/in")
    # Redeliver the first file's records in a later file.
    spark.read.parquet(src).limit(50).coalesce(1).write.mode("append").parquet(src)
    S.run_to_end(J.burst_alert_job(_stream(spark, src, "transfer_log"), f"{scratch}/burst", f"{scratch}/ck1"))
    S.run_to_end(J.dedup_job(_stream(spark, src, "transfer_log"), f"{scratch}/dedup", f"{scratch}/ck2"))
    S.run_to_end(J.big_amount_alert_job(_stream(spark, src, "transfer_log"), f"{scratch}/big", f"{scratch}/ck3"))
    batch = distinct_records(read_table(spark, small, "transfer_log"))
    cols = ["key", "window_start", "count"]
    assert _rows(J.burst_alert_table(spark, f"{scratch}/burst"), cols) == _rows(A.burst_alerts(batch), cols)
    dedup = spark.read.parquet(f"{scratch}/dedup")
    assert dedup.count() == batch.count() == dedup.select("seq").distinct().count()
    assert _rows(spark.read.parquet(f"{scratch}/big"), ["seq"]) == _rows(A.big_amount_alerts(batch), ["seq"])


def test_user_table_stream_equals_current_users(spark, small, scratch):
    src = _split(spark, small, "user_log", f"{scratch}/in")
    S.run_to_end(J.user_table_job(_stream(spark, src, "user_log"), f"{scratch}/users", f"{scratch}/ck"))
    cols = ["key", "city", "seq"]
    want = _rows(current_users(read_table(spark, small, "user_log")), cols)
    assert _rows(J.user_table(spark, f"{scratch}/users"), cols) == want
    # Replaying the same increments into a new run changes nothing.
    S.run_to_end(J.user_table_job(_stream(spark, src, "user_log"), f"{scratch}/users", f"{scratch}/ck-again"))
    assert _rows(J.user_table(spark, f"{scratch}/users"), cols) == want


def test_snapshot_replaces_atomically(spark, scratch):
    S.publish_snapshot(spark.range(3), f"{scratch}/t")
    first = S.read_snapshot(spark, f"{scratch}/t").count()
    S.publish_snapshot(spark.range(5), f"{scratch}/t")
    assert (first, S.read_snapshot(spark, f"{scratch}/t").count()) == (3, 5)


def _split_by_time(spark, base, folder):
    """Write the transfer log as several files in time order."""
    df = read_table(spark, base, "transfer_log")
    lo, hi = [x.timestamp() for x in df.agg(F.min("ts"), F.max("ts")).first()]
    step = (hi - lo) / PARTS + 1
    for i in range(PARTS):
        a, b = lo + i * step, lo + (i + 1) * step
        df.where((F.unix_micros("ts") >= int(a * 1e6)) & (F.unix_micros("ts") < int(b * 1e6))) \
            .coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_balance_updates_stream_equals_batch(spark, small, scratch):
    src = _split_by_time(spark, small, f"{scratch}/in")
    S.run_to_end(J.balance_updates_job(_stream(spark, src, "transfer_log"), f"{scratch}/upd", f"{scratch}/ck"))
    cols = ["client", "seq", "leg", "balance"]
    legs = B.cent_legs(distinct_records(read_table(spark, small, "transfer_log")))
    want = _rows(B.balance_updates(legs), cols)
    assert _rows(J.balance_update_log(spark, f"{scratch}/upd"), cols) == want
    # Compaction keeps the latest update per client and reads stay the same.
    before = _rows(J.BatchLog(f"{scratch}/upd").latest(spark, ["client"], ["ts", "seq", "leg"], J.UPDATE_SCHEMA),
                   ["client", "balance"])
    assert J.compact_balances(spark, f"{scratch}/upd") is not None
    after = _rows(J.BatchLog(f"{scratch}/upd").latest(spark, ["client"], ["ts", "seq", "leg"], J.UPDATE_SCHEMA),
                  ["client", "balance"])
    assert before == after == sorted((r["client"], r["amount"]) for r in B.balances(legs).collect())


def test_balance_view_after_compaction(spark, small, scratch):
    src = _split(spark, small, "transfer_log", f"{scratch}/in", parts=range(2))
    S.run_to_end(J.user_balance_job(_stream(spark, src, "transfer_log"), f"{scratch}/bal", f"{scratch}/ck"))
    J.compact_balances(spark, f"{scratch}/bal")
    _split(spark, small, "transfer_log", src, parts=range(2, PARTS))
    S.run_to_end(J.user_balance_job(_stream(spark, src, "transfer_log"), f"{scratch}/bal", f"{scratch}/ck"))
    got = {r["client"]: r["amount"] for r in J.balance_view(spark, f"{scratch}/bal").collect()}
    want = {r["client"]: r["amount"] for r in
            B.balances(B.cent_legs(distinct_records(read_table(spark, small, "transfer_log")))).collect()}
    assert got == pytest.approx(want)


def _split_table_by_time(spark, base, name, folder):
    """Write a table as several files cut at the same instants for every
    table, so that records of one time slice land in the same micro-batch."""
    df = read_table(spark, base, name)
    both = read_table(spark, base, "transfer_log").select("ts").unionByName(
        read_table(spark, base, "user_log").select("ts"))
    lo, hi = [x.timestamp() for x in both.agg(F.min("ts"), F.max("ts")).first()]
    step = (hi - lo) / PARTS + 1
    for i in range(PARTS):
        a, b = int((lo + i * step) * 1e6), int((lo + (i + 1) * step) * 1e6)
        df.where((F.unix_micros("ts") >= a) & (F.unix_micros("ts") < b)) \
            .coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_debug_print_stream_runs(spark, small):
    from ledgerflow.operators.quality import debug_lines
    q = J.debug_print(read_log(spark, f"{small}/transfer_log.parquet", "transfer_log", stream=True),
                      debug_lines)
    S.run_to_end(q)
    # Executors print, out of sight of this process; check that every row went through.
    printed = sum(p["numInputRows"] for p in q.recentProgress)
    assert printed == read_table(spark, small, "transfer_log").count()
