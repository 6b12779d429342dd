"""Late records, interrupted and grown file loads, line ends and exact cents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.amounts import to_cents
from ledgerflow.plans.ingest import load_files
from ledgerflow.sources import text_lines as TL
from ledgerflow.streaming import jobs as J

T0 = dt.datetime(2024, 1, 10)
SCHEMA = ("seq long, part int, key string, ts timestamp, amount double, debtor string, credit string, "
          "date string, location string")


def _stream(spark, folder, batches):
    """One Parquet file per micro-batch, read one at a time."""
    for rows in batches:
        spark.createDataFrame([(seq, 0, "Bo", ts, amount, "Al", "Bo", "", "Rome") for seq, ts, amount in rows],
                              SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_late_records_count(spark, scratch):
    days = lambda n: T0 - dt.timedelta(days=n)
    late = [[(1, T0, 10.0)], [(2, days(3), 20.0), (3, days(3), 30.0)], [(4, days(10), 70.0), (1, T0, 10.0)]]
    source = _stream(spark, f"{scratch}/in", late)
    J.user_balance_job(source, f"{scratch}/balances", f"{scratch}/c1").awaitTermination()
    assert {r.client: r.amount for r in J.balance_view(spark, f"{scratch}/balances").collect()} == {
        "Al": -130.0, "Bo": 130.0}
    J.dedup_job(source, f"{scratch}/once", f"{scratch}/c2").awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/once").collect()) == [1, 2, 3, 4]
    J.burst_alert_job(source, f"{scratch}/bursts", f"{scratch}/c3").awaitTermination()
    assert [(r.window_start, r["count"]) for r in J.burst_alert_table(spark, f"{scratch}/bursts").collect()] == [
        (days(3), 2)]


def _lines(spark, *rows):
    return spark.createDataFrame([(i, path, no, line) for i, (path, no, line) in enumerate(rows)],
                                 "line_id long, path string, line_no long, line string")


def test_load_after_a_crash_and_of_a_grown_file(spark, scratch):
    a1, a2, b1 = ("a", 1, "Al;Rome"), ("a", 2, "Cy;Oslo"), ("b", 1, "Bo;Bern")
    # A load that stopped before its manifest was published leaves only its rows.
    TL.parse_user_lines(_lines(spark, a1))[0].write.parquet(f"{scratch}/accepted/load=1-0")
    names = lambda *rows: sorted(r.name for r in load_files(_lines(spark, *rows), TL.parse_user_lines, scratch).collect())
    assert names(a1, b1) == ["Al", "Bo"]
    assert names(a1, b1) == ["Al", "Bo"]
    assert names(a1, a2, b1) == ["Al", "Bo", "Cy"]


def test_one_carriage_return_goes(spark):
    ok, _ = TL.parse_user_lines(_lines(spark, ("a", 1, "Al;Rome\r\r"), ("a", 2, "Bo;Bern\r")))
    assert [r.city for r in ok.orderBy("line_no").collect()] == ["Rome\r", "Bern"]
    ok, bad = TL.parse_transfer_lines(_lines(spark, ("a", 1, "Al;Bo;12\r;Rome"), ("a", 2, "Al;Bo;12;Rome")))
    assert (ok.count(), bad.first().reason) == (1, "bad_amount")


def test_cents_follow_the_decimal_text(spark):
    amounts = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (0.125,)], "a double")
    assert [r[0] for r in amounts.select(to_cents("a")).collect()] == [101, 268, -101, 13]


def test_changed_cities_count_without_a_restart(spark, scratch):
    from ledgerflow.schemas import USER_LOG
    from ledgerflow.sources.tables import read_log
    from ledgerflow.streaming.sinks import BatchLog

    def user(seq: int, city: str | None) -> None:
        row = (seq, 0, "Bo", T0, None if city is None else "Bo", city, city is None)
        spark.createDataFrame([row], USER_LOG).coalesce(1).write.mode("append").parquet(f"{scratch}/user_log")
        users = read_log(spark, f"{scratch}/user_log", "user_log", stream=True)
        J.user_table_job(users, f"{scratch}/users", f"{scratch}/c1").awaitTermination()

    user(1, "Oslo")
    source = _stream(spark, f"{scratch}/in", [[(1, T0, 1.0)]])
    job = J.enriched_transfer_job(source, f"{scratch}/users", f"{scratch}/out", f"{scratch}/c2", trigger={"processingTime": "0 seconds"})
    try:
        job.processAllAvailable()
        for seq, city in ((2, "Bern"), (3, None)):
            user(seq, city)
            _stream(spark, f"{scratch}/in", [[(seq, T0, 1.0)]])
            job.processAllAvailable()
    finally:
        job.stop()
    rows = BatchLog(f"{scratch}/out").read(spark).collect()
    assert sorted((r.seq, r.user_city) for r in rows) == [(1, "Oslo"), (2, "Bern")]


def test_a_busy_receiver_is_joined_by_several_tasks(spark, scratch, monkeypatch):
    from ledgerflow.config import settings
    from ledgerflow.schemas import USER_LOG
    from ledgerflow.sources.tables import read_log
    monkeypatch.setitem(J.SPLIT_JOINS, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000")
    spark.createDataFrame([(1, 0, "Bo", T0, "Bo", "Oslo", False)], USER_LOG).write.parquet(f"{scratch}/user_log")
    source = _stream(spark, f"{scratch}/in", [[(n, T0, float(n)) for n in range(2000)]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000"}):
        users = read_log(spark, f"{scratch}/user_log", "user_log", stream=True)
        J.user_table_job(users, f"{scratch}/users", f"{scratch}/c1").awaitTermination()
        J.enriched_transfer_job(source, f"{scratch}/users", f"{scratch}/out", f"{scratch}/c2").awaitTermination()
    joined = spark.read.parquet(f"{scratch}/out")
    assert joined.select("seq").distinct().count() == joined.count() == 2000
    assert joined.select(F.input_file_name()).distinct().count() > 1
