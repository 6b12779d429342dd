"""The hand-sized scenario through the named jobs, batch and stream."""

from __future__ import annotations

import pytest

from ledgerflow.plans import alerts, balances
from tests.scenario import at, write_tables


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("scenario")), copies=(0, 4))


def seqs(df):
    return sorted(r["seq"] for r in df.collect())


def test_big_amount_alerts(spark, base):
    assert seqs(alerts.big_amount_alert_job(spark, base)) == [0, 6]


def test_windows_and_bursts(spark, base):
    got = {(r["key"], r["window_start"], r["count"])
           for r in alerts.operations_per_window(spark, base).collect()}
    assert got == {("Ada", at(0), 2), ("Ada", at(3000), 3), ("Bo", at(6000), 1),
                   ("Bo", at(9000), 1), ("Cy", at(9000), 1)}
    stream = {(r["key"], r["window_start"], r["count"])
              for r in alerts.burst_alert_job(spark, base).collect()}
    assert stream == {("Ada", at(0), 2), ("Ada", at(3000), 3)}


def test_legs_and_balances(spark, base):
    assert balances.transfer_legs(spark, base).count() == 16
    want = {"Ada": 15912.09, "Bo": -15912.29, "Cy": 0.20}
    batch = {r["client"]: r["amount"] for r in balances.user_balance_job(spark, base).collect()}
    assert batch == pytest.approx(want)
    assert sum(batch.values()) == pytest.approx(0.0, abs=1e-9)


def test_running_balance_of_one_party(spark, base):
    rows = balances.balance_updates(spark, base).where("client = 'Ada'") \
        .orderBy("ts", "seq", "leg").collect()
    assert [r["balance"] for r in rows] == pytest.approx(
        [16000.00, 31000.00, 31012.00, 30962.00, 31012.00, 31012.10, 30912.10, 15912.09])


def test_lookup(spark, base):
    assert [tuple(r) for r in balances.balance_lookup_one(spark, base, "Cy").collect()] == \
        [("Cy", pytest.approx(0.20))]
    assert balances.balance_lookup_one(spark, base, "Dee").count() == 0


def test_upsert_into_current_table(spark, base):
    from ledgerflow.operators.changelog import current_users as reduce_log
    from ledgerflow.operators.changelog import upsert_current
    from ledgerflow.sources.tables import read_table
    log = read_table(spark, base, "user_log")
    empty = reduce_log(log.limit(0))
    first = upsert_current(empty, log.where("seq <= 1"))
    both = upsert_current(first, log.where("seq >= 2"))
    again = upsert_current(both, log)
    want = sorted(tuple(r) for r in reduce_log(log).collect())
    assert sorted(tuple(r) for r in both.collect()) == want == sorted(tuple(r) for r in again.collect())
