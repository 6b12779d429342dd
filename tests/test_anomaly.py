"""The per-payer anomaly model on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators.anomaly import anomaly_scores
from ledgerflow.schemas import TRANSFER_LOG, USER_LOG

T0 = dt.datetime(2024, 1, 1, 10)
CUT = "2024-02-01 00:00:00"


def test_scores_rank_unusual_payments_first(spark):
    history = [(i, 0, "Rue", T0 + dt.timedelta(days=i % 28, minutes=i), 100.0 + (i % 7), "Pay", "Rue",
                "date", "Lys") for i in range(60)]
    new = [
        (1000, 0, "Rue", dt.datetime(2024, 2, 3, 10), 104.0, "Pay", "Rue", "date", "Lys"),      # usual
        (1001, 0, "Rue", dt.datetime(2024, 2, 3, 10, 5), 50000.0, "Pay", "Rue", "date", "Lys"),  # huge
        (1002, 0, "Neu", dt.datetime(2024, 2, 3, 10, 6), 103.0, "Pay", "Neu", "date", "Lys"),   # new receiver
        (1003, 0, "Rue", dt.datetime(2024, 2, 4, 3), 102.0, "Pay", "Rue", "date", "Lys"),       # odd hour
        (1004, 0, "Rue", dt.datetime(2024, 2, 4, 10), 101.0, "Pay", "Rue", "date", "Bern"),     # away
        (1005, 0, "Rue", dt.datetime(2024, 2, 4, 11), float("nan"), "Pay", "Rue", "date", "Lys"),  # not scored
    ]
    t = spark.createDataFrame(history + new, TRANSFER_LOG)
    users = spark.createDataFrame([(0, 0, "Rue", T0 - dt.timedelta(days=30), "Rue", "Lys", False)], USER_LOG)
    got = {r["seq"]: r for r in anomaly_scores(t, users, CUT).collect()}
    assert set(got) == {1000, 1001, 1002, 1003, 1004}
    usual = got[1000]["score"]
    assert got[1001]["score"] > usual + 10 and got[1001]["amount_z"] > 5
    assert got[1002]["new_receiver"] and got[1002]["score"] > usual
    assert got[1003]["odd_hour"] and got[1003]["score"] > usual
    assert got[1004]["away_from_home"] and got[1004]["score"] > usual
    assert not (got[1000]["new_receiver"] or got[1000]["odd_hour"] or got[1000]["away_from_home"])
    assert got[1000]["history"] == 60
