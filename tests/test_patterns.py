"""Time-pattern rules on rows made up for the test, including the edges."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import alerts as A
from ledgerflow.operators import patterns as P

T0 = dt.datetime(2024, 1, 1)
COLS = "seq long, key string, ts timestamp, amount double, debtor string, credit string"


def _t(spark, rows):
    return spark.createDataFrame(
        [(s, c, T0 + dt.timedelta(seconds=sec), a, d, c) for s, sec, d, c, a in rows], COLS)


def test_structuring(spark):
    day = 86400
    rows = [(1, 0, "Mo", "X", 9000.0), (2, 100, "Mo", "Y", 14999.99), (3, 200, "Mo", "Z", 15000.0),
            (4, day + 100, "Mo", "X", 9500.0), (5, day + 150, "Mo", "X", 9500.0),
            (6, 300, "Mo", "X", 15000.01), (7, 10, "Li", "X", 9999.0), (8, 20, "Li", "X", 8999.99)]
    got = {r["seq"]: (r["count_24h"], r["sum_24h"]) for r in A.structuring(_t(spark, rows)).collect()}
    # Within (t - 24h, t]: seq 3 counts 1, 2, 3; seq 4 counts only 3 and 4
    # (seq 2 is exactly 24 hours earlier, outside the open bound); seq 5 counts
    # 3, 4, 5. Seq 6 is above the band and Li's second payment below it.
    assert got == {3: (3, 9000.0 + 14999.99 + 15000.0), 5: (3, 15000.0 + 9500.0 + 9500.0)}


def test_duplicates_and_round_trips(spark):
    rows = [(1, 0, "A", "B", 10.0), (2, 600, "A", "B", 10.0), (3, 601, "A", "B", 10.0),
            (4, 2000, "A", "B", 10.0), (5, 0, "C", "D", float("nan")), (6, 1, "C", "D", float("nan")),
            (7, 1200, "B", "A", 5.0), (8, 3600, "B", "A", 1.0), (9, 3601, "B", "A", 1.0)]
    t = _t(spark, rows)
    dup = {r["seq"]: (r["original_seq"], r["gap_ms"]) for r in P.duplicate_payments(t).collect()}
    assert dup == {2: (1, 600000), 3: (2, 1000), 9: (8, 1000)}
    trips = {(r["first_seq"], r["return_seq"]) for r in P.round_trips(t).collect()}
    want = {(a, b) for a, sa, *_ in rows for b, sb, *_ in rows
            if a != b and dict((r[0], r) for r in rows)[a][2:4] == dict((r[0], r) for r in rows)[b][2:4][::-1]
            and 0 < sb - sa <= 3600}
    assert trips == want


def test_structuring_equals_range_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rnd = random.Random(3)
    # A hot debtor with two thirds of the rows, equal instants, made-up amounts.
    rows = [(i, rnd.randint(0, 4 * 86400) // 7 * 7, rnd.choice(["Hot"] * 6 + ["A", "B", "C"]), "X",
             rnd.choice([9000.0, 9999.99, 12000.5, 14999.99, 15000.0, 8999.0, 16000.0]))
            for i in range(400)]
    t = _t(spark, rows)
    near = t.where((F.col("amount") >= 9000) & (F.col("amount") <= 15000))
    w = Window.partitionBy("debtor").orderBy(F.unix_micros("ts")).rangeBetween(-86400 * 1_000_000 + 1, 0)
    want = {(r["seq"], r["c"], round(r["s"], 6)) for r in near.select(
        "seq", F.count(F.lit(1)).over(w).alias("c"), F.sum("amount").over(w).alias("s")).collect()
        if r["c"] >= 3}
    for chunks in (1, 5):
        got = {(r["seq"], r["count_24h"], round(r["sum_24h"], 6))
               for r in A.structuring(t, num_chunks=chunks).collect()}
        assert got == want
