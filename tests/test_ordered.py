"""Skew-safe ordered scans equal plain per-key windows, also when one key
holds most rows and spans many chunks."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators import ordered as O

UNB = Window.unboundedPreceding


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    # Key "hot" holds about two thirds of the rows; values include nulls.
    data = [(rnd.choice(["hot"] * 8 + ["a", "b", "c", "d"]), i, rnd.randint(1, 50),
             rnd.choice([None, None, rnd.randint(-9, 9)])) for i in range(600)]
    return spark.createDataFrame(data, "k string, t long, ts long, v int").repartition(7)


def _compare(got, exp, col):
    bad = got.join(exp, ["k", "t"]).where(~F.col(col).eqNullSafe(F.col("_e")))
    assert bad.count() == 0, bad.limit(5).collect()


@pytest.mark.parametrize("chunks", [1, 3, 11])
def test_running_sum(rows, chunks):
    w = Window.partitionBy("k").orderBy("ts", "t").rowsBetween(UNB, 0)
    exp = rows.withColumn("_e", F.sum("ts").over(w))
    _compare(O.running_sum(rows, "k", ["ts", "t"], "ts", "r", chunks), exp, "r")


@pytest.mark.parametrize("chunks", [2, 9])
def test_running_max_before(rows, chunks):
    w = Window.partitionBy("k").orderBy("t").rowsBetween(UNB, -1)
    exp = rows.withColumn("_e", F.max("ts").over(w))
    _compare(O.running_max_before(rows, "k", ["t"], "ts", "r", chunks), exp, "r")


@pytest.mark.parametrize("chunks", [2, 9])
def test_carry_last(rows, chunks):
    w = Window.partitionBy("k").orderBy("t").rowsBetween(UNB, 0)
    exp = rows.withColumn("_e", F.last("v", ignorenulls=True).over(w))
    _compare(O.carry_last(rows, "k", ["t"], "v", "r", chunks), exp, "r")


@pytest.mark.parametrize("chunks", [2, 9])
def test_previous_and_next(rows, chunks):
    w = Window.partitionBy("k").orderBy("t")
    _compare(O.previous_row(rows, "k", ["t"], "v", "r", chunks),
             rows.withColumn("_e", F.lag("v").over(w)), "r")
    _compare(O.next_row(rows, "k", ["t"], "v", "r", chunks),
             rows.withColumn("_e", F.lead("v").over(w)), "r")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(-5, 5), st.one_of(st.none(), st.integers(-9, 9))),
                min_size=1, max_size=60),
       st.integers(1, 7))
def test_scans_match_windows_on_random_rows(spark, rows, chunks):
    data = [(k, i, v, c) for i, (k, v, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, v long, c int")
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("_s", F.sum("v").over(w.rowsBetween(UNB, 0))) \
        .withColumn("_c", F.last("c", ignorenulls=True).over(w.rowsBetween(UNB, 0)))
    got = O.running_sums(df, "k", ["t"], {"s": "v"}, chunks)
    got = O.carry_last(got, "k", ["t"], "c", "cc", chunks)
    bad = got.join(want, ["k", "t"]).where(~F.col("s").eqNullSafe(F.col("_s"))
                                           | ~F.col("cc").eqNullSafe(F.col("_c")))
    assert bad.count() == 0


def test_a_scan_shuffles_its_rows_once(spark):
    chunks, w, _ = O._chunked(spark.range(100).withColumn("k", F.col("id") % 3), "k", ["id"], 5)
    plan = chunks.withColumn("n", F.row_number().over(w))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partition_id(") == 1 and "hashpartitioning" not in plan
