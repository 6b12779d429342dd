"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_finite
from ledgerflow.operators import sketches as K
from ledgerflow.plans.common import transfers


def test_quantiles_rank_error(spark, data_dir):
    t = transfers(spark, f"{data_dir}/sf0.01")
    got = {r["location"]: r for r in K.approx_quantiles(t).collect()}
    values = {}
    for r in t.where(is_finite("amount")).select("location", "amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for loc, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[loc]["n"] == n
        for name, p in [("q25", .25), ("q50", .5), ("q75", .75), ("q99", .99)]:
            v = got[loc][name]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.01 * n


def test_distinct_and_heavy_hitters(spark, data_dir):
    t = transfers(spark, f"{data_dir}/sf0.01")
    exact = {r[0]: r[1] for r in t.groupBy("credit").agg(F.countDistinct("debtor")).collect()}
    got = {r["credit"]: r["payers"] for r in K.distinct_counterparties(t).collect()}
    assert got == exact
    n = t.count()
    counts = {r[0]: r[1] for r in t.groupBy("credit").count().collect()}
    heavy = {r["credit"]: r["est"] for r in K.heavy_receivers(t).collect()}
    assert {c for c, k in counts.items() if k > 0.01 * n} <= set(heavy)
    assert all(counts[c] >= 0.005 * n and abs(e - counts[c]) <= 0.005 * n for c, e in heavy.items())


def test_daily_active_parties(spark, data_dir):
    t = transfers(spark, f"{data_dir}/sf0.01")
    parties = t.select(F.to_date("ts").alias("day"), F.explode(F.array("debtor", "credit")).alias("p"))
    exact = {r[0]: r[1] for r in parties.groupBy("day").agg(F.countDistinct("p")).collect()}
    for r in K.daily_active_parties(t).collect():
        assert abs(r["parties"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
