"""Graph jobs against plain Python versions on the smallest tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import settings
from ledgerflow.operators import graph as G
from ledgerflow.plans.common import transfers


@pytest.fixture(scope="module")
def records(spark, data_dir):
    t = transfers(spark, f"{data_dir}/sf0.001")
    return t, [(r["debtor"], r["credit"], r["ts"], r["amount"]) for r in t.collect()]


def test_components_match_union_find(records):
    t, rows = records
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, c, _, _ in rows:
        ra, rb = find(d), find(c)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r["party"]: (r["component"], r["size"]) for r in G.connected_components(t).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(records):
    t, rows = records
    w = defaultdict(float)
    nodes = set()
    for d, c, _, _ in rows:
        if d != c:
            w[(d, c)] += 1
            nodes.update((d, c))
    nodes = sorted(nodes)
    n = len(nodes)
    out = defaultdict(float)
    for (d, _), x in w.items():
        out[d] += x
    pr = {v: 1 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(pr[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (d, c), x in w.items():
            new[c] += 0.85 * pr[d] * x / out[d]
        done = max(abs(new[v] - pr[v]) for v in nodes) < 1e-15
        pr = new
        if done:
            break
    got = {r["party"]: r["rank"] for r in G.pagerank(t).collect()}
    assert set(got) == set(pr)
    assert max(abs(got[v] - pr[v]) / pr[v] for v in nodes) < 1e-6
    assert sum(got.values()) == pytest.approx(1.0)


def test_money_reach_matches_brute_force(records):
    t, rows = records
    rows = [r for r in rows if math.isfinite(r[3]) and r[3] > 0]
    source = max({d for d, _, _, _ in rows}, key=lambda p: sum(1 for r in rows if r[0] == p))
    best = {}
    frontier = {source: None}  # party -> earliest arrival with exactly k hops
    for k in range(1, 5):
        nxt = {}
        for d, c, ts, _ in rows:
            if d in frontier and (frontier[d] is None or ts >= frontier[d]):
                if c not in nxt or ts < nxt[c]:
                    nxt[c] = ts
        for p, ts in nxt.items():
            best.setdefault(p, (k, ts))
        frontier = nxt
    best.pop(source, None)
    got = {r["party"]: (r["hops"], r["first_ts"]) for r in G.money_reach(t, source).collect()}
    assert got == best


def test_numbered_parties_have_their_own_ids_and_join_in_place(spark, monkeypatch):
    monkeypatch.setattr(G, "_party_id", lambda party, seed: F.length(party) + F.lit(0) if seed == 0 else F.crc32(party))
    with settings(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}):
        named, seed = G._numbered(spark.createDataFrame([("Ada",), ("Bob",), ("Clara",)], "party string"), 3)
        plan = named.join(named.groupBy("id").count(), "id")._jdf.queryExecution().executedPlan().toString()
    assert seed == 1 and named.select("id").distinct().count() == 3
    assert "hashpartitioning" not in plan
