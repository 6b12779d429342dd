"""Reports without reference SQL, checked against plain Python on the tables."""

from __future__ import annotations

import json
import math
import zlib

import pyarrow.parquet as pq

from ledgerflow.plans import balances, graph, reports
from tests.test_ingest_jobs import _decode, _key_ok, _registry


def _rows(data_dir, name, folder="sf0.01"):
    return pq.read_table(f"{data_dir}/{folder}/{name}.parquet").to_pylist()


def _distinct(rows):
    return list({r["seq"]: r for r in rows}.values())


def _balances(rows):
    out = {}
    for r in _distinct(rows):
        a = r["amount"]
        if not math.isfinite(a):
            continue
        c = int(math.floor(abs(a) * 100 + 0.5)) * (1 if a >= 0 else -1)
        out[r["debtor"]] = out.get(r["debtor"], 0) - c
        out[r["credit"]] = out.get(r["credit"], 0) + c
    return out


def test_published_balance_reconciliation(spark, data_dir):
    reg = _registry(data_dir)
    latest = {}
    for r in _rows(data_dir, "raw_records"):
        if r["topic"] != "user-balance" or r["key"] is None or not _key_ok(r["key"]):
            continue
        d = None if r["value"] is None else _decode(r["value"], reg)
        if r["value"] is not None and d is None:
            continue
        k = r["key"].decode()
        if k not in latest or latest[k][0] < r["log_pos"]:
            latest[k] = (r["log_pos"], d)
    published = {d[1]["client"]: d[1]["amount"] for _, d in latest.values() if d is not None}
    computed = _balances(_rows(data_dir, "transfer_log"))
    got = {r["client"]: (r["published"], r["computed"], r["status"])
           for r in balances.published_balance_reconciliation(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(published) | set(computed)
    for c, (p, comp, status) in got.items():
        if c not in published:
            assert status == "only_computed" and p is None
        elif c not in computed:
            assert status == "only_published" and comp is None
        else:
            same = round(published[c] * 100) == computed[c]
            assert status == ("match" if same else "differ")


def test_transfer_cycles_earliest_return(spark, data_dir):
    rows = [r for r in _distinct(_rows(data_dir, "transfer_log", "sf0.001")) if r["debtor"] != r["credit"]]
    want = {}
    for a in rows:
        back = [b for b in rows if b["debtor"] == a["credit"] and b["credit"] == a["debtor"]
                and b["ts"] >= a["ts"] and (b["ts"] - a["ts"]).total_seconds() <= 86400]
        if back:
            b = min(back, key=lambda x: (x["ts"], x["seq"]))
            want[a["seq"]] = b["seq"]
    got = {r["first_seq"]: r["return_seq"]
           for r in graph.transfer_cycles(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want


def test_key_partition_audit(spark, data_dir):
    rows = _distinct(_rows(data_dir, "transfer_log"))
    want = {}
    for r in rows:
        w = want.setdefault(r["part"], [0, 0, 0, 0])
        w[0] += 1
        if r["key"] is None:
            w[1] += 1
            continue
        w[2] += r["key"] != r["credit"]
        w[3] += zlib.crc32(r["key"].encode()) % 3 != r["part"]
    got = {r["part"]: [r["records"], r["null_keys"], r["key_not_credit"], r["wrong_partition"]]
           for r in reports.key_partition_audit(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want


def test_debug_lines(spark, data_dir):
    rows = {}
    for r in _rows(data_dir, "transfer_log"):
        rows.setdefault(r["seq"], r)
    got = reports.debug_print_transfers(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(_rows(data_dir, "transfer_log"))
    for g in got[:3000]:
        r = rows[g["seq"]]
        key, _, value = g["line"].partition(", ")
        assert key == ("null" if r["key"] is None else r["key"]) or r["key"] and ", " in r["key"]
        if r["key"] is not None and ", " in r["key"]:
            continue
        parsed = json.loads(value, parse_constant=lambda c: {"NaN": math.nan, "Infinity": math.inf,
                                                              "-Infinity": -math.inf}[c])
        assert list(parsed) == ["amount", "debtor", "credit", "date", "location"]
        a = parsed["amount"]
        assert (math.isnan(a) and math.isnan(r["amount"])) or a == r["amount"]
        assert [parsed[k] for k in ["debtor", "credit", "date", "location"]] == \
            [r[k] for k in ["debtor", "credit", "date", "location"]]
        assert '"amount": ' in value and ', "debtor": ' in value
