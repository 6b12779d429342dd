"""Ingest jobs on the real tables against small independent Python parsers."""

from __future__ import annotations

import datetime as dt
import os
import json
import math
import re
import struct

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import balances, ingest, reports


def _table(data_dir, name, folder="sf0.01"):
    return pq.read_table(f"{data_dir}/{folder}/{name}.parquet").to_pylist()


def _registry(data_dir):
    return {r["schema_id"]: json.loads(r["schema_text"])["fields"] for r in _table(data_dir, "schema_registry")}


def _decode(value, registry):
    """Return (schema_id, {field: value}) or None when undecodable."""
    if len(value) < 5 or value[0] != 0:
        return None
    sid = struct.unpack(">i", value[1:5])[0]
    if sid not in registry:
        return None
    pos, out = 5, {}
    for f in registry[sid]:
        if f["type"] == "double":
            if pos + 8 > len(value):
                return None
            out[f["name"]] = struct.unpack("<d", value[pos:pos + 8])[0]
            pos += 8
        else:
            n, shift = 0, 0
            while True:
                if pos >= len(value):
                    return None
                b = value[pos]
                pos += 1
                n |= (b & 0x7F) << shift
                shift += 7
                if not b & 0x80:
                    break
            n = (n >> 1) ^ -(n & 1)
            if n < 0 or pos + n > len(value):
                return None
            try:
                out[f["name"]] = value[pos:pos + n].decode("utf-8")
            except UnicodeDecodeError:
                return None
            pos += n
    return (sid, out) if pos == len(value) else None


def _key_ok(k):
    if k is None:
        return True
    try:
        k.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return b == "NaN"
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_topic_records(spark, data_dir, folder):
    if not os.path.isdir(f"{data_dir}/{folder}"):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    reg = _registry(data_dir)
    want = {}
    for r in _table(data_dir, "raw_records", folder):
        if not _key_ok(r["key"]):
            continue
        if r["value"] is None:
            want[r["log_pos"]] = (None, None)
            continue
        d = _decode(r["value"], reg)
        if d is not None:
            want[r["log_pos"]] = d
    got = {r["log_pos"]: r for r in ingest.decode_topic_records(spark, f"{data_dir}/{folder}").collect()}
    assert set(got) == set(want)
    for pos, (sid, vals) in want.items():
        assert got[pos]["schema_id"] == sid
        if vals is None:
            assert got[pos]["value_json"] is None
            continue
        parsed = json.loads(got[pos]["value_json"])
        assert list(parsed) == list(vals)
        assert all(_same(vals[k], parsed[k]) for k in vals)


def test_decode_user_topic_and_balance_rebuild(spark, data_dir):
    reg = _registry(data_dir)
    users, latest = {}, {}
    for r in _table(data_dir, "raw_records"):
        if r["key"] is None or not _key_ok(r["key"]):
            continue
        d = None if r["value"] is None else _decode(r["value"], reg)
        if r["topic"] == "user":
            if r["value"] is None:
                users[r["log_pos"]] = (r["key"].decode(), None, None, True)
            elif d is not None and [f["name"] for f in reg[d[0]]] == ["name", "city"]:
                users[r["log_pos"]] = (r["key"].decode(), d[1]["name"], d[1]["city"], False)
        if r["topic"] == "user-balance" and (r["value"] is None or d is not None):
            k = r["key"].decode()
            if k not in latest or latest[k][0] < r["log_pos"]:
                latest[k] = (r["log_pos"], d)
    got = {r["seq"]: (r["key"], r["name"], r["city"], r["deleted"])
           for r in ingest.decode_user_topic(spark, f"{data_dir}/sf0.01").collect()}
    assert got == users
    want = {pos: (d[1]["client"], d[1]["amount"]) for pos, d in latest.values() if d is not None}
    rebuilt = {r["log_pos"]: (r["client"], r["amount"])
               for r in balances.balance_view_rebuild(spark, f"{data_dir}/sf0.01").collect()}
    assert rebuilt.keys() == want.keys()
    assert all(_same(want[p][1], rebuilt[p][1]) or want[p] == rebuilt[p] for p in want)


def test_encode_decodes_back(spark, data_dir):
    enc = {r["seq"]: (r["key"], r["value"]) for r in ingest.encode_topic_records(spark, f"{data_dir}/sf0.01").collect()}
    reg = _registry(data_dir)
    rows = {r["seq"]: r for r in _table(data_dir, "transfer_log")}
    assert set(enc) == set(rows)
    for seq, (key, value) in enc.items():
        sid, vals = _decode(value, reg)
        row = rows[seq]
        assert sid == 101 and key == (None if row["key"] is None else row["key"].encode())
        assert struct.pack("<d", vals["amount"]) == struct.pack("<d", row["amount"])
        assert [vals[k] for k in ["debtor", "credit", "date", "location"]] == \
            [row[k] for k in ["debtor", "credit", "date", "location"]]


_DATE = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                   r"\d{2} \d{2}:\d{2}:\d{2} UTC \d{4}$")


def test_date_text_parse(spark, data_dir):
    want = {}
    for r in _table(data_dir, "transfer_log"):
        d = r["date"]
        ts = None
        if _DATE.match(d):
            try:
                ts = dt.datetime.strptime(d[4:], "%b %d %H:%M:%S UTC %Y").replace(tzinfo=dt.timezone.utc)
            except ValueError:
                ts = None
        lag = None if ts is None else int((ts - r["ts"]) / dt.timedelta(milliseconds=1))
        want[r["seq"]] = (ts, lag)
    got = {r["seq"]: (r["date_ts"], r["lag_ms"]) for r in reports.date_text_parse(spark, f"{data_dir}/sf0.01").collect()}
    assert got.keys() == want.keys()
    for s, (ts, lag) in want.items():
        gts, glag = got[s]
        assert (gts is None) == (ts is None) and glag == lag
        if ts is not None:
            assert gts.replace(tzinfo=dt.timezone.utc) == ts


def _split(line):
    body = line[:-1] if line.endswith("\r") else line
    return body, body.rstrip(";").split(";") if body.rstrip(";") else []


def test_load_user_and_transfer_files(spark, data_dir):
    want_users = {}
    for r in _table(data_dir, "user_lines"):
        _, f = _split(r["line"])
        if len(f) >= 2:
            want_users[r["line_id"]] = (f[0], f[0], f[1], False)
    got = {r["line_id"]: (r["key"], r["name"], r["city"], r["deleted"])
           for r in ingest.load_user_files(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want_users
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    want_t = {}
    for r in _table(data_dir, "transfer_lines"):
        _, f = _split(r["line"])
        if len(f) < 4:
            continue
        a = f[2].strip(" \t")
        if num.match(a) and math.isfinite(float(a)):
            want_t[r["line_id"]] = (f[0], f[0], f[1], float(a), f[3])
    got_t = {r["line_id"]: (r["key"], r["credit"], r["debtor"], r["amount"], r["location"])
             for r in ingest.load_transfer_files(spark, f"{data_dir}/sf0.01").collect()}
    assert got_t == want_t


def test_balance_records_decode_to_balances(spark, data_dir):
    reg = _registry(data_dir)
    base = f"{data_dir}/sf0.01"
    want = {r["client"]: r["amount"] for r in balances.user_balance_job(spark, base).collect()}
    got = {}
    for r in ingest.encode_balance_records(spark, base).collect():
        sid, vals = _decode(r["value"], reg)
        assert sid == 106 and r["key"].decode() == vals["client"] == r["client"]
        got[vals["client"]] = vals["amount"]
    assert got == want


def test_rejects_account_for_every_input(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lines = len(_table(data_dir, "user_lines")) + len(_table(data_dir, "transfer_lines"))
    accepted = ingest.load_user_files(spark, base).count() + ingest.load_transfer_files(spark, base).count()
    assert accepted + ingest.quarantined_lines(spark, base).count() == lines
    records = len(_table(data_dir, "raw_records"))
    assert ingest.decode_topic_records(spark, base).count() + \
        ingest.undecodable_records(spark, base).count() == records


def test_incremental_file_loads_add_each_line_once(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from ledgerflow.sources import text_lines as TL
    from ledgerflow.sources.tables import read_table
    lines = read_table(spark, f"{data_dir}/sf0.01", "transfer_lines")
    paths = sorted(r[0] for r in lines.select("path").distinct().collect())
    first = lines.where(F.col("path").isin(paths[: len(paths) // 2]))
    a = ingest.load_files(first, TL.parse_transfer_lines, scratch).count()
    b = ingest.load_files(lines, TL.parse_transfer_lines, scratch)
    again = ingest.load_files(lines, TL.parse_transfer_lines, scratch)
    want = TL.parse_transfer_lines(lines)[0].count()
    assert 0 < a < want == b.count() == again.count() == again.select("line_id").distinct().count()
