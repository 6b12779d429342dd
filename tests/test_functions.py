"""Column functions: amounts, date text, rendering, normalisation."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from ledgerflow.functions.amounts import amount_band, above, cents_to_amount, is_finite, to_cents
from ledgerflow.functions.dates import format_date_text, parse_date_text
from ledgerflow.functions.render import json_double
from ledgerflow.functions.text import normal_form
from ledgerflow.operators.quality import debug_lines

NAN, INF = float("nan"), float("inf")


def test_threshold_and_finiteness(spark):
    df = spark.createDataFrame([(v,) for v in [15000.0, 15000.01, 14999.99, NAN, INF, -INF, -20000.0]], "a double")
    got = [r[0] for r in df.select(above("a")).collect()]
    assert got == [False, True, False, False, True, False, False]
    assert [r[0] for r in df.select(is_finite("a")).collect()] == [True, True, True, False, False, False, True]


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (1.005,), (1e-9,), (12.0,)], "a double")
    cents = [r[0] for r in df.select(to_cents("a")).collect()]
    # The decimal text counts, though the binary value of 1.005 lies just below it.
    assert cents == [13, -13, 101, 0, 1200]
    assert [r[0] for r in df.select(cents_to_amount(to_cents("a"))).collect()] == [0.13, -0.13, 1.01, 0.0, 12.0]


def test_amount_bands(spark):
    vals = [NAN, INF, -1.0, 0.0, 0.5, 1.0, 9.99, 10.0, 999.999, 1000.0, 15000.0]
    df = spark.createDataFrame([(v,) for v in vals], "a double")
    assert [r[0] for r in df.select(amount_band("a")).collect()] == \
        ["nan", "infinite", "negative", "zero", "lt1", "0", "0", "1", "2", "3", "4"]


def test_date_text_round_trip(spark):
    ts = dt.datetime(2024, 1, 1, 0, 53, 30)
    df = spark.createDataFrame([(ts,)], "ts timestamp").select(format_date_text("ts").alias("d"))
    assert df.first()["d"] == "Mon Jan 01 00:53:30 UTC 2024"
    texts = ["Mon Jan 01 00:53:30 UTC 2024", "Tue Jan 01 00:53:30 UTC 2024", "date",
             "Mon Jan 01 00:53:30 CET 2024", "Fri Feb 30 00:00:00 UTC 2024", "Mon Jan 1 00:53:30 UTC 2024"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "d string")
           .select(parse_date_text("d")).collect()]
    assert got == [ts, ts, None, None, None, None]


def test_normal_form(spark):
    # "Lys" written with a decomposed accent, blanks and capitals; made up for the test.
    df = spark.createDataFrame([(" LÿS ",), ("Lÿs",), ("Lys",)], "s string")
    got = [r[0] for r in df.select(normal_form("s")).collect()]
    assert got == ["lÿs", "lÿs", "lys"]


def test_debug_line_format(spark):
    df = spark.createDataFrame(
        [(1, "User", 16000.0, "Debit", "Crédit \"x\"", "date", "Location"),
         (2, None, NAN, "a", "b", "c", "d"), (3, "k", 1e7, "a", "b", "c", "d")],
        "seq long, key string, amount double, debtor string, credit string, date string, location string")
    lines = [r["line"] for r in debug_lines(df).orderBy("seq").collect()]
    assert lines[0] == ('User, {"amount": 16000.0, "debtor": "Debit", "credit": "Crédit \\"x\\"", '
                        '"date": "date", "location": "Location"}')
    assert lines[1].startswith('null, {"amount": NaN, ')
    assert float(lines[2].split('"amount": ')[1].split(",")[0]) == 1e7


def test_doubles_print_with_the_fewest_digits(spark):
    values = {2e23: "2.0E23", 1e23: "1.0E23", 0.1 + 0.2: "0.30000000000000004", 123.45: "123.45", 0.001: "0.001", 9999999.5: "9999999.5",
              1e7: "1.0E7", -2.5e-4: "-2.5E-4", 0.0: "0.0", 2.0 ** -44: "5.684341886080802E-14", INF: "Infinity", -INF: "-Infinity"}
    df = spark.createDataFrame([(v, text) for v, text in values.items()], "x double, want string")
    assert [(r.got, r.want) for r in df.select(json_double("x").alias("got"), "want").collect() if r.got != r.want] == []


def test_every_line_is_printed():
    # Executors print to their own console, so a session of its own is started and its output read.
    job = """
from ledgerflow.config import build_session
from ledgerflow.operators.quality import print_lines
spark = build_session("local[2]", extra={"spark.ui.enabled": "false"})
print_lines(spark.range(50).selectExpr("concat('printed ', id, '.') as line"))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", job], cwd=root, capture_output=True, text=True, timeout=120)
    assert all(f"printed {i}." in done.stdout + done.stderr for i in range(50)), done.stderr[-2000:]
