"""Loading raw user and transfer lines, with odd lines made up for the test."""

from __future__ import annotations

from ledgerflow.sources.text_lines import (parse_transfer_lines, parse_user_lines,
                                           reject_report)

LINES = "line_id long, path string, line_no long, line string"


def _lines(spark, texts, path="f1.csv"):
    return spark.createDataFrame([(i, path, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_user_lines(spark):
    texts = ["﻿Ada;Oslo", "Bo;Riga\r", "", "NoCity", "Cy;;", " Dee ; Lys ;extra", "Eve;Bern;",
             "Ada;Oslo", ";;"]
    ok, bad = parse_user_lines(_lines(spark, texts))
    got = [(r["line_id"], r["key"], r["city"]) for r in ok.orderBy("line_id").collect()]
    assert got == [(0, "﻿Ada", "Oslo"), (1, "Bo", "Riga"), (5, " Dee ", " Lys "),
                   (6, "Eve", "Bern"), (7, "Ada", "Oslo")]
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "empty", 3: "too_few_fields", 4: "too_few_fields", 8: "too_few_fields"}


def test_transfer_lines(spark):
    texts = ["Ada;Bo;12.5;Oslo", "Ada;Bo; +1e3 ;Oslo\r", "Ada;Bo;x;Oslo", "Ada;Bo;1,5;Oslo",
             "Ada;Bo;NaN;Oslo", "Ada;Bo;Infinity;Oslo", "Ada;Bo;€12;Oslo", "Ada;Bo;;Oslo",
             "Ada;Bo;12.0.1;Oslo", "Ada;Bo;12", "Ada;Bo;-3;Oslo;more", "Ada;Bo;1e999;Oslo"]
    ok, bad = parse_transfer_lines(_lines(spark, texts))
    got = [(r["line_id"], r["credit"], r["debtor"], r["amount"], r["location"])
           for r in ok.orderBy("line_id").collect()]
    assert got == [(0, "Ada", "Bo", 12.5, "Oslo"), (1, "Ada", "Bo", 1000.0, "Oslo"),
                   (10, "Ada", "Bo", -3.0, "Oslo")]
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "bad_amount", 3: "bad_amount", 4: "bad_amount", 5: "bad_amount",
                       6: "bad_amount", 7: "bad_amount", 8: "bad_amount", 9: "too_few_fields",
                       11: "bad_amount"}
    first = ok.orderBy("line_id").first()
    assert first["key"] == "Ada" and first["date"].endswith(str(first["ts"].year))


def test_reject_report_counts_every_line(spark):
    users = _lines(spark, ["Ada;Oslo", "", "", "x"], "u.csv")
    transfers = _lines(spark, ["Ada;Bo;x;Oslo", "Ada;Bo;1;Oslo"], "t.csv")
    got = {(r["kind"], r["path"], r["reason"]): (r["rejected"], r["first_line_no"])
           for r in reject_report(users, transfers).collect()}
    assert got == {("user", "u.csv", "empty"): (2, 2), ("user", "u.csv", "too_few_fields"): (1, 4),
                   ("transfer", "t.csv", "bad_amount"): (1, 1)}
