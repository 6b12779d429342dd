"""Cycles and cases against hand-made payments and a version over single records."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerflow.operators import laundering as L
from ledgerflow.plans import graph

START = dt.datetime(2024, 1, 1, 20)
COLUMNS = "seq long, ts timestamp, debtor string, credit string, amount double"


def payments(spark, rows):
    """Made-up payments (seq, seconds, debtor, credit, amount)."""
    return spark.createDataFrame([(s, START + dt.timedelta(seconds=t), d, c, float(a)) for s, t, d, c, a in rows], COLUMNS)


def test_edges_of_a_cycle(spark):
    day = 86_400
    found = L.three_party_cycles(payments(spark, [
        (1, 0, "A", "B", 10), (2, 5, "B", "C", 9), (3, day, "C", "A", 8),             # exactly a day
        (4, 0, "D", "E", 10), (5, 5, "E", "F", 9), (6, day + 1, "F", "D", 8),         # a second too long
        (7, 0, "G", "H", 10), (8, 0, "H", "I", 9), (9, 5, "I", "G", 8),               # two at the same time
        (10, 7, "C", "A", float("nan")), (11, 7, "C", "A", -3), (12, 9, "C", "A", 1),  # a second return that counts
        (13, 0, "J", "J", 5), (14, 1, "J", "K", 5), (15, 2, "K", "J", 5),              # only two parties
    ])).collect()
    assert sorted((r.first_seq, r.second_seq, r.third_seq, r.gap_ms) for r in found) == [(1, 2, 3, 86_400_000), (1, 2, 12, 9000)]


def test_a_busy_party_is_in_cycles_too(spark):
    rows = [(i, i, "hub", f"p{i}", 5) for i in range(300)] + [(1000 + i, 2000 + i, f"q{i}", "hub", 5) for i in range(300)]
    rows += [(5000 + i, 1000, f"p{i}", f"q{i}", 5) for i in range(0, 300, 60)]
    found = L.three_party_cycles(payments(spark, rows)).collect()
    assert sorted((r.first_seq, r.third_seq) for r in found) == [(i, 1000 + i) for i in range(0, 300, 60)]


def test_cases_join_payments_with_a_common_party(spark):
    found = L.laundering_cases(payments(spark, [
        (1, 0, "A", "B", 10), (2, 5, "B", "C", 9), (3, 60, "C", "A", 8),               # round three parties
        (4, 100, "C", "X", 500), (5, 400, "C", "X", 500),                              # repeated, shares C
        (6, 0, "M", "N", 9500), (7, 60, "M", "O", 9500), (8, 90, "M", "P", 9500),      # just under the threshold
        (9, 0, "S", "T", 70), (10, 3600, "T", "S", 60),                                # returned after an hour
        (11, 0, "A", "Z", 3),
    ])).collect()
    assert {r.seq: (r.case_id, r.case_records) for r in found} == {
        **{s: (1, 4) for s in (1, 2, 3, 5)}, 8: (8, 1), 9: (9, 2), 10: (9, 2)}
    flags = {r.seq: [rule for rule in L.RULES if r[rule]] for r in found}
    assert flags[1] == ["cycled"] and flags[5] == ["repeated"] and flags[8] == ["structuring"] and flags[10] == ["returned"]


def test_cases_of_the_log(spark, data_dir):
    found = graph.laundering_cases_job(spark, f"{data_dir}/sf0.001").collect()
    case, members = {}, defaultdict(set)
    for r in found:
        for party in (r.debtor, r.credit):
            assert case.setdefault(party, r.case_id) == r.case_id                      # no party in two cases
        members[r.case_id].add(r.seq)
    assert all(min(m) == c and len(m) == r.case_records for r in found for c, m in [(r.case_id, members[r.case_id])])
    for seqs in members.values():                                                      # each case hangs together
        rows = [r for r in found if r.seq in seqs]
        reached = {rows[0].debtor}
        while grown := {p for r in rows if {r.debtor, r.credit} & reached for p in (r.debtor, r.credit)} - reached:
            reached |= grown
        assert reached == {p for r in rows for p in (r.debtor, r.credit)}
