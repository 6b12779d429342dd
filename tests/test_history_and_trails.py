"""Transfer histories, money trails and erasure, against versions that walk record by record."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections import defaultdict, deque

from ledgerflow.operators.erasure import erased_names, with_pseudonyms
from ledgerflow.operators.trails import money_trails

START = dt.datetime(2024, 1, 1)
DAY = 86_400
NAN = float("nan")


def payments(spark, rows):
    """Made-up payments (seq, seconds, debtor, credit, amount)."""
    return spark.createDataFrame([(s, START + dt.timedelta(seconds=t), d, c, float(a)) for s, t, d, c, a in rows],
                                 "seq long, ts timestamp, debtor string, credit string, amount double")


def busy_log(n, seed):
    """Made-up payments of which one party makes or gets about half; many share a time."""
    pick = random.Random(seed)
    party = lambda: "hub" if pick.random() < 0.3 else f"p{pick.randrange(8)}"
    return [(s, pick.randrange(90) * DAY // 2, party(), party(), pick.choice([0.01, 5, 12.5, 70, NAN, -3, 0.004]))
            for s in pick.sample(range(10 * n), n)]


def walked_trails(rows):
    held, out = defaultdict(deque), []
    for seq, at, debtor, credit, amount in sorted(rows, key=lambda r: (r[1], r[0])):
        cents = 0 if amount != amount else round(amount * 100)
        if cents <= 0 or debtor == credit:
            continue
        need, sources = cents, held[debtor]
        while need and sources:
            source, since, left = sources.popleft()
            spent = min(need, left)
            out.append((seq, source, debtor, spent / 100, (at - since) * 1000))
            need -= spent
            if left > spent:
                sources.appendleft((source, since, left - spent))
        held[credit].append((seq, at, cents))
    return sorted(out)


def test_money_is_spent_oldest_first(spark):
    found = money_trails(payments(spark, [
        (1, 0, "A", "B", 10), (2, 1, "C", "B", 5), (3, 2, "B", "D", 12), (4, 3, "B", "D", 9),  # 6 come from elsewhere
        (5, 4, "A", "B", 7), (6, 4, "B", "E", 7), (7, 9, "D", "D", 3), (8, 9, "D", "A", 1e30)])).collect()
    assert sorted(tuple(r) for r in found) == [
        (3, 1, "B", 10.0, 2000), (3, 2, "B", 2.0, 1000), (4, 2, "B", 3.0, 2000), (6, 5, "B", 7.0, 0)]


def test_trails_of_busy_parties_cut_over_chunks(spark):
    rows = busy_log(900, 3)
    found = money_trails(payments(spark, rows), num_chunks=7).collect()
    assert sorted(tuple(r) for r in found) == walked_trails(rows)
    assert money_trails(payments(spark, rows).limit(0)).count() == 0


def walked_history(rows):
    rows = sorted((r for r in rows if r[4] > 0), key=lambda r: (r[1], r[0]))
    out = []
    for i, (seq, at, debtor, credit, _) in enumerate(rows):
        paid = [r for r in rows[:i] if r[2] == debtor]
        day = [r[4] for r in paid if r[1] > at - DAY]
        payers = {r[2] for r in rows[:i] if r[3] == credit and r[1] > at - 30 * DAY}
        out.append((seq, len(day), round(sum(day), 6), len(payers), all(r[3] != credit for r in paid),
                    (at - paid[-1][1]) * 1000 if paid else None))
    return sorted(out, key=lambda r: r[0])


def test_deleted_users_get_pseudonyms(spark):
    users = spark.createDataFrame([("Ada", 1, False), ("Ada", 5, True), ("Bo", 2, True), ("Bo", 3, False), (None, 4, True)],
                                  "key string, seq long, deleted boolean")
    log = spark.createDataFrame([(1, "Ada", "Bo", "Ada"), (2, None, "Ada", "ada"), (3, "Bo", "Cy", "Bo")],
                                "seq long, key string, debtor string, credit string")
    names = erased_names(users)
    once = with_pseudonyms(log, names, "made-up secret ")
    ada = hashlib.sha256("made-up secret Ada".encode()).hexdigest()
    want = [(1, ada, "Bo", ada), (2, None, ada, "ada"), (3, "Bo", "Cy", "Bo")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in with_pseudonyms(once, names, "made-up secret ").collect()) == want
