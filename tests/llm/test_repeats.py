"""Near duplicates, repeated substrings and passages, decontamination: against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerflow.llm.components import components
from ledgerflow.llm.decontamination import overlaps, without_benchmark
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.repeated_passages import without_repeated_passages
from ledgerflow.llm.repeated_substrings import without_repeated_substrings

SCHEMA = "doc_id long, text string, lang string, bucket string"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def _changed(rng, text, share):
    return " ".join(w if rng.random() > share else "new" + w for w in text.split(" "))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(5)
    base, passage = _text(rng, 120), _text(rng, 60)
    texts = [base, base, *(_changed(rng, base, s) for s in [.01, .02, .03, .05, .05, .1] * 3)]
    texts += [f"{_text(rng, 30)} {passage}. {_text(rng, 20)}" for _ in range(6)]
    texts += [_text(rng, rng.randint(1, 200)) for _ in range(20)]
    texts += [None, "", " \n\t", "one", "ONE", "two words", "é" * 300, "é" * 300, "a" * 900, _text(rng, 30_000)]
    return [(i, t, "en", "clash") for i, t in enumerate(texts)]


def _sets(text, width):
    w = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates(spark, rows, width, percent):
    sets = {i: _sets(t, width) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_near_duplicates_of_no_rows_null_and_repeated_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c", "", ""), (4, "a b c", "", ""), (4, "x", "", ""), (9, "x", "", "")], SCHEMA)
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(odd).collect()) == [
        (0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_substrings(spark, rows):
    rows = [*rows, (None, rows[0][1], "", ""), (7, rows[30][1], "", "")]
    seen: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    for _, data in texts:
        for k in range(len(data) - 199):
            seen[data[k:k + 200]] = seen.get(data[k:k + 200], 0) + 1
    want = []
    for i, data in texts:
        cut = set()
        for k in range(len(data) - 199):
            if seen[data[k:k + 200]] > 1:
                cut.update(range(k, k + 200))
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        want.append((i or 0, len(data), hashlib.sha256(kept).hexdigest()))
    found = without_repeated_substrings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.kept_sha256) for r in found) == sorted(want)
    assert without_repeated_substrings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages_stay_once(spark, rows):
    passage = "One sentence of this made-up passage. Another one has a few more words in it. " * 1 + \
        "The third closes the passage with yet more words than before."
    texts = {1: f"Own start. {passage} Own end.", 2: f"Something else! {passage.upper()}\nLast line.",
             3: "Own start.\nNothing here is long enough.", 4: None, 5: ""}
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in texts.items()] + [(None, "x. y.", "", "")], SCHEMA)
    found = {r.doc_id: r for r in without_repeated_passages(docs).collect()}
    assert {i: found[i].text for i in texts} == {**texts, 2: "Something else! Last line."}
    (span,) = found[2].removed_spans
    assert texts[2].encode()[span["from"]:span["to"]].decode().strip() == passage.upper()
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_benchmark_overlaps_bear_replaced_words(spark):
    rng = random.Random(3)
    item, other = _text(rng, 30), _text(rng, 40)
    words = item.split(" ")
    words[4], words[13], words[25] = "x1", "x2", "x3"
    rows = [(1, f"{_text(rng, 50)} {item.upper()}, {_text(rng, 9)}", "", ""), (2, f"{_text(rng, 7)} {' '.join(words)}", "", ""),
            (3, _text(rng, 300), "", ""), (4, None, "", ""), (5, "", "", ""), (None, item, "", ""), (1, "short", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in overlaps(docs, benchmark).collect()}
    assert {(1, 7, 50), (2, 7, 7)} <= found
    assert {doc for doc, *_ in found} <= {1, 2, None}
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5]
    assert without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


@pytest.mark.parametrize("length, replaced", [(12, 3), (15, 3), (16, 4), (18, 4), (20, 4), (20, 5), (35, 8)])
def test_no_placing_of_replaced_words_hides_an_item(spark, length, replaced):
    rng = random.Random(length)
    items = [_text(rng, length) for _ in range(300)]
    rows = []
    for i, item in enumerate(items):
        words = item.split(" ")
        for at in range(3, length, 4) if i == 0 else rng.sample(range(length), replaced):
            words[at] = "new"
        rows.append((i, f"{_text(rng, 9)} {' '.join(words)} {_text(rng, 9)}", "", ""))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r)[:3] for r in overlaps(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found == {(i, i, 9) for i in range(len(items))}


def test_short_items_and_runs_from_the_middle_of_an_item(spark):
    rng = random.Random(8)
    long, short = _text(rng, 60), _text(rng, 5)
    run = " ".join(long.split(" ")[20:32])
    rows = [(1, f"{_text(rng, 30)} {run} {_text(rng, 30)}", "", ""), (2, f"{_text(rng, 4)} {short.upper()}!", "", ""),
            (3, short.rsplit(" ", 1)[0], "", ""), (4, "他说今天天气很好我们去公园吧然后回家", "", ""), (5, short, "", "")]
    benchmark = spark.createDataFrame([(1, long), (2, short), (3, "今天天气很好。"), (4, "我们去公园吧然后回家他说今天天气")],
                                      "item_id long, text string")
    found = {tuple(r) for r in overlaps(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert found == {(1, 1, 10, 12, 12), (2, 2, 4, 5, 5), (5, 2, 0, 5, 5), (4, 3, 2, 6, 6)}
