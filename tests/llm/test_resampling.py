"""The resampling draw against a word-by-word version, and its hash table against plain sets."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from ledgerflow.llm import resampling as R

SCHEMA = "doc_id long, text string, bucket string, score string"
WORDS = "river stone light water cloud green quiet under seven after".split()


def made_up(n: int) -> list[tuple]:
    """Invented texts of varied length; every fifth leans towards the target's words."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(n):
        words = draw.choice(WORDS[:5] if i % 5 == 0 else WORDS, size=int(draw.integers(1, 90)))
        rows.append((i, " ".join(words) + " " + "Été-42 x" * (i % 3), "b", "s"))
    return rows


ODD = [(900, None, "b", "s"), (901, "", "b", "s"), (902, " \t\n", "b", "s"), (903, "ONE one_One 漢字", None, None),
       (904, "stone " * 30_000 + "z" * 5000, "b", "s"), (None, "river " * 40, "b", "s"), (7, "light " * 30, "b", "s")]


def expected(docs, target, longest, buckets=R.BUCKETS):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    have, want = Counter(), Counter()
    for text in docs:
        have.update(features(text[1])[1])
    for text in target:
        want.update(features(text)[1])
    s, t = have.total(), want.total()
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s + buckets) / ((have[b] + 1) * (t + buckets))))
    rows, able = [], []
    for n, (doc_id, text, *_) in enumerate(docs):
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
            if words >= 20:
                able.append((-score, doc_id, n))
        rows.append([doc_id, len(found), weight, score, None])
    for rank, (*_, n) in enumerate(sorted(able)[:len(able) * 10 // 100]):
        rows[n][4] = rank + 1
    return Counter(map(tuple, rows))


def test_draw_equals_the_plain_version(spark):
    docs, target = made_up(300) + ODD, [" ".join(WORDS[:5]) * 4, None, ""]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = R.drawn(frame, wanted, longest=longest).collect()
        assert Counter(map(tuple, got)) == expected(docs, target, longest)


def test_drawn_documents_lean_towards_the_target(spark):
    docs = spark.createDataFrame(made_up(600), SCHEMA)
    wanted = spark.createDataFrame([(" ".join(WORDS[:5]),)] * 50, "text string")
    ranks = {r.doc_id for r in R.drawn(docs, wanted).where("rank is not null").collect()}
    assert sum(i % 5 == 0 for i in ranks) > len(ranks) / 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert R.drawn(none, none.select("text")).collect() == []
    assert R.drawn(spark.createDataFrame(made_up(3), SCHEMA), none.select("text")).count() == 3


def test_hashes_equal_the_library():
    draw = np.random.default_rng(1)
    data = draw.integers(0, 256, 4000).astype(np.uint8)
    starts, sizes = draw.integers(0, 3900, 3000), draw.integers(0, 70, 3000)
    want = [xxhash.xxh64_intdigest(data[a:a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert R.Bytes(data).hashed(starts, sizes).tolist() == want


def test_equal_hashes_with_other_bytes_get_their_own_slots(monkeypatch):
    monkeypatch.setattr(R.Bytes, "hashed", lambda self, starts, sizes: np.zeros(len(starts), np.uint64))
    found, of_run, _ = R.features(pa.array(["a b a longerthaneight1 longerthaneight2 b", None]), 1, 1000)
    assert sorted(found.count[found.used]) == [1, 1, 2, 2] and set(of_run) == {0}
