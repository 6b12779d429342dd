"""Token alignment against a version that goes through all tokens and pairs one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment as A

SCHEMA = "doc_id long, text string, pair long, row string"

# Made-up texts; some look like control tokens or hold characters that a tokenizer can't give back.
TEXTS = ["The quick brown fox, it's 12345 times faster.", "Straße für Äpfel und Öl", "漢字かな交じり文 🙂🙂", "<|endoftext|> <s> </s> x",
         "line\n\nline\t\ttabs   and    blanks     ", "the fox the fox the", "a▁b", "x\0y", " ", "=" * 300, None, "",
         " " * 3000, "naïve café, l'été", "the fox the fox the"]
FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, f) for f in FILES]


def expected(docs, files):
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokens = A.Tokens(*files)
    found, documents = [], Counter()
    for doc_id, text, *_ in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [[known[i].as_py() for i in ids] for ids, known in ((a, tokens.bytes_a), (b, tokens.bytes_b))]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            found.append((doc_id, 0, 0, 0, Counter(), ""))
            continue
        ends = [[sum(map(len, p[:i + 1])) for i in range(len(p))] for p in parts]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, low = [], 0
        for cut in cuts:
            groups.append([[i for i, e in zip(ids, end) if low < e <= cut] for ids, end in zip((a, b), ends)])
            low = cut
        pairs = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        documents.update(pairs.keys())
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        found.append((doc_id, len(a), len(b), len(groups), pairs, hashlib.sha256(shown.encode()).hexdigest()))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    return Counter((*f[:4], f[4].total(), sum(n for p, n in f[4].items() if documents[p] == most[p[0]]),
                    sum(n * documents[p] for p, n in f[4].items()), f[5]) for f in found)


@pytest.mark.parametrize("frequent", [A.FREQUENT, 20, 0])
def test_equals_the_plain_version(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(A, "FREQUENT", frequent)
    docs = [(i, t, 5, "r") for i, t in enumerate(TEXTS)] + [(None, "no id", 5, None), (1, TEXTS[1], 5, "r")]
    got = A.alignment(spark.createDataFrame(docs, SCHEMA).repartition(3), *files).collect()
    assert Counter(map(tuple, got)) == expected(docs, files)


def test_texts_of_any_length_have_the_same_ids(files, monkeypatch):
    tokens = A.Tokens(*files)
    texts = [t for t in TEXTS if t]
    fast = tokens.encode(texts)[0]
    monkeypatch.setattr(A, "LONG", 0)
    assert tokens.encode(texts)[0] == fast


def test_very_long_runs_of_blanks(spark, files):
    """The faster encoder cannot split two million blanks, and pairs of their tokens are too many to list."""
    row = A.alignment(spark.createDataFrame([(1, " " * 2_000_000 + "x", 0, "")], SCHEMA), *files).first()
    assert row.n_a == 2_000_001 and row.n_links >= row.n_a and row.n_best <= row.n_links


def test_empty_tables(spark, files):
    assert A.alignment(spark.createDataFrame([], SCHEMA), *files).collect() == []
    blank = A.alignment(spark.createDataFrame([(1, None, 0, ""), (2, "", 0, "")], SCHEMA), *files).collect()
    assert sorted(map(tuple, blank)) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
