"""The quality classifier on invented texts: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm import quality_model as Q

SCHEMA = "doc_id long, text string, score string, lang string"


def made_up(n: int) -> list[tuple]:
    """Invented prose; every third text is spoilt with symbols or stutters."""
    draw = np.random.default_rng(5)
    words = "river stone light water cloud green quiet under seven after the and".split()
    rows = []
    for i in range(n):
        text = list(draw.choice(words, size=int(draw.integers(12, 60))))
        if i % 3 == 0:
            text = [w + "%%%" for w in text] if i % 2 else [w for w in text[:8] for _ in range(6)]
        rows.append((i, " ".join(text), "s", None))
    return rows


def labels(spark, rows):
    return spark.createDataFrame([(i, int(i % 3 > 0)) for i, *_ in rows], "doc_id long, quality int")


def test_unseen_texts_are_told_apart(spark):
    rows = made_up(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    model = Q.train(docs, labels(spark, rows[:400]))
    unseen = Q.scored(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in unseen)


def test_odd_rows_are_scored_and_keep_their_columns(spark):
    rows = made_up(90)
    odd = [(1000, None, "s", "x"), (1001, "", "s", "x"), (1002, "a", "s", "x"), (None, "river stone", "s", "x"),
           (3, "the " * 200_000, "s", "x"), (3, "the " * 200_000, "s", "x")]
    model = Q.train(spark.createDataFrame(rows + odd, SCHEMA), labels(spark, rows))
    got = Q.scored(spark.createDataFrame(odd, SCHEMA), model)
    assert got.columns == ["doc_id", "text", "lang", "score", "predicted"]
    score = [r.score for r in got.collect()]
    assert len(score) == 6 and score[0] == score[1] == score[2] and score[4] == score[5]


def test_without_both_labels_there_is_no_model(spark):
    docs = spark.createDataFrame(made_up(10), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    good = spark.createDataFrame([(i, 1) for i in range(10)] + [(None, 0), (3, None)], "doc_id long, quality int")
    assert Q.train(docs, none) is None and Q.train(docs, good) is None
    assert {(r.score, r.predicted) for r in Q.scored(docs, None).collect()} == {(0.5, 1)}
    assert Q.scored(docs.where("false"), None).collect() == []


def test_log_count_ratios_point_to_the_class():
    flat, sizes = np.array([1, 2, 1, 3, 4, 2, 4]), np.array([2, 2, 1, 2])
    ratios, weights, _ = Q.fitted(flat, sizes, np.array([True, True, False, False]))
    assert ratios[1] > 0 > ratios[4] and abs(ratios[2]) < ratios[1]
    assert ratios[4] * weights[4] < 0 < ratios[1] * weights[1]
