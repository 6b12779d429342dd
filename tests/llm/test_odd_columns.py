"""Columns with the names that operators use inside, letters of other scripts, and very short benchmark items."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, repeated_passages, toxicity


def test_extra_columns_keep_their_values(spark):
    names = ["c", "features", "probability", "row", "exact", "removed_spans"]
    words = " ".join(f"word{i}" for i in range(40))
    # Made-up texts; "glorp" stands for an insult.
    rows = [(i, f"{words} and more {i}" if i < 2 else f"you glorp {i}" if i % 2 else f"a calm day {i}", i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").select(
        "doc_id", "text", *(F.lit(n).alias(n) for n in names))
    cut = repeated_passages.without_repeated_passages(docs)
    assert cut.columns == ["doc_id", "text", *names[:-1], "removed_spans"]
    assert {tuple(r[n] for n in names[:-1]) for r in cut.collect()} == {tuple(names[:-1])}
    labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "toxic")
    found = toxicity.scored(docs, *toxicity.train(docs, labels)).collect()
    assert all(r[n] == n for r in found for n in names) and len(found) == 60
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id > 1)


def test_letters_of_other_scripts_differ(spark):
    """Misspellings are found in Cyrillic too; other words of the same length are not."""
    docs = spark.createDataFrame([(1, "дурак"), (2, "дурок"), (3, "город"), (4, "музей"), (5, "дурака"), (6, "Müssen müssn")],
                                 "doc_id long, text string")
    found = {r.doc_id: (r.exact > 0, r.misspelled > 0) for r in toxicity.hits(docs, ["дурак", "müssen"]).collect()}
    assert found == {1: (True, False), 2: (False, True), 3: (False, False), 4: (False, False), 5: (False, True),
                     6: (True, True)}


def test_one_word_items_do_not_empty_the_corpus(spark):
    docs = spark.createDataFrame([(1, "yes it is"), (2, "one two three four five six seven eight nine ten")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "two three four five six seven eight nine")], "item_id long, text string")
    assert {r.item_id for r in decontamination.overlaps(docs, items).collect()} == {1, 2}
    assert [r.doc_id for r in decontamination.without_benchmark(docs, items).collect()] == [1]
