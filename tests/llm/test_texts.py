"""Quality, licences, URLs, chat, pieces and toxicity on made-up rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from ledgerflow.llm import chat, licenses, pieces, quality, toxicity, urls
from ledgerflow.llm.license_texts import MIT

ODD = [None, "", " \n", "The end.", "ñ ▁ \0 ▁▁", "  two  blanks\n\n", "m².)x", "日本語 text 🙂", "a" * 5000]


def test_quality_counts_and_verdict(spark):
    plain = "The cat sat on the mat and it was warm in the sun, so the dog came to lie by it as well. "
    # Made-up junk: every word carries symbols.
    texts = [f"{plain}Number {i} of {i * 7} differs from the others in that way. " * 2 for i in range(30)]
    junk = " ".join(f"{w}$$$%%%" for w in random.Random(1).choices("abcdefghijklmnopq", k=90))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, junk, *ODD])], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.judged(docs).collect()}
    assert found[30].class_distance > 0.2 and not found[30].kept and not found[30].base_failed
    assert all(not found[31 + k].kept for k in range(len(ODD)))
    lines = "a b\n\nc\na b\na b\n1 2 3 4 5 6 1 2 3 4 5 7|"
    one = quality.judged(spark.createDataFrame([(1, lines, None)], "doc_id long, text string, lang string")).first()
    assert [one[c] for c in quality.COUNTS] == [19, 20, 1, 2, 10]
    assert quality.judged(docs.limit(0)).count() == 0


def test_quality_reads_each_text_once(spark):
    docs = spark.createDataFrame([(1, "some words " * 9, "en")], "doc_id long, text string, lang string")
    plan = quality.judged(docs).where("kept")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_licences(spark):
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + MIT.lower().replace(",", " ,")), (2, "Prose.\nreleased under the MIT Licence\nMore."),
            (3, "The MIT License is short."), (4, None), (5, ""), (2, "Released under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark)).collect()
    assert {tuple(r) for r in found} == {(1, "MIT", True), (2, "MIT", True)}


def test_whole_texts_of_long_licences(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
             "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0",
             "CC0-1.0": "CC0-1.0"}
    if not all((folder / file).exists() for file in names):
        pytest.skip("the system has no licence texts")
    docs = spark.createDataFrame([(file, (folder / file).read_text()) for file in names], "doc_id string, text string")
    found = licenses.license_matches(docs, licenses.known_licenses(spark)).where("whole_text").collect()
    assert {r.doc_id: r.license for r in found} == names


def test_urls(spark):
    labelled = [(f"http://{w}{k}.net/a", int(w == "casino")) for w in ("casino", "library") for k in range(9)]
    model = urls.train(spark.createDataFrame(labelled, "url string, block int"))
    rules = [("org", "/", "allow"), ("a.org", "/x", "block")]
    pages = ["http://A.org/x1?q", "https://b.a.org/y", "http://ba.org/x", "ftp://casino77.net/p#f", "http://library.net", "nothing", None, "http://a.org"]
    found = urls.verdicts(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), rules, model)
    assert [tuple(r)[1:5] for r in found.orderBy("page_id").collect()][:5] == [
        ("a.org", "/x1", "a.org/x", "block"), ("b.a.org", "/y", "org/", "allow"), ("ba.org", "/x", "org/", "allow"),
        ("casino77.net", "/p", None, "block"), ("library.net", "", None, "allow")]
    assert [tuple(r)[1:4] for r in found.orderBy("page_id").collect()][5:] == [("", "", None), ("", "", None), ("a.org", "", None)]


def test_conversations_read_back(spark):
    # Made-up turns that look like the marks of the template.
    turns = [(1, 1, "assistant", f"{chat.END}{chat.TURN}user <\\| ok"), (1, 0, "user", " hi"), (1, 2, "assistant", "  é🙂\n"),
             (2, 0, None, None), (None, None, "assistant", "x"), (1, 2, "assistant", "  é🙂\n")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(frame)
    found = {r.conv_id: r for r in formatted.collect()}
    assert chat.read_turns(found[1].formatted) == [("user", " hi"), *((r, t) for _, _, r, t in (turns[0], turns[2], turns[5]))]
    assert chat.read_turns(found[2].formatted) == [("", "")]
    loss = turns[0][3] + turns[2][3] * 2
    read = {r.conv_id: r for r in chat.digests(formatted).collect()}
    assert read[1].loss_chars == len(loss) and read[2].loss_chars == 0 and read[None].loss_chars == 1
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_pieces_equal_the_library_and_decode(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate([*texts, *ODD])), "doc_id long, text string")
    found = pieces.encoded(docs).orderBy("doc_id").collect()
    assert all(r.decoded == (r.text or "") for r in found)
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    assert all(r.piece_ids == model.encode(r.text or "") for r in found if "▁" not in (r.text or "") and "\0" not in (r.text or ""))
    assert pieces.encoded(docs.limit(0)).count() == 0


def test_last_stage_tells_whether_texts_decode(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").coalesce(1)
    found = corpus_pipeline.as_pieces(spark, docs, "").collect()
    assert [r.exact for r in found] == [True] * len(ODD) and "decoded" not in found[0]


def test_best_path_of_scored_pieces():
    vocabulary = pieces.Pieces(pieces.default_model())
    vocabulary.merges = False                                     # read the scores as a unigram model's
    words = sorted({"▁the", "▁then", "▁thence", "▁other", "▁unheard"})
    vocabulary.segment(words)

    def best(word):
        if not word:
            return 0.0
        return max(best(word[:k]) + vocabulary.scores[word[k:]] for k in range(len(word)) if word[k:] in vocabulary.scores)

    names = {i: p for p, i in vocabulary.ids.items()}
    for word in words:
        end = vocabulary.ends[vocabulary.known[word]]
        start = vocabulary.ends[vocabulary.known[word] - 1] if vocabulary.known[word] else 0
        found = [names[i] for i in vocabulary.flat[start:end]]
        assert "".join(found) == word
        assert sum(vocabulary.scores[p] for p in found) == pytest.approx(best(word))


def test_automaton_accepts_one_edit():
    table, verdicts = toxicity.automaton(["idiot", "fool"])
    def verdict(word):
        state = 1
        for byte in word.encode():
            state = table[state, byte]
        return verdicts[state]
    assert [verdict(w) for w in ("idiot", "idi0t", "idot", "idioot", "idiöt", "idoit", "idiots", "fool", "foul", "")] == [
        2, 1, 1, 1, 1, 0, 1, 2, 0, 0]


def test_lexicon_keeps_every_term_that_marks_toxic_texts(spark):
    terms = [f"term{k}" for k in range(400)]                      # made-up words in place of insults
    rows = [(f"{' '.join(terms)} {k}", 1) for k in range(5)] + [(f"plain {k}", 0) for k in range(50)]
    assert sorted(toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))) == sorted(terms)


def test_toxicity_on_held_out_rows(spark, data_dir):
    found = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").join(
        spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert len(found) > 500 and right > 0.95 * len(found)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.scored(docs, *toxicity.train(docs, labels)).collect())
    assert toxicity.scored(docs, *toxicity.train(docs, labels.limit(0))).where("score = 0").count() == len(ODD)
