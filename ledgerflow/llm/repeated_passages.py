"""Removal of passages that an earlier document already has, by unit digests.

A text is cut into lines and these into sentences, so that a passage is found
also where it was pasted into the middle of a line. Units are normalised (case,
punctuation and white space do not count) and their digests grouped over the
whole corpus. The earliest occurrence by document id and offset stays. Later
ones go where neighbouring repeats together hold enough words, so short
formulas that any text may contain are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import LOWER, Digests, buffer, slices, words
from ledgerflow.llm.store import documents, saved

ROW = "struct<id: long, version: long>"         # repeated ids with other texts stay apart
UNITS = f"row {ROW}, number long, begin long, end long, words long, key long, check long"
SPANS = "array<struct<from: long, to: long>>"

LETTER = np.ones(256, bool)                     # bytes that count: letters, digits, all non-ASCII
LETTER[:128] = [chr(c).isalnum() for c in range(128)]
STOP = np.zeros(256, bool)
STOP[[ord(c) for c in ".!?"]] = True


def units(texts: DataFrame) -> DataFrame:
    """Every line or sentence with a letter or digit: its byte range, words and digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = buffer(part["text"])
                if not len(data):
                    continue
                begins = np.zeros(len(data) + 1, bool)
                begins[rows] = True
                begins[1:] |= data == 10
                begins[2:] |= STOP[data[:-1]] & (data[1:] == 32)
                edge = np.flatnonzero(begins)
                ink = LETTER[data]
                place = np.r_[0, np.cumsum(ink)]
                full = np.flatnonzero(np.diff(place[edge]))
                begin, end = edge[full], edge[full + 1]
                letters = LOWER[data[ink]]
                key, check = (Digests(letters, k).of(place[begin], place[end]).view(np.int64) for k in (0, 1))
                starts, _, _ = words(data, rows)
                row = np.searchsorted(rows, begin, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    part["row"].take(pa.array(row)),
                    *(pa.array(x) for x in (np.arange(len(begin)) - np.searchsorted(begin, rows[row]),
                                            begin - rows[row], end - rows[row],
                                            np.searchsorted(starts, end) - np.searchsorted(starts, begin),
                                            key, check))],
                    ["row", "number", "begin", "end", "words", "key", "check"])

    return texts.mapInArrow(run, UNITS)


def _cutter(least_words: int):
    """Cut runs of neighbouring repeats out of texts; keep their original byte ranges."""

    @F.arrow_udf(f"struct<text: string, removed: {SPANS}>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, repeats):
            runs: list[list[int]] = []                                  # begin, end, next number, words
            for unit in sorted(found.as_py() or [], key=lambda u: u["number"]):
                if runs and unit["number"] == runs[-1][2]:
                    runs[-1][1:] = [unit["end"], unit["number"] + 1, runs[-1][3] + unit["words"]]
                elif not runs or unit["number"] > runs[-1][2]:
                    runs.append([unit["begin"], unit["end"], unit["number"] + 1, unit["words"]])
            spans = [r[:2] for r in runs if r[3] >= least_words]
            if not spans:
                out.append({"text": text.as_py(), "removed": []})
                continue
            data = text.as_py().encode()
            cuts = [0, *(x for span in spans for x in span), len(data)]
            out.append({"text": b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode(),
                        "removed": [{"from": a, "to": b} for a, b in spans]})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(
            pa.struct([("from", pa.int64()), ("to", pa.int64())])))]))

    return cut


def without_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` with later copies of passages cut out of ``text``.

    All columns stay; ``removed_spans`` is added, the byte ranges cut from the
    original UTF-8 text. A passage is a run of repeated units with at least
    ``least_words`` words. Ties in the id are ranked by the text's hash. Null
    texts stay null, empty ones empty. Exact copies of a row, id included, are
    one document and keep the same text; a null id ranks first.
    """
    docs = docs.drop("removed_spans")
    row = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))
    found = saved(units(docs.select(row.alias("row"), F.col("text").cast("string"))), "units")
    again = saved(found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "keys")
    shared = saved(found.join(again, "key", "left_semi"), "shared")
    first = saved(shared.groupBy("key", "check").agg(F.min(F.struct("row", "begin")).alias("first")), "first")
    later = shared.join(first, ["key", "check"]).where(F.struct("row", "begin") != F.col("first"))
    repeats = saved(later.groupBy("row").agg(F.collect_set(
        F.struct("number", "begin", "end", "words")).alias("repeats")), "repeats")
    cut = _cutter(least_words)(F.col("d.text").cast("string"), F.col("r.repeats"))
    others = [F.col("_kept.text").alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    joined = docs.alias("d").join(repeats.alias("r"), row_of("d") == F.col("r.row"), "left")
    return joined.withColumn("_kept", cut).select(*others, F.col("_kept.removed").alias("removed_spans"))


def row_of(alias: str):
    """What identifies a row of the aliased documents."""
    return F.struct(F.col(f"{alias}.doc_id").cast("long").alias("id"),
                    F.xxhash64(F.col(f"{alias}.text")).alias("version"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones: remaining text and removed ranges."""
    return without_repeated_passages(documents(spark, folder)).where("size(removed_spans) > 0").select(
        "doc_id", "removed_spans", "text")
