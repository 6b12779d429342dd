"""Removal of byte strings that occur more than once, by prefix-free parsing.

Texts are parsed into phrases at triggers that a rolling hash picks from the
bytes alone, so equal passages are cut alike wherever they stand. A string of
``length`` bytes belongs to the trigger with the smallest rolling hash near its
start. The strings of one trigger share the bytes that follow it; if these
occur once in the corpus, none of the strings repeats and the text there is
settled. That leaves the dictionary of phrases seen more than once. Equal
phrases settle all their strings together; a phrase that also occurs in other
surroundings is parsed again into finer cells, down to single strings.

Corpus order matters here only as far as neighbours agree on ``length`` bytes,
so strings are matched by 128-bit digests of that depth rather than by sorting
suffixes to full depth. Every comparison is an aggregate or a join that Spark
can split; no group of copies is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import Digests, buffer, mix, slices
from ledgerflow.llm.store import documents, saved

ROW = "struct<id: long, version: long>"         # repeated ids with other texts stay apart
CELLS = f"row {ROW}, anchor long, lo long, hi long, key long, phrase long"
TRIGGER_BYTES = 8
FINER = (16, 1)               # strings per cell when a phrase is parsed again


def _smallest_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """For every position, the smallest of the next ``span`` values."""
    done, best = 1, values
    while done < span:
        step = min(done, span - done)
        best = np.minimum(best[:-step], best[step:])
        done += step
    return best


def _cells(data: np.ndarray, anchor: np.ndarray, lo: np.ndarray, hi: np.ndarray, size: int,
           length: int) -> tuple[np.ndarray, ...]:
    """Cut runs of strings [lo, hi] of an anchor into cells of ``size`` strings.

    Cells lie at fixed distances from the anchor. ``key`` is a digest of the
    bytes that all strings a full cell can hold have in common, ``phrase`` one
    of all bytes of the strings that this cell does hold.
    """
    near, far = (anchor - hi) // size, (anchor - lo) // size
    count = far - near + 1
    of = np.repeat(np.arange(len(anchor)), count)
    cell = near[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    at = anchor[of]
    first = np.maximum(lo[of], at - (cell + 1) * size + 1)
    last = np.minimum(hi[of], at - cell * size)
    inner = at - cell * size
    key = Digests(data).of(inner, inner - size + 1 + length)
    return of, first, last, key, Digests(data, 1).of(first, last + length)


def parse(texts: DataFrame, length: int) -> DataFrame:
    """The runs of strings of each trigger in ``row, text``, as whole cells."""
    span = length * 4 // 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = buffer(part["text"])
                if len(data) < length:
                    continue
                window = np.lib.stride_tricks.sliding_window_view(data, TRIGGER_BYTES)
                rolling = mix(np.ascontiguousarray(window).view(np.uint64).ravel())
                rolling = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling), dtype=np.uint64)
                best = _smallest_ahead(rolling, span)[:len(data) - length + 1]
                anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
                row = np.searchsorted(rows, np.arange(len(anchor)), "right") - 1
                inside = np.arange(len(anchor)) + length <= rows[row + 1]
                start = np.flatnonzero(inside)
                if not len(start):
                    continue
                anchor, row = anchor[start], row[start]
                new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(row) != 0)])
                end = np.r_[new[1:], len(start)] - 1
                at, lo, hi, row = anchor[new], start[new], start[end], row[new]
                of, lo, hi, key, phrase = _cells(data, at, lo, hi, span, length)
                base = rows[row[of]]
                yield _batch(part["row"].take(pa.array(row[of])), at[of] - base, lo - base, hi - base, key, phrase)

    return texts.mapInArrow(run, CELLS)


def _batch(row, anchor, lo, hi, key, phrase) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [row, *(pa.array(x) for x in (anchor, lo, hi, key.view(np.int64), phrase.view(np.int64)))],
        ["row", "anchor", "lo", "hi", "key", "phrase"])


def parse_again(runs: DataFrame, texts: DataFrame, size: int, length: int) -> DataFrame:
    """Cut the given runs into finer cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = buffer(part["text"])
                lists = part["runs"]
                row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
                flat = lists.flatten()
                anchor, lo, hi = (flat.field(c).to_numpy() + rows[row] for c in ("anchor", "lo", "hi"))
                of, lo, hi, key, phrase = _cells(data, anchor, lo, hi, size, length)
                row = row[of]
                yield _batch(part["row"].take(pa.array(row)), anchor[of] - rows[row], lo - rows[row],
                             hi - rows[row], key, phrase)

    grouped = runs.groupBy("row").agg(F.collect_list(F.struct("anchor", "lo", "hi")).alias("runs"))
    return texts.join(grouped, "row").select("row", "text", "runs").mapInArrow(run, CELLS)


def _shared(cells: DataFrame) -> DataFrame:
    """The cells whose common bytes occur at least twice."""
    keys = saved(cells.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "keys")
    return saved(cells.join(keys, "key", "left_semi"), "shared")


def _settle(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated runs, and one run per phrase that also needs a finer look."""
    phrases = saved(shared.groupBy("key", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "anchor", "lo", "hi")).alias("one")), "phrases")
    mixed = saved(phrases.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "mixed")
    repeated = saved(phrases.where("n > 1").select("key", "phrase"), "repeated")
    return (saved(shared.join(repeated, ["key", "phrase"], "left_semi").select("row", "lo", "hi"), "runs"),
            phrases.join(mixed, "key", "left_semi").select("one.*"))


def cut_repeats(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """``row, kept (binary), spans`` of the texts that lose bytes to ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept, spans = [], []
                for text, runs in zip(part["text"], part["runs"]):
                    data = text.as_buffer().to_pybytes()
                    merged = []
                    flat = runs.values
                    for lo, hi in sorted(zip(flat.field("lo").to_pylist(), flat.field("hi").to_pylist())):
                        if merged and lo <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], hi + length)
                        else:
                            merged.append([lo, hi + length])
                    cuts = [0, *(x for span in merged for x in span), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                    spans.append([{"from": a, "to": b} for a, b in merged])
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(kept, pa.binary()),
                     pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                    ["row", "kept", "spans"])

    grouped = runs.groupBy("row").agg(F.collect_set(F.struct("lo", "hi")).alias("runs"))
    return texts.join(grouped, "row").select("row", "text", "runs").mapInArrow(
        run, f"row {ROW}, kept binary, spans array<struct<from: long, to: long>>")


def without_repeated_substrings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string found elsewhere too.

    Returns a row per document: ``doc_id, n_bytes, kept_sha256`` (hex digest of
    the remaining bytes), ``kept`` (these bytes; null if nothing was removed)
    and ``spans`` (removed ranges, as byte offsets in the original UTF-8 text).
    All occurrences go, overlapping ones and those within one text included;
    matches never span two rows. A null text is empty. Rows with a null or
    repeated id are documents of their own. Extra columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("version"))
                        .alias("row"), text.alias("text"))
    shared = _shared(saved(parse(texts, length), "cells"))
    rows = saved(shared.select("row").distinct(), "rows")
    copies = saved(texts.join(rows, "row", "left_semi"), "texts")
    found, again = _settle(shared)
    for size in FINER:
        runs, again = _settle(_shared(saved(parse_again(again, copies, size, length), "cells")))
        found = found.unionAll(runs)
    cut = saved(cut_repeats(copies, found, length).dropDuplicates(["row"]), "cut")
    whole = texts.select("row", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    return whole.join(cut, "row", "left").select(
        F.col("row.id").alias("doc_id"), "n_bytes",
        F.coalesce(F.sha2("kept", 256), "digest").alias("kept_sha256"), "kept",
        F.coalesce("spans", F.array().cast("array<struct<from: long, to: long>>")).alias("spans"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What 200-byte deduplication removes from and leaves of every document."""
    found = without_repeated_substrings(documents(spark, folder))
    return found.select("doc_id", "n_bytes", F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
