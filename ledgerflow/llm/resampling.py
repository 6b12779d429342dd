"""Importance resampling: draw documents that look like a target corpus.

Every run of up to ``longest`` words is a feature and falls into one of a fixed
number of buckets. How much more frequent a bucket is in the target than in the
documents is its gain; a document's weight is its mean gain. Adding Gumbel noise
and keeping the highest scores draws without replacement in proportion to
exp(weight / 1000), so the drawn part follows the target without losing variety.

The runs of a batch are interned in an open-addressed NumPy table: keys are
xxhash64 values, and a slot counts as found only where the bytes agree too. Each
slot stores its bucket and its count, so a distinct run is hashed to its bucket
once, and the slot numbers of all runs gather counts or gains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import LOWER, buffer, slices, words
from ledgerflow.llm.store import documents, saved

BUCKETS = 10_000
SEED = 2024
GAINS = 1000                     # gains and scores are whole thousandths

_WORD = LOWER.copy()                                   # lower case, what is in no word blank
_WORD[:128][[not chr(c).isalnum() for c in range(128)]] = 0x20

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)      # the first k of eight bytes


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


class Bytes:
    """Any runs of bytes of one buffer, read eight bytes at a time for all runs together."""

    def __init__(self, data: np.ndarray):
        self.data = np.r_[data, np.zeros(8, np.uint8)]
        self.eights = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def hashed(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """xxhash64 of each run."""
        out = _P5 + sizes.astype(np.uint64)
        short = np.flatnonzero(sizes < 32)
        at, left, code = starts[short], sizes[short], out[short]
        while (more := left >= 8).any():
            lane = _rotated(self.eights[at[more]] * _P2, 31) * _P1
            code[more] = _rotated(code[more] ^ lane, 27) * _P1 + _P4
            at, left = at + 8 * more, left - 8 * more
        four = left >= 4
        lane = (self.eights[at[four]] & _MASKS[4]) * _P1
        code[four] = _rotated(code[four] ^ lane, 23) * _P2 + _P3
        at, left = at + 4 * four, left - 4 * four
        while (more := left > 0).any():
            lane = self.data[at[more]].astype(np.uint64) * _P5
            code[more] = _rotated(code[more] ^ lane, 11) * _P1
            at, left = at + more, left - more
        code = (code ^ (code >> np.uint64(33))) * _P2
        code = (code ^ (code >> np.uint64(29))) * _P3
        out[short] = code ^ (code >> np.uint64(32))
        for i in np.flatnonzero(sizes >= 32):
            out[i] = xxhash.xxh64_intdigest(self.data[starts[i]:starts[i] + sizes[i]])
        return out

    def equal(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the runs of these sizes at a and at b have the same bytes."""
        same = np.ones(len(a), bool)
        rest = np.arange(len(a))
        done = 0
        while len(rest):
            apart = self.eights[a[rest] + done] ^ self.eights[b[rest] + done]
            same[rest] = apart & _MASKS[np.minimum(8, sizes[rest] - done)] == 0
            done += 8
            rest = rest[same[rest] & (sizes[rest] > done)]
        return same


class Interned:
    """The distinct byte strings of a batch in an open-addressed table.

    ``slot`` holds the slot number of every occurrence; ``bucket`` and ``count``
    are columns of the table, filled for the slots in ``used``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: int):
        text = Bytes(data)
        codes = text.hashed(starts, sizes)
        room = 1 << max(4, (2 * len(starts)).bit_length())
        at = (codes & np.uint64(room - 1)).astype(np.int64)
        owner = np.full(room, -1)                      # the occurrence that a slot was made for
        self.slot = np.empty(len(starts), np.int64)
        rest = np.arange(len(starts))
        while len(rest):
            here = at[rest]
            free = owner[here] < 0
            owner[here[free]] = rest[free]
            held = owner[here]
            same = (codes[held] == codes[rest]) & (sizes[held] == sizes[rest])
            same[same] = text.equal(starts[held[same]], starts[rest[same]], sizes[rest[same]])
            self.slot[rest[same]] = here[same]
            rest = rest[~same]
            at[rest] = (at[rest] + 1) & (room - 1)
        self.count = np.bincount(self.slot, minlength=room)
        self.used = np.flatnonzero(owner >= 0)
        first = starts[owner[self.used]]
        view = memoryview(text.data)
        self.bucket = np.zeros(room, np.int64)
        self.bucket[self.used] = [zlib.crc32(view[a:b]) % buckets for a, b in zip(
            first.tolist(), (first + sizes[owner[self.used]]).tolist())]


def features(column: pa.Array, longest: int, buckets: int) -> tuple[Interned, np.ndarray, np.ndarray]:
    """All runs of 1 to ``longest`` words of each text, their text, and the number of words per text."""
    data, rows = buffer(column)
    data = _WORD[data]
    keep = data != 0x20
    keep[1:] |= keep[:-1].copy()                       # one blank after each word
    rows = np.r_[0, np.cumsum(keep)][rows]
    data = data[keep]
    starts, ends, first = words(data, rows)
    of_word = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    runs = [(starts[:len(starts) - k], ends[k:], of_word[:len(starts) - k], of_word[k:]) for k in range(longest)]
    starts, ends, low, high = (np.concatenate(x) for x in zip(*runs))
    inside = low == high
    starts, ends = starts[inside], ends[inside]
    return Interned(data, starts, ends - starts, buckets), low[inside], np.diff(first)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how often the features of all texts fall into each bucket that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found, _, _ = features(part["text"], longest, buckets)
                np.add.at(total, found.bucket[found.used], found.count[found.used])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, the whole thousandths of ln(its share in the target / its share in the documents).

    Counts are smoothed by one, so a bucket that one side lacks has a gain too.
    The array has one entry per bucket, whatever the size of the corpus.
    """
    counts = bucket_counts(docs, longest, buckets).withColumnRenamed("n", "s").join(
        bucket_counts(target, longest, buckets).withColumnRenamed("n", "t"), "bucket", "full").na.fill(0)
    s, t = np.zeros((2, buckets))
    for row in counts.collect():                       # at most one row per bucket
        s[row.bucket], t[row.bucket] = row.s, row.t
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(GAINS * np.log(ratio)).astype(np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each document, 0 without features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, of_run, n_words = features(part["text"], longest, len(gains))
                number = np.bincount(of_run, minlength=part.num_rows)
                total = np.zeros(part.num_rows, np.int64)
                np.add.at(total, of_run, gains[found.bucket][found.slot])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(x) for x in (n_words, number, total // np.maximum(1, number)))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Whole thousandths of Gumbel noise that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-GAINS * F.log(-F.log((h + 0.5) / 2.0 ** 32)))


def drawn(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
          buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` hundredths
    (rounded down) are drawn: those with the highest scores, ties going to the
    smaller id. ``rank`` counts them from 1 and is null for all others. Null and
    empty texts have no features and weight 0. Rows that share an id have the
    same noise and are ranked one by one, in any order where they tie. A row
    without an id has no score and is never drawn nor counted. Extra columns
    are ignored.
    """
    gains = bucket_gains(docs, target, longest, buckets)
    scored = saved(weights(docs, gains, longest).withColumn(
        "score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "scores")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole numbers in a range that gains and noise bound, so this table stays small.
    levels = saved(scored.where(able).groupBy("score").agg(F.count("*").alias("n")), "levels")
    above = levels.withColumn("above", F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n"))
    wanted = (levels.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * percent) // 100
    above = saved(above.where(F.col("above") < wanted), "above").withColumnRenamed("score", "level")
    placed = scored.join(above, able & (F.col("score") == F.col("level")), "left")
    within = Window.partitionBy("score").orderBy("doc_id")
    top = placed.where("above is not null").withColumn("rank", F.col("above") + F.row_number().over(within))
    rest = placed.where("above is null").withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return top.unionByName(rest).select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that is drawn to look like the benchmark texts."""
    return drawn(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
