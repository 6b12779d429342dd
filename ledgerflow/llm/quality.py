"""Quality rules: counts, repetition, and divergence from ordinary text.

Besides fixed limits on length and repetition, a text is compared with its
language as a whole: its histograms of character classes and of common words
against the average ones of all documents in that language, by Jensen-Shannon
distance. Symbol soup, shouted or tabular text and word lists stand far from
both; short texts, whose histograms are mostly chance, are not judged this way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import LOWER, Digests, buffer, mix, slices, words
from ledgerflow.llm.store import documents, saved

# Frequent words of English, German, French and Spanish.
COMMON = """
the of and to in is that for it was with on as are be by this from or an at not have a
der die und zu den das ist von mit sich des auf für nicht ein eine dem im auch es
le la les et des du une que est dans qui pour pas sur par plus au ce il ne
el los las y en que del se por con una su para no al lo como más
""".split()
SYMBOLS = "#*$%&|<>"
CLASSES = 8          # lower, upper, digit, blank, line end, stop or comma, other ASCII, not ASCII
WINDOW = 5

_CLASS = np.full(256, 6)
_CLASS[128:192] = -1                              # later bytes of a character
_CLASS[192:] = 7
for _k, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t",
                             "\r\n", ".,")):
    _CLASS[[ord(c) for c in _chars]] = _k
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_PLAIN = LOWER.copy()                             # lower case, everything but letters blank
_PLAIN[:128][[not chr(c).isalpha() for c in range(128)]] = 0x20


def _vocabulary() -> tuple[np.ndarray, np.ndarray]:
    terms = sorted(set(COMMON))
    data, rows = buffer(pa.array(terms))
    codes = Digests(data).of(rows[:-1], rows[1:])
    order = np.argsort(codes)
    return codes[order], order


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_COMMON = len(set(COMMON)) + 1
MEASURES = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, classes: array<double>, common: array<double>>"


def _measure(column: pa.Array) -> list[pa.Array]:
    data, rows = buffer(column)
    n = len(rows) - 1
    starts, ends, first = words(data, rows)
    sums = lambda flags: np.r_[0, np.cumsum(flags)]
    chars = sums((data & 0xC0) != 0x80)
    per_row = lambda total: total[first[1:]] - total[first[:-1]]
    n_words = np.diff(first)
    word_chars = per_row(sums(chars[ends] - chars[starts]))
    symbols = sums(_SYMBOL[data])

    # Lines with a word, equal to an earlier line of the same text.
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    edge[1:] |= data == 10
    edge = np.flatnonzero(edge)
    begin, end = edge[:-1], edge[1:]
    end = end - (data[end - 1] == 10) if len(begin) else end
    full = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[full], end[full]
    of_line = np.searchsorted(rows, begin, "right") - 1
    code = Digests(data)
    lines = mix(code.of(begin, end) + of_line.astype(np.uint64))
    fresh = np.unique(lines, return_index=True)[1]
    dup = np.bincount(of_line, minlength=n) - np.bincount(of_line[fresh], minlength=n)

    # Words inside a window of words that the same text has twice.
    of_word = np.repeat(np.arange(n), np.diff(first))
    coded = code.of(starts, ends)
    repeated = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW:
        runs = of_word[:len(starts) - WINDOW + 1].astype(np.uint64)
        for k in range(WINDOW):
            runs = mix(runs + coded[k:len(runs) + k])
        at = np.flatnonzero(of_word[:len(runs)] == of_word[WINDOW - 1:])
        _, back, times = np.unique(runs[at], return_inverse=True, return_counts=True)
        twice = at[times[back] > 1]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + WINDOW, -1)
    covered = per_row(sums(np.cumsum(repeated)[:-1] > 0))

    kind = _CLASS[data]
    own = np.repeat(np.arange(n), np.diff(rows))[kind >= 0]
    classes = np.bincount(own * CLASSES + kind[kind >= 0], minlength=n * CLASSES).reshape(n, CLASSES)
    plain = _PLAIN[data]
    starts, ends, first = words(plain, rows)
    known, order = _vocabulary()
    found = Digests(plain).of(starts, ends)
    slot = np.minimum(np.searchsorted(known, found), len(known) - 1)
    slot = np.where(known[slot] == found, order[slot], N_COMMON - 1)
    own = np.repeat(np.arange(n), np.diff(first))
    common = np.bincount(own * N_COMMON + slot, minlength=n * N_COMMON).reshape(n, N_COMMON)

    def shares(counts: np.ndarray) -> pa.Array:
        counts = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * counts.shape[1]),
                                        pa.array(counts.ravel()))

    counts = (n_words, word_chars, symbols[rows[1:]] - symbols[rows[:-1]],
              dup, covered)
    return [*(pa.array(np.asarray(x, np.int64)) for x in counts), shares(classes), shares(common)]


def measures(texts: pa.Array) -> pa.Array:
    """Counts and histograms of each text; null is empty."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [pa.StructArray.from_arrays(_measure(part["text"]), [*COUNTS, "classes", "common"])
             for part in slices(batch, "text")]
    return pa.concat_arrays(parts)


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    bits = lambda x: F.when(x > 0, x * F.log2(x)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (bits(a) + bits(b)) / 2 - bits((a + b) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)))


def judged(docs: DataFrame, least_words: int = 50, classes_apart: float = 0.2,
           words_apart: float = 0.55) -> DataFrame:
    """``docs`` with counts, distances, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    5-word windows that the text repeats. Texts of at least ``least_words``
    words are dropped too if either distance to their language is larger than
    its limit. A null language is one of its own; a null text is empty and so
    fails. Rows are judged one by one, so repeated rows and ids do not matter.
    Existing columns stay, but for those with the names added here.
    """
    added = [*COUNTS, "class_distance", "word_distance", "base_failed", "kept"]
    docs = docs.drop(*added)
    # Spark repeats a deterministic function below each filter on its result; this one runs once a text.
    measure = F.arrow_udf(measures, MEASURES).asNondeterministic()
    measured = docs.withColumn("_m", measure(F.col("text").cast("string")))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    sums = lambda name, size: F.array(*(F.avg(F.col(f"_m.{name}")[i]) for i in range(size)))
    references = saved(measured.where(F.col("_m.n_words") >= least_words).groupBy(lang.alias("_lang")).agg(
        sums("classes", CLASSES).alias("_classes"), sums("common", N_COMMON).alias("_common")), "languages")
    out = measured.withColumn("_lang", lang).join(references, "_lang", "left")
    words_ = F.col("_m.n_words")
    out = out.select(*(F.col(f"`{c}`") for c in docs.columns), *(F.col(f"_m.{c}") for c in COUNTS),
                     _distance(F.col("_m.classes"), F.col("_classes")).alias("class_distance"),
                     _distance(F.col("_m.common"), F.col("_common")).alias("word_distance"),
                     ((words_ < 10) | (100 * F.col("_m.n_repeat_words") > 20 * words_)).alias("base_failed"))
    near = (F.col("class_distance") <= classes_apart) & (F.col("word_distance") <= words_apart)
    return out.withColumn("kept", ~F.col("base_failed") & ((F.col("n_words") < least_words) | near))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judged(documents(spark, folder)).select(
        "doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance")
