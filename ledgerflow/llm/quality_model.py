"""A quality classifier: Naive Bayes features in a linear support vector machine.

A text is the set of its letter runs of three bytes and of its stutters (one,
two or three words in a row that repeat the word before). Each run is hashed into
a fixed number of features and stands in a text's vector with the log of how much
more frequent it is in good texts than in bad ones. On these vectors a hinge-loss
model is fitted by dual coordinate descent: one multiplier per labelled text, each
solved exactly in turn while the weights follow.

Margins become probabilities by a logistic curve. It is fitted to margins of
labelled texts from models that didn't see them, which Spark trains side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import Digests, buffer, slices, words
from ledgerflow.llm.store import documents, saved

SAMPLE = 10_000               # labelled texts that the model is fitted to, at most
FOLDS = 4                     # models for margins of unseen texts
BITS = 18                     # features: two to this power
STUTTERS = 3                  # features for repeated words, the last ones
COST = 10.0                   # how much a labelled text on the wrong side counts
TURNS = 20                    # passes over the multipliers, at most
FITS = pa.schema([("fold", pa.int32()), ("good", pa.bool_()), ("margin", pa.float64()),
                  ("ratios", pa.list_(pa.float64())), ("weights", pa.list_(pa.float64()))])


class Model(NamedTuple):
    """Log-count ratio and weight of each feature, and how a margin becomes a score."""
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after the other, and how many each has."""
    data, rows = buffer(column)
    n = len(rows) - 1
    of_byte = np.repeat(np.arange(n), np.diff(rows))
    runs = data.astype(np.uint32)
    runs = runs[:-2] << np.uint32(16) | runs[1:-1] << np.uint32(8) | runs[2:] if len(data) > 2 else runs[:0]
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    inside = of_byte[:len(runs)] == of_byte[len(data) - len(runs):]
    keys = [(of_byte[:len(runs)][inside] << BITS) | np.minimum(runs[inside], (1 << BITS) - 1 - STUTTERS)]

    starts, ends, first = words(data, rows)
    code = Digests(data).of(starts, ends)
    of_word = np.repeat(np.arange(n), np.diff(first))
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == code[:-1]) & (of_word[1:] == of_word[:-1])
    run = again
    for k in range(1, STUTTERS + 1):
        keys.append((of_word[run] << BITS) | ((1 << BITS) - k))
        run = again & np.r_[False, run][:-1]
    found = np.unique(np.concatenate(keys))
    return (found & ((1 << BITS) - 1)).astype(np.int32), np.bincount(found >> BITS, minlength=n)


def fitted(flat: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Ratios, weights and bias for texts given by their features and whether they are good."""
    counts = [np.bincount(flat[np.repeat(side, sizes)], minlength=1 << BITS) + 1.0 for side in (good, ~good)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    values, stops = ratios[flat], np.cumsum(sizes)
    signs = np.where(good, 1.0, -1.0)
    weights, bias, share = np.zeros(1 << BITS), 0.0, np.zeros(len(sizes))
    draw = np.random.default_rng(0)
    for _ in range(TURNS):
        moved = 0.0
        for i in draw.permutation(len(sizes)):
            at = slice(stops[i] - sizes[i], stops[i])
            own = values[at] / max(1e-9, np.sqrt(values[at] @ values[at]))
            slope = signs[i] * (weights[flat[at]] @ own + bias) - 1
            new = min(max(share[i] - slope / 2, 0.0), COST)           # vector and bias both have length 1
            if step := (new - share[i]) * signs[i]:
                weights[flat[at]] += step * own
                bias += step
                share[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return ratios, weights, bias


def margins(flat: np.ndarray, sizes: np.ndarray, ratios: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """How far on the good side each text is; a text without features has the bias."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    total = lambda x: np.bincount(text, x[flat], len(sizes))
    return total(ratios * weights) / np.maximum(1e-9, np.sqrt(total(ratios * ratios))) + bias


def curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the share of good texts, by Newton steps."""
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.c_[margin, np.ones(len(margin))]
    beta = np.array([1.0, np.log((good.sum() + 1) / ((~good).sum() + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (aim - p))
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """A model from at most SAMPLE labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and quality (0 or 1; rows with a null are skipped).
    Copies of a text count once, as what most of them are labelled. Without both
    kinds of label there is nothing to learn and no model.
    """
    chosen = saved(labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "labels")
    # The sample is broadcast: its size is bounded by SAMPLE.
    labelled = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").groupBy("text").agg((F.avg("quality") >= 0.5).alias("good"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                flat, sizes = features(part["text"])
                ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["code"], part["good"], pa.ListArray.from_arrays(ends, pa.array(flat))], ["code", "good", "found"])

    known = saved(labelled.select(F.xxhash64("text").alias("code"), "good", "text").mapInArrow(
        sets, "code long, good boolean, found array<int>"), "labelled")
    if known.select("good").distinct().count() < 2:
        return None

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        """Fit to all texts but those of one fold, and give the margins of these; the last model sees all."""
        fold = key[0].as_py()
        table = table.sort_by("code")
        found = table["found"].combine_chunks()
        flat, sizes = found.flatten().to_numpy(), found.value_lengths().to_numpy()
        good = np.array(table["good"])
        out = table["code"].to_numpy() % FOLDS == fold
        inside = np.repeat(out, sizes)
        if good[~out].all() or not good[~out].any():
            return pa.table({"fold": [], "good": [], "margin": [], "ratios": [], "weights": []}, FITS)
        model = fitted(flat[~inside], sizes[~out], good[~out])
        if fold == FOLDS:
            return pa.table({"fold": [fold], "good": [None], "margin": [model[2]], "ratios": [model[0]],
                             "weights": [model[1]]}, FITS)
        nothing = [None] * int(out.sum())
        return pa.table({"fold": [fold] * len(nothing), "good": good[out], "ratios": nothing, "weights": nothing,
                         "margin": margins(flat[inside], sizes[out], *model)}, FITS)

    parts = known.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))
    # One number per labelled text and one weight per feature, both bounded.
    fits = parts.groupBy("fold").applyInArrow(
        fit, "fold int, good boolean, margin double, ratios array<double>, weights array<double>").toArrow()
    last = fits.filter(pc.equal(fits["fold"], FOLDS)).to_pylist()[0]
    rest = fits.filter(pc.less(fits["fold"], FOLDS))
    return Model(np.array(last["ratios"]), np.array(last["weights"]), last["margin"],
                 *curve(rest["margin"].to_numpy(), np.array(rest["good"], bool)))


def scored(docs: DataFrame, model: Model | None, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for good texts) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is looked at; null, empty and one-letter texts get the score of
    a text without features. Without a model every score is 0.5. Rows are scored
    one by one, and all other columns stay but for those with these two names.
    """
    docs = docs.drop("score", "predicted")
    if model is None:
        return docs.withColumns({"score": F.lit(0.5), "predicted": F.lit(int(0.5 >= threshold))})
    shared = docs.sparkSession.sparkContext.broadcast(model)       # two numbers per feature

    def run(texts: pa.Array) -> pa.Array:
        known, out = shared.value, []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            margin = margins(*features(part["text"]), known.ratios, known.weights, known.bias)
            out.append(1 / (1 + np.exp(-np.clip(known.slope * margin + known.offset, -30, 30))))
        return pa.array(np.concatenate(out))

    return docs.withColumn("score", F.arrow_udf(run, "double")(F.col("text").cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one in five, by the checksum of its id, is held out of learning."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return scored(docs, train(docs, labels), 0.3).select("doc_id", held_out.alias("held_out"), "score", "predicted")
