"""Toxicity scores from a learned lexicon, misspellings included.

Terms that are far more frequent in toxic than in other labelled texts form a
lexicon. Its trie and a Levenshtein automaton run together as one table-driven
automaton, which accepts every spelling within one edit of a term. All words of
a batch pass it in step. The words around a hit tell abuse from quotation: being
addressed ("you") counts for abuse, quotation marks and verbs of saying against.
A logistic regression weighs the hits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import LOWER, Digests, buffer, slices, words
from ledgerflow.llm.store import documents, saved

SAMPLE = 20_000              # labelled texts that lexicon and weights are learned from, at most
AROUND = 4                   # words of context on either side of a hit
ADDRESSED = "you your yourself u ur du dich dir ihr tu te toi vous tú usted eres".split()
SAYING = "said says say called calls wrote writes quote quoted sagte schrieb dit écrit dijo escribió".split()
FEATURES = ("exact", "misspelled", "addressed", "quoted", "share")

_SPELLED = LOWER.copy()                       # lower case, what can't be in a word blank
_SPELLED[:128][[not chr(c).isalnum() for c in range(128)]] = 0x20
_QUOTE = np.isin(np.arange(256), [ord('"'), 0xAB, 0xBB]) & (np.arange(256) < 0xC0)


def by_letter(data: np.ndarray) -> np.ndarray:
    """Bytes with one value per character in front, so that letters of any script can be told apart.

    Latin letters with accents keep their common first byte; other characters
    get one of 60 values by their code.
    """
    after = np.r_[data[1:], np.zeros(2, np.uint8)].astype(np.int64)
    second, third = after[:-1] & 0x3F, np.where(after[1:] & 0xC0 == 0x80, after[1:] & 0x3F, 0)
    wide = data >= 0xE0
    code = np.where(wide, (data.astype(np.int64) * 64 + second) * 64 + third, data.astype(np.int64) * 64 + second)
    return np.where(data >= 0xC4, 0xC4 + code % 60, data).astype(np.uint8)


def automaton(terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A table ``state, byte -> state`` and for each state 0, 1 (one edit away) or 2 (a term).

    State 0 is dead and state 1 the start. A state is a set of trie nodes, each
    with the edits spent. Terms under five letters allow no edit. Later bytes of
    a character are skipped, so an edit is a character and accents do not count.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for term in terms:
        node = 0
        for byte in by_letter(np.frombuffer(term.lower().encode(), np.uint8)).tolist():
            if byte & 0xC0 != 0x80:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
        ends[node] = max(ends.get(node, 0), len(term))

    def closed(found: dict[int, int]) -> frozenset:
        for node, edits in list(found.items()):
            if not edits:
                for child in children[node].values():              # a letter left out
                    found.setdefault(child, 1)
        return frozenset(found.items())

    def step(state: frozenset, byte: int) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in state:
            if byte in children[node]:
                child = children[node][byte]
                after[child] = min(edits, after.get(child, 9))
            if not edits:
                for child in [node, *children[node].values()]:     # a letter too many, or another one
                    after.setdefault(child, 1)
        return closed(after)

    def verdict(state: frozenset) -> int:
        return max((2 if not edits else int(ends[node] >= 5) for node, edits in state if node in ends), default=0)

    letters = sorted({byte for node in children for byte in node})
    start = closed({0: 0})
    numbers, queue, table = {frozenset(): 0, start: 1}, [start], {0: np.zeros(256, np.int32)}
    for state in queue:
        row = {}
        for byte in [*letters, -1]:
            after = step(state, byte)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row[byte] = numbers[after]
        line = np.full(256, row[-1], np.int32)
        line[letters] = [row[b] for b in letters]
        line[0x80:0xC0] = numbers[state]
        table[numbers[state]] = line
    return np.array([table[k] for k in range(len(table))]), np.array([verdict(s) for s in numbers], np.int8)


def _codes(terms: list[str]) -> np.ndarray:
    data, rows = buffer(pa.array(terms))
    return np.sort(Digests(data).of(rows[:-1], rows[1:]))


def hits(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``docs`` with the FEATURES of each text as columns; a null text has none of any."""
    table, verdicts = automaton(terms)
    context = _codes(ADDRESSED), _codes(SAYING)

    def near(flags: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return total[np.minimum(at + AROUND + 1, high)] > total[np.maximum(at - AROUND, low)]

    def count(column: pa.Array) -> pa.Array:
        raw, rows = buffer(column)
        data = _SPELLED[raw]
        starts, ends, first = words(data, rows)
        spelled = by_letter(data)
        state = np.ones(len(starts), np.int32)
        alive, depth = np.arange(len(starts)), 0
        while len(alive):
            alive = alive[(starts[alive] + depth < ends[alive]) & (state[alive] > 0)]
            state[alive] = table[state[alive], spelled[starts[alive] + depth]]
            depth += 1
        found = verdicts[state]
        at = np.flatnonzero(found)
        row = np.searchsorted(first, at, "right") - 1
        low, high = first[row], first[row + 1]
        code = Digests(data).of(starts, ends)
        told = [near(np.isin(code, known), at, low, high) for known in context]
        marks = np.r_[0, np.cumsum(_QUOTE[raw])]
        quoted = told[1] | (marks[starts[at]] - marks[starts[np.maximum(at - AROUND, low)]] > 0) & (
            marks[ends[np.minimum(at + AROUND, high - 1)]] - marks[ends[at]] > 0)
        n = len(rows) - 1
        add = lambda chosen: np.bincount(row[chosen], minlength=n).astype(float)
        exact, close = add(found[at] == 2), add(found[at] == 1)
        share = (exact + close) / np.maximum(1, np.diff(first))
        values = (np.log1p(exact), np.log1p(close), np.log1p(add(told[0])), np.log1p(add(quoted)), np.sqrt(share))
        return pa.StructArray.from_arrays([pa.array(v) for v in values], list(FEATURES))

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([count(part["text"]) for part in slices(batch, "text")])

    kind = f"struct<{', '.join(f'{f}: double' for f in FEATURES)}>"
    return docs.withColumn("_hits", F.arrow_udf(run, kind)(F.col("text").cast("string"))).select(
        *docs.columns, "_hits.*")


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms of ``text, toxic`` that mark toxic texts: at least 5 of them, and ten times the odds."""
    found = labelled.select("toxic", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term")).where("length(term) >= 3")
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, other = ((x or 0) + 1 for x in totals)
    counted = found.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    odds = (F.col("t") / toxic) / ((F.col("o") + 0.5) / other)
    return [r.term for r in counted.where((F.col("t") >= 5) & (odds >= 10)).orderBy(
        F.desc("t"), "term").collect()]


def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[str], LogisticRegressionModel | None]:
    """Lexicon and weights from at most SAMPLE labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; null rows are skipped). Without
    both kinds of label there is nothing to learn: no terms and no model. Copies
    of a text count once.
    """
    chosen = saved(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE), "labels")
    # The sample is broadcast: its size is bounded by SAMPLE.
    labelled = saved(docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    if labelled.select("toxic").distinct().count() < 2:
        return [], None
    terms = learn_lexicon(labelled)
    model = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(_vectors(hits(labelled, terms)))
    return terms, model


def scored(docs: DataFrame, terms: list[str], model: LogisticRegressionModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only ``text`` is looked at; null and empty texts get the score of a text
    without hits. Without a model every score is 0.
    """
    docs = docs.drop("score", "predicted")
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    out = model.transform(_vectors(hits(rows, terms)))
    out = out.select("row.*", vector_to_array("probability")[1].alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five, by the checksum of its id, is held out of learning."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return scored(docs, *train(docs, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
