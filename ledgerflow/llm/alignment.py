"""Which tokens of one tokenizer stand for which of another.

A byte-level and a SentencePiece tokenizer cut the same bytes in two ways. Where
both end a token, the text is cut into groups; every pair of tokens in one group
is linked. How many documents link a pair of ids tells which piece is the usual
counterpart of a token.

A batch is handled as Arrow columns from ids to groups: lists are flattened with
their parent indices, cumulative sums of token sizes give ends, hash joins on
(document, end) find the cuts, and grouped tables count the pairs. Spark merges
the counts. A pair is linked once per document and ids, however often it occurs, so a
long run of one character doesn't give a row for every combination of its tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.buffers import slices
from ledgerflow.llm.store import documents, saved

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 200_000                # characters from which the slower encoder takes a text
SMALL = 64                    # pairs up to which a group's tokens are not counted first
FREQUENT = 500_000            # pairs whose counts are broadcast, at most
PAIRS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<int>"


class Tokens:
    """Both tokenizers, and the bytes and decimal text of each of their ids."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Byte-level vocabularies show printable bytes as themselves and the others from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
        byte_of = {chr(b): b for b in shown} | {
            chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        self.thorough = Tokenizer.from_file(byte_file)
        self.thorough.encode_special_tokens = True
        special = {t.content for t in self.thorough.get_added_tokens_decoder().values()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        by_id = {i: token for token, i in ranks.items()}
        self.bytes_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        self.bytes_b = pa.array([
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i)
            else b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))], pa.binary())
        size = max(len(self.bytes_a), len(self.bytes_b))
        # Every id as text three times: inside its run, at the end of a run of a, at the end of a group.
        self.shown = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.binary())
        self.size = size

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text under both tokenizers, as lists."""
        a = [self.fast.encode_ordinary(" " + t) if len(t) < LONG
             else self.thorough.encode(" " + t, add_special_tokens=False).ids for t in texts]
        return pa.array(a, pa.list_(pa.int32())), pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def load(byte_file: str, piece_file: str) -> Tokens:
    """Both tokenizers, read once in each worker."""
    return Tokens(byte_file, piece_file)


def _ends(ids: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token its document and end in the joined bytes; the bytes and where each document starts."""
    parents = pc.list_parent_indices(ids).to_numpy()
    joined = known.take(ids.flatten())
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1].astype(np.int64)
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)
    first = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
    return parents, offsets[1:], data, offsets[first]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group in order of the groups, with how often they occur there."""
    table = pa.table({"g": group, "i": ids}).group_by(["g", "i"], use_threads=False).aggregate([([], "count_all")])
    return tuple(table[c].to_numpy() for c in ("g", "i", "count_all"))


def _paired(a: tuple, b: tuple, groups: int) -> tuple[np.ndarray, ...]:
    """Group, id of a, id of b and number of links of all combinations within each group."""
    (ga, ia, ta), (gb, ib, tb) = a, b
    number = np.bincount(gb, minlength=groups)
    first = np.cumsum(number) - number
    each = number[ga]
    left = np.repeat(np.arange(len(ga)), each)
    right = np.arange(len(left)) + np.repeat(first[ga] - np.cumsum(each) + each, each)
    return ga[left], ia[left], ib[right], ta[left] * tb[right]


def align(texts: list[str], tokens: Tokens) -> pa.RecordBatch:
    """The columns of PAIRS but for the id."""
    n = len(texts)
    lists = tokens.encode(texts)
    own = pa.array([b" " + t.encode() for t in texts], pa.binary())
    size = np.array(pc.binary_length(own), np.int64)
    sides, exact = [], size > 1
    for ids, known in zip(lists, (tokens.bytes_a, tokens.bytes_b)):
        parents, ends, data, starts = _ends(ids, known)
        exact &= np.diff(starts) == size
        for i in np.flatnonzero(exact):
            exact[i] = data[starts[i]:starts[i + 1]].tobytes() == own[int(i)].as_py()
        sides.append((parents, ends - starts[parents], ids.flatten().to_numpy()))
    sides = [tuple(x[exact[side[0]]] for x in side) for side in sides]
    (doc_a, end_a, id_a), (doc_b, end_b, id_b) = sides

    # Both end a token here: the last token of a group on either side.
    room = int(size.max(initial=0)) + 1
    table = lambda doc, end, name: pa.table({"end": doc.astype(np.int64) * room + end, name: np.arange(len(end))})
    cuts = table(doc_a, end_a, "a").join(table(doc_b, end_b, "b"), "end", join_type="inner", use_threads=False)
    last_a, last_b = np.zeros(len(id_a), bool), np.zeros(len(id_b), bool)
    last_a[cuts["a"].to_numpy()] = True
    last_b[cuts["b"].to_numpy()] = True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    groups = int(last_a.sum())
    of_group = doc_a[last_a]
    many_a, many_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    links = np.zeros(n, np.int64)
    np.add.at(links, of_group, many_a * many_b)

    # All pairs of small groups; those of large ones from their distinct ids.
    small = many_a * many_b <= SMALL
    found = []
    for chosen in (small, ~small):
        if chosen.any():
            in_a, in_b = chosen[group_a], chosen[group_b]
            parts = (group_a[in_a], id_a[in_a]), (group_b[in_b], id_b[in_b])
            parts = [(*p, np.ones(len(p[0]), np.int64)) for p in parts] if chosen is small else [_counted(*p) for p in parts]
            found.append(_paired(*parts, groups))
    group, a, b, times = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((4, 0), np.int64)
    pair = (of_group[group].astype(np.int64) << 40) | (a.astype(np.int64) << 20) | b
    pair = pa.table({"pair": pair, "n": times}).group_by("pair", use_threads=False).aggregate([("n", "sum")])
    code, times = pair["pair"].to_numpy(), pair["n_sum"].to_numpy()
    order = np.argsort(code >> 40, kind="stable")
    code, times = code[order], times[order]
    bounds = pa.array(np.searchsorted(code >> 40, np.arange(n + 1)).astype(np.int32))

    # The groups as text: ids of a, ids of b, group after group.
    at_a = np.arange(len(id_a)) + (np.cumsum(many_b) - many_b)[group_a]
    at_b = np.arange(len(id_b)) + np.cumsum(many_a)[group_b]
    text = np.empty(len(id_a) + len(id_b), np.int64)
    text[at_a] = id_a + tokens.size * last_a
    text[at_b] = id_b + 2 * tokens.size * last_b
    text = tokens.shown.take(pa.array(text))
    n_a, n_b = np.bincount(doc_a, minlength=n), np.bincount(doc_b, minlength=n)
    stop = np.frombuffer(text.buffers()[1], np.int32)[np.r_[0, np.cumsum(n_a + n_b)]]
    data = memoryview(text.buffers()[2] or b"")
    digests = [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(stop[:-1], stop[1:])]
    return pa.RecordBatch.from_arrays([
        *(pa.array(x.astype(np.int64)) for x in (n_a, n_b, np.bincount(of_group, minlength=n), links)),
        pa.array(digests, pa.string()), pa.ListArray.from_arrays(bounds, pa.array(code & (1 << 40) - 1)),
        pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))),
    ], ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and linked pairs of every document, in the columns of PAIRS.

    A pair is the number ``id_a * 2**20 + id_b``; ``links`` says how many links
    the document has between its tokens. Null and empty texts, and those that
    either tokenizer doesn't give back exactly, have no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(byte_file, piece_file)
        for batch in batches:
            for part in slices(batch, "text"):
                out = align(part["text"].fill_null("").to_pylist(), tokens)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *out.columns], ["doc_id", *out.schema.names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PAIRS)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair, id_a, documents, best``: in how many documents a pair is linked, and whether
    no other pair of the same id of the first tokenizer is linked in more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"pair": batch["pairs"].flatten()})
            counted = table.group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.select(["pair", "count_all"]).rename_columns(["pair", "n"]).to_batches()

    counts = saved(linked.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("documents")).withColumn("id_a", F.shiftright("pair", 20)), "pair_counts")
    most = counts.groupBy("id_a").agg(F.max("documents").alias("most"))
    return saved(counts.join(F.broadcast(most), "id_a").select(            # one row per token of the vocabulary
        "pair", "id_a", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair_best")


def frequent_from(counts: DataFrame, at_most: int) -> int:
    """The least power of two such that at most so many pairs are in that many documents or more."""
    levels = counts.groupBy(F.floor(F.log2("documents")).cast("int").alias("level")).count()
    total, least = 0, 64
    for row in sorted(levels.collect(), reverse=True):                     # at most 64 rows
        total += row["count"]
        if total > at_most:
            break
        least = row.level
    return 1 << min(least, 62)


def alignment(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How well the tokens of each document follow the usual counterparts in the corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: tokens, groups and links; the links whose pair no other pair
    of its first id exceeds in documents, ties included; the sum over links of
    the documents that link the pair; and the digest of all groups. Repeated rows
    count as documents of their own and ids may be null. Documents without
    tokens have zeros and no digest. Extra columns are ignored.

    Counts of frequent pairs are broadcast, at most FREQUENT of them; the links
    of the other pairs, each in few documents, are joined by shuffle.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    linked = saved(aligned(docs, byte_file or os.path.join(folder, "byte_bpe_50k.json"),
                           piece_file or os.path.join(folder, "piece_bpe_32k.model"))
                   .withColumn("row", F.monotonically_increasing_id()), "linked")
    counts = pair_counts(linked)
    least = frequent_from(counts, FREQUENT)
    frequent = F.broadcast(counts.where(F.col("documents") >= least))
    rare = counts.where(F.col("documents") < least)
    each = linked.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.links").alias("links"))
    sums = lambda df: df.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                            F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    usual = sums(each.join(frequent, "pair"))
    if not rare.isEmpty():
        others = each.join(frequent.select("pair"), "pair", "left_anti").join(rare, "pair")
        usual = usual.unionAll(sums(others)).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.drop("pairs", "links").join(usual, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece tokens of every document."""
    return alignment(documents(spark, folder))
