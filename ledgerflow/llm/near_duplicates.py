"""Near-duplicate documents by MinHash with odd sketches.

Every document becomes a set of word shingles. MinHash samples grouped into
bands find candidates. Further samples, the least digest of each of SLOTS ranges
of the hash space, are folded into a parity bitmap: each flips one bit. The
population count of the XOR of two such odd sketches tells how many samples
differ, most precisely where few do. What passes is confirmed on the full sets.

Large groups of copies never become all pairs. Equal sets collapse into one
class first. In every band bucket the member that shares most buckets with
others stands for the rest, so a first round compares each class with one such
centre; rounds with centres drawn by hash follow. Only members of one bucket that
are then still in different components are compared with each other, which
spares all pairs within its largest component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.buffers import LOWER, Digests, buffer, mix, slices, words
from ledgerflow.llm.components import components
from ledgerflow.llm.store import documents, saved

ROWS = 5                       # samples per band
MISS = 1e-5                    # chance that a pair right at the threshold shares no band
SKETCH_BITS = 2048
SLOTS = 4096                   # samples folded into a sketch, at most
DRAWN = 3                      # rounds with drawn centres
OUTSIDERS = 256                # members of a bucket that look for partners in one part


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct digests of its runs of ``width`` words.

    A-Z count as a-z. A text of fewer words is one shingle, one without words
    has none.
    """
    data, rows = buffer(column)
    data = LOWER[data]
    starts, ends, first = words(data, rows)
    codes = Digests(data).of(starts, ends)
    runs = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + codes[k:len(runs) + k]
    runs = mix(runs)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= width:
            yield np.unique(runs[lo:hi - width + 1])
        else:
            short = np.zeros(min(1, hi - lo), np.uint64)
            for code in codes[lo:hi]:
                short = mix(short * np.uint64(3) + code)
            yield short


def band_count(similarity: float) -> int:
    """Bands needed so that a pair at the threshold shares one but for MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity ** ROWS))


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity bitmap of the least digest in each range of the hash space, as eight-byte numbers."""
    slot = shingles >> np.uint64(64 - SLOTS.bit_length() + 1)
    least = shingles[np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])] if len(shingles) else shingles
    flips = np.bincount((mix(least) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def sketches_close(similarity: float) -> Column:
    """Whether two sketches can belong to sets of at least this similarity, five deviations out.

    ``n, sketch`` and ``n_b, sketch_b`` are set sizes and sketches. At the
    threshold the union fills some slots, and a share of these, as large as the
    similarity, holds the same sample on both sides.
    """
    filled = lambda n: SLOTS * (1 - F.exp(-n / SLOTS))
    union = (F.col("n") + F.col("n_b")) / (1 + similarity)
    slots = filled(union)
    apart = filled(F.col("n")) + filled(F.col("n_b")) - 2 * similarity * slots
    spread = 4 * slots * similarity * (1 - similarity) * (1 - slots / union) + 1
    most = apart + 5 * F.sqrt(spread)
    # As higher-order functions: written out, the generated method is too long for the JVM to compile.
    bits = F.zip_with("sketch", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    seen = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    # Samples that meet in a bit can only hide each other, so the count never exceeds the samples that differ.
    return seen <= F.least(most, SKETCH_BITS / 2 * (1 - F.exp(-2 * most / SKETCH_BITS)) + 5 * most / SKETCH_BITS ** 0.5)


def signatures(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands, sketch`` for every row of ``docs``."""
    samples = bands * ROWS
    factors = (mix(np.arange(1, samples + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | 1
    shifts = mix(np.arange(1001, samples + 1001, dtype=np.uint64)).astype(np.uint32)
    order = np.arange(samples, dtype=np.uint64)

    def sign(shingles: np.ndarray) -> np.ndarray:
        low = shingles.astype(np.uint32)[:, None]
        return np.min([(low[i:i + 512] * factors + shifts).min(axis=0)
                       for i in range(0, len(low), 512)], axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part["text"], width))
                least = np.array([sign(s) if len(s) else np.zeros(samples, np.uint32) for s in sets])
                picks = mix(least.astype(np.uint64) + (order << np.uint64(32)))
                keys = picks.reshape(len(sets), bands, ROWS).copy()
                keys = mix(np.add.reduce(keys, axis=2, dtype=np.uint64))
                sketch = np.concatenate([odd_sketch(s) for s in sets])
                lists = lambda flat, n: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n), pa.array(flat))
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    lists(keys.ravel().view(np.int64), bands), lists(sketch, SKETCH_BITS // 64),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs a, b whose full shingle sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", "text_b"):
                keep = []
                for x, y in zip(shingle_sets(part["text_a"], width), shingle_sets(part["text_b"], width)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    # Pairs take few bytes but much work, so their number of partitions is fixed too.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "a", "b").join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component`` after adding links: only the components that they connect are joined anew."""
    side = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
    between = links.join(side("a"), "a").join(side("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    grown = components(between).select(F.col("id").alias("component"), F.col("component").alias("smallest"))
    return saved(labels.join(grown, "component", "left").select(
        "id", F.coalesce("smallest", "component").alias("component")), "components")


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sketches are close enough."""
    other = sketches.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(sketches.withColumnRenamed("id", "a"), "a").join(other, "b").where(
        sketches_close(percent / 100)).select("a", "b")


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of one bucket, in different components and with close sketches.

    Only members outside the bucket's main component look for partners. Those
    of a large bucket are dealt over parts, and each part meets all members. A
    pair with several common buckets comes from the first one alone.
    The number of partitions is fixed, as few bytes make many comparisons here.
    """
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outside = members.where("component <> main").withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
    other = members.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           *(F.col(c).alias(f"{c}_b") for c in ("id", "component", "n", "sketch", "bands")))
    key = ["bucket", "part"]
    return outside.repartition(tasks, *key).join(other.repartition(tasks, *key), key).where(
        ((F.col("component_b") == F.col("main")) | (F.col("component") < F.col("component_b")))
        & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
        & sketches_close(percent / 100)
        & (F.col("bucket") == F.array_min(F.array_intersect("bands", "bands_b")))).select(
        F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is
    the smallest id that can be reached over links; ``kept`` marks that
    document. Documents without words are linked with nothing. Rows that share
    an id are versions of one document and share its component. A row without
    an id is compared with nothing and kept, its component is null. Extra
    columns are ignored.
    """
    bands = band_count(percent / 100)
    signed = saved(signatures(docs, width, bands), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(known.groupBy(same).agg(F.min("doc_id").alias("id")), "classes")

    # One row per class and band, where at least one other class shares the band.
    single = known.select(F.col("doc_id").alias("id"), *same, "bands", "sketch").join(
        classes, ["id", *same], "left_semi").dropDuplicates(["id", *same])
    entries = single.select("id", F.explode("bands").alias("bucket"))
    sizes = saved(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    entries = saved(entries.join(sizes, "bucket"), "entries")
    central = entries.groupBy("id").agg(F.sum("size").alias("shared"))
    involved = saved(central, "involved")
    texts = saved(docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
                  .join(involved, "id", "left_semi").dropDuplicates(["id"]), "texts")
    sketches = saved(single.select("id", F.col("n_shingles").alias("n"), "sketch", "bands")
                     .join(involved, "id", "left_semi").dropDuplicates(["id"]), "sketches")

    # First round: each class against the most central member of its buckets.
    centres = saved(entries.join(involved, "id").groupBy("bucket").agg(
        F.max(F.struct("shared", F.negative("id").alias("minus"))).alias("centre")), "centres")
    first = entries.join(centres, "bucket").groupBy("id").agg(F.max("centre").alias("centre")).select(
        F.col("id").alias("a"), (-F.col("centre.minus")).alias("b")).where("a <> b")
    links = saved(_confirmed(saved(first, "pairs"), texts, width, percent), "links")
    labels = _joined(involved.select("id", F.col("id").alias("component")), links)

    # Drawn centres: each class still apart from a bucket's centre is compared with it.
    members = entries.select("bucket", "id")
    for turn in range(DRAWN):
        placed = members.join(labels, "id")
        drawn = saved(placed.groupBy("bucket").agg(F.min(F.struct(
            F.xxhash64("id", F.lit(turn)).alias("draw"), "id", "component")).alias("c")), "drawn")
        pairs = placed.join(drawn, "bucket").where(F.col("component") != F.col("c.component")).select(
            F.col("id").alias("a"), F.col("c.id").alias("b")).distinct()
        links = saved(_confirmed(saved(_alike(pairs, sketches, percent), "pairs"), texts, width, percent), "links")
        if not links.isEmpty():
            labels = _joined(labels, links)

    # The rest: members of a bucket outside its largest component against all others of it.
    placed = saved(members.join(labels, "id"), "placed")
    mixed = saved(placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
                  .groupBy("bucket").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component")).alias("main"))
                  .where("size > main.size").select("bucket", F.col("main.component").alias("main"), F.ceil(
                      (F.col("size") - F.col("main.size")) / OUTSIDERS).cast("int").alias("parts")), "mixed")
    rest = _across(saved(placed.join(mixed, "bucket").join(sketches, "id"), "open"), percent)
    more = _confirmed(saved(rest, "pairs"), texts, width, percent)
    joined = _joined(labels, saved(more, "links"))

    members = signed.join(classes.withColumnRenamed("id", "class_id"), same, "left")
    return members.join(joined.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
        .alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % alike."""
    return near_duplicates(documents(spark, folder), width=3, percent=85)
