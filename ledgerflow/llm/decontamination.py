"""Benchmark passages in training texts, found by spaced-seed hashing.

A seed is a fixed mask over neighbouring words: some positions count, others
may hold anything. Digests of the words under the masks, taken at every
position of benchmark items and texts alike, are joined. A passage in which
up to a quarter of the words were replaced still agrees under some mask
somewhere. From every hit on item and text are then compared word by word, and
enough agreement makes it an overlap. Items too short for that are looked up as
a whole. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.store import documents, saved

# 1: the word must agree. Together the masks hit every stretch of 12 or more words of which three quarters agree.
SEEDS = ("101111", "11001011", "1100000111", "1010010011", "11100100001")
RUN = 12                                        # agreeing words in a row that are enough by themselves
STRETCH = 20                                    # words of a longer item that are enough if most of them agree
BLOCK = 500_000                                 # benchmark seeds broadcast at a time, about 30 MB

# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: written without blanks, so each counts as a word.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\x{20000}-\x{3FFFF}]")


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; single letters in scripts without blanks."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def placed_seeds(rows: DataFrame, key: str, masks: Iterable[str]) -> DataFrame:
    """``key, place, code``: the digest under every mask at every word of ``words`` where the mask fits."""
    codes = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    places = codes.select(key, "codes", F.posexplode("codes").alias("place", "first"))
    under = [F.when(F.col("place") + len(mask) <= F.size("codes"), F.xxhash64(
        F.lit(int(mask, 2)), *(F.get("codes", F.col("place") + j) for j, bit in enumerate(mask) if bit == "1")))
        for mask in masks]
    return places.select(key, "place", F.explode(F.array(*under)).alias("code")).where("code is not null")


def best_stretch(same: Column, percent: int) -> Column:
    """``agreeing, compared`` of the stretch with most agreeing words among those that are enough, or null.

    Twice ``STRETCH`` words or more need no look: one of their halves agrees as well as the whole.
    """
    def longer(state: Column, agrees: Column) -> Column:
        agreeing, compared = state["agreeing"] + agrees.cast("int"), state["compared"] + 1
        enough = ((compared >= STRETCH) & (agreeing * 100 >= compared * percent)) | (
            (compared >= RUN) & (agreeing == compared))
        here = F.struct(agreeing.alias("agreeing"), compared.alias("compared"))
        return F.struct(agreeing.alias("agreeing"), compared.alias("compared"),
                        F.when(enough, F.greatest(here, F.coalesce(state["best"], here))).otherwise(state["best"]).alias("best"))

    start = F.expr("named_struct('agreeing', 0, 'compared', 0, 'best', cast(null as struct<agreeing: int, compared: int>))")
    return F.array_max(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(same) - RUN + 1)), lambda first: F.aggregate(
        F.slice(same, first, 2 * STRETCH - 1), start, longer, lambda state: state["best"])))


def overlaps(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, item_id, first_word, agreeing, compared`` for every benchmark overlap.

    ``first_word`` is where the item's first word falls in the text (below 0 if
    the text starts later in the item). Item and text overlap if, of the words
    that then lie side by side (12 at least), ``percent`` agree, or as many in
    a stretch of 20 words or more, or 12 words in a row. ``agreeing`` and
    ``compared`` count all these words or else the best such stretch. With a
    ``percent`` below 75 some overlaps have no seed. Items of fewer than 12
    words overlap where the text has them word for word, even single words.
    Null and empty texts overlap with nothing. Repeated rows give one result.
    Extra columns are ignored.
    """
    items = benchmark.select("item_id", normal_words(F.col("text").cast("string")).alias("words"))
    short = items.where(F.size("words").between(1, RUN - 1)).select(F.size("words").alias("n")).distinct().collect()
    whole = {r.n: "1" * r.n for r in short}
    seeds = placed_seeds(items.where(F.size("words") >= RUN), "item_id", SEEDS)
    for n, mask in whole.items():
        seeds = seeds.unionAll(placed_seeds(items.where(F.size("words") == n), "item_id", [mask]))
    table = saved(seeds.withColumnRenamed("place", "at"), "seeds")
    texts = docs.select("doc_id", normal_words(F.col("text").cast("string")).alias("words"))
    placed = placed_seeds(texts, "doc_id", [*SEEDS, *whole.values()])

    # The benchmark goes to all executors in blocks of bounded size, so no seed of a text is shuffled.
    blocks = max(1, -(-table.count() // BLOCK))
    found = None
    for block in range(blocks):
        part = table.where(F.pmod(F.hash("item_id", "at"), F.lit(blocks)) == block)
        hits = placed.join(F.broadcast(part), "code").select(
            "doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).distinct()
        found = hits if found is None else found.unionAll(hits)
    found = saved(found.distinct() if blocks > 1 else found, "hits").join(texts, "doc_id").join(
        items.withColumnRenamed("words", "item_words"), "item_id")
    begin = F.greatest(F.lit(0), -F.col("shift"))
    # Another text with the same id may be too short to hold the hit.
    length = F.greatest(F.lit(0), F.least(F.size("item_words"), F.size("words") - F.col("shift")) - begin)
    compared = found.where((length > 0) & (length >= F.least(F.lit(RUN), F.size("item_words")))).select(
        "doc_id", "item_id", F.col("shift").cast("long").alias("first_word"),
        F.when(F.size("item_words") < RUN, 100).otherwise(percent).alias("least"), F.zip_with(
            F.slice("item_words", begin + 1, length), F.slice("words", begin + F.col("shift") + 1, length),
            lambda a, b: a == b).alias("same"))
    counted = compared.withColumn("agreeing", F.size(F.filter("same", lambda x: x))).withColumn("compared", F.size("same"))
    enough = F.col("agreeing") * 100 >= F.col("compared") * F.col("least")
    best = counted.select("doc_id", "item_id", "first_word", F.when(enough, F.struct("agreeing", "compared")).when(
        F.col("agreeing") >= RUN, best_stretch(F.col("same"), percent)).alias("best"))
    return best.where("best is not null").groupBy("doc_id", "item_id", "first_word").agg(
        F.max("best").alias("best")).select("doc_id", "item_id", "first_word", "best.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns.

    Overlaps of fewer than ``least_words`` agreeing words don't count: an item
    such as "yes" would otherwise empty the corpus. Documents without an id are kept: nothing could name them in a result.
    """
    leaks = saved(overlaps(docs, benchmark).where(F.col("agreeing") >= least_words).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    return overlaps(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
