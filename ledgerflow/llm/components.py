"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.store import saved


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours of each id to the smallest id among them.

    With ``larger_only`` all neighbours vote and those larger than the id move;
    without it only the smaller neighbours vote and move, the id with them.
    """
    both = links.select("a", "b")                                 # a > b
    if larger_only:
        both = both.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.unionAll(least.select("a", F.col("least").alias("b")))
    return saved(moved.where("a > b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that can be reached from each linked id.

    ``links`` has columns a and b. Ids without a link to another id are absent.
    The two steps alternate until nothing changes; ids then form stars around
    the smallest id of their component. The number of steps grows with the
    logarithm of the longest chain. No neighbour list is ever gathered in a
    task: each step is an aggregate and a join that Spark can split.
    """
    state = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    mark = lambda df: df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                             F.expr("bit_xor(xxhash64(b, a, 1))")).first()
    before = mark(state)
    while before[0]:
        state = _towards_smallest(_towards_smallest(state, True), False)
        after = mark(state)
        if after == before:
            break
        before = after
    return state.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        state.select("b", "b").distinct().toDF("id", "component"))
