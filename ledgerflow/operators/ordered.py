"""Skew-safe ordered scans per key: running sums, running maxima, carried
values, previous and next rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key inside one
task, so a party holding a third of all transfers would hold a third of the
data in a single task. These operators instead range-partition on the key
*and* the ordering columns, so a hot key is cut into many chunks of similar
size:

1. Cut the ordered rows at bounds from a random sample, tag each row with its
   chunk and send it to the partition of that number.
2. Run the window per ``(chunk, key)``: balanced, since chunks are balanced.
3. Summarise every chunk in one row (its first and last key and the scan
   state of its last key). The summary has at most ``n`` rows whatever the
   data size, so the prefix over chunks runs in one small task and the result
   is broadcast back to the rows by chunk number.

Only the first key of a chunk can continue a key from earlier chunks, and only
the last key can continue into later ones, which is why one summary row per
chunk is enough. Partitions are dealt by the chunk number itself, which the
window groups by, so that the rows are shuffled once per scan.

The ordering columns must make the order total within a key.

The rows and the chunk summary are two reads of the same window output.
Bounds come from a sample of an input whose row order after a shuffle is not
fixed, so two computations of the chunks could draw different boundaries. The
windowed chunks are therefore written once with ``checkpoint()`` into the
session's checkpoint folder and both reads use that copy; it also cuts the
lineage, so a lost executor does not replay the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import partitions_for, work_dir

_CH = "_lf_chunk"
_CUTS = "_lf_cuts"
_FIRST = "_lf_first"
_LAST = "_lf_last"
_OFF = "_lf_off"
_UNB = Window.unboundedPreceding
_CUR = Window.currentRow
SAMPLED = 100                       # rows per chunk that are drawn to find the bounds


def _bounds(df: DataFrame, pos: Column, n: int) -> Column:
    """The ``n - 1`` positions that cut a sample of the rows into equal parts, in order."""
    drawn = df.select(pos.alias("p")).orderBy(F.rand(0)).limit(SAMPLED * n)
    drawn = drawn.agg(F.sort_array(F.collect_list("p")).alias("s"))
    cut = lambda i: F.get("s", F.floor(i * F.size("s") / n).cast("int"))
    return drawn.select(F.transform(F.sequence(F.lit(1), F.lit(n - 1)), cut)).scalar()


def _chunk_of(bounds: Column, pos: Column, n: int) -> Column:
    """How many bounds are not above ``pos``: first by every ``step``-th bound, then within the step."""
    step = math.isqrt(n) + 1
    passed = lambda some: F.size(F.filter(some, lambda b: b <= pos))
    tops = lambda all_: F.filter(all_, lambda b, i: i % step == step - 1)
    within = lambda b, steps: steps * step + passed(F.slice(b["all"], steps * step + 1, F.lit(step)))
    # Each transform over one element names a value, so that the bounds are drawn once.
    both = F.transform(F.array(bounds), lambda b: F.struct(b.alias("all"), tops(b).alias("tops")))
    return F.transform(both, lambda b: F.transform(F.array(passed(b["tops"])), lambda k: within(b, k))[0])[0]


def _chunked(df: DataFrame, key: str, order: Sequence[str], num_chunks: int | None):
    # By default, chunks of about 64 MB of input, capped by the shuffle setting.
    n = num_chunks or partitions_for(df)
    ordcols = [F.col(c) for c in order]
    pos = F.struct(F.col(key), *ordcols)
    cut = df.withColumn(_CUTS, _bounds(df, pos, n)).withColumn(_CH, _chunk_of(F.col(_CUTS), pos, n)) if n > 1 \
        else df.withColumns({_CUTS: F.lit(None), _CH: F.lit(0)})
    c = cut.drop(_CUTS).repartitionById(n, F.col(_CH))
    w = Window.partitionBy(_CH, key).orderBy(*ordcols)
    return c, w, pos


_HEAD = "_lf_head"
_TAIL = "_lf_tail"


def _edge_flags(w) -> dict[str, Column]:
    """First and last row of each (chunk, key), from the scan's own window."""
    return {_HEAD: F.row_number().over(w) == 1, _TAIL: F.lead(F.lit(1)).over(w).isNull()}


def _edges(local: DataFrame) -> DataFrame:
    """Only the first and last row of each (chunk, key): the chunk summary
    needs nothing else, so its aggregation runs over about one row per key
    and chunk rather than over every row."""
    return local.where(F.col(_HEAD) | F.col(_TAIL))


def _fixed(local: DataFrame) -> DataFrame:
    """Write the windowed chunks once so that every later read agrees."""
    work_dir(local.sparkSession)
    return local.checkpoint(eager=True)


def _chunk_order():
    # The summary holds at most one row per chunk: a single small task.
    return Window.orderBy(_CH)


def _same_key_runs(summ: DataFrame) -> DataFrame:
    """Number the runs of consecutive chunks that end in the same key."""
    wc = _chunk_order()
    starts = F.when(F.lag(_LAST).over(wc) == F.col(_LAST), 0).otherwise(1)
    return summ.withColumn("_lf_run", F.sum(starts).over(wc.rowsBetween(_UNB, _CUR)))


def _apply(local: DataFrame, offs: DataFrame, fix: Column, out: str,
           extra_drop: Sequence[str] = ()) -> DataFrame:
    joined = local.join(F.broadcast(offs), _CH, "left")
    return joined.withColumn(out, fix).drop(_CH, _FIRST, _LAST, _OFF, _HEAD, _TAIL, *extra_drop)


def running_sums(df: DataFrame, key: str, order: Sequence[str], values: dict[str, str | Column],
                 num_chunks: int | None = None) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over the
    key's rows up to and including each row, in ``order``, all in one scan.
    Use integral or decimal values for exact sums."""
    c, w, pos = _chunked(df, key, order, num_chunks)
    frame = w.rowsBetween(_UNB, _CUR)
    outs = list(values)
    local = c.withColumns({**{o: F.sum(F.col(v) if isinstance(v, str) else v).over(frame)
                              for o, v in values.items()}, **_edge_flags(w)})
    local = _fixed(local)
    summ = _edges(local).groupBy(_CH).agg(F.min(key).alias(_FIRST), F.max(key).alias(_LAST),
                                  F.max_by(F.struct(*outs), pos).alias("_lf_tot"))
    summ = _same_key_runs(summ)
    run = Window.partitionBy("_lf_run").orderBy(_CH).rowsBetween(_UNB, _CUR)
    wc = _chunk_order()
    for o in outs:
        summ = summ.withColumn(f"_lf_cum_{o}", F.sum(F.col("_lf_tot")[o]).over(run))
    summ = summ.withColumn("_lf_same", F.coalesce(F.lag(_LAST).over(wc) == F.col(_FIRST), F.lit(False)))
    for o in outs:
        summ = summ.withColumn(f"_lf_off_{o}", F.lag(f"_lf_cum_{o}").over(wc))
    offs = summ.where("_lf_same").select(_CH, _FIRST, *[f"_lf_off_{o}" for o in outs])
    joined = local.join(F.broadcast(offs), _CH, "left")
    first = F.col(key) == F.col(_FIRST)
    joined = joined.withColumns({o: F.when(first, F.col(o) + F.col(f"_lf_off_{o}")).otherwise(F.col(o))
                                 for o in outs})
    return joined.drop(_CH, _FIRST, _HEAD, _TAIL, *[f"_lf_off_{o}" for o in outs])


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str | Column,
                out: str, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including
    each row, in ``order``. Use integral values for exact sums."""
    return running_sums(df, key, order, {out: value}, num_chunks)


def running_max_before(df: DataFrame, key: str, order: Sequence[str], value: str,
                       out: str, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the key's earlier rows in
    ``order`` (null for the first row)."""
    c, w, pos = _chunked(df, key, order, num_chunks)
    local = c.withColumns({out: F.max(value).over(w.rowsBetween(_UNB, -1)), **_edge_flags(w)})
    local = _fixed(local)
    summ = _edges(local).groupBy(_CH).agg(
        F.min(key).alias(_FIRST), F.max(key).alias(_LAST),
        F.max_by(F.greatest(F.col(out), F.col(value)), pos).alias("_lf_tot"))
    summ = _same_key_runs(summ)
    summ = summ.withColumn("_lf_cum", F.max("_lf_tot").over(
        Window.partitionBy("_lf_run").orderBy(_CH).rowsBetween(_UNB, _CUR)))
    wc = _chunk_order()
    summ = summ.withColumn(_OFF, F.when(F.lag(_LAST).over(wc) == F.col(_FIRST),
                                        F.lag("_lf_cum").over(wc)))
    offs = summ.where(F.col(_OFF).isNotNull()).select(_CH, _FIRST, _OFF)
    fix = F.when(F.col(key) == F.col(_FIRST), F.greatest(F.col(out), F.col(_OFF))) \
        .otherwise(F.col(out))
    return _apply(local, offs, fix, out)


def carry_lasts(df: DataFrame, key: str, order: Sequence[str], values: dict[str, str],
                num_chunks: int | None = None) -> DataFrame:
    """Add one column per entry of ``values``: the last non-null value of that
    column among the key's rows up to and including each row, in ``order``, all
    in one scan (an as-of lookup)."""
    c, w, pos = _chunked(df, key, order, num_chunks)
    last = lambda v: F.last(v, ignorenulls=True)
    local = c.withColumns({**{o: last(v).over(w.rowsBetween(_UNB, _CUR)) for o, v in values.items()},
                           **_edge_flags(w)})
    local = _fixed(local)
    summ = _edges(local).groupBy(_CH).agg(F.min(key).alias(_FIRST), F.max(key).alias(_LAST),
                                  F.max_by(F.struct(*values), pos).alias("_lf_tot"))
    run = Window.partitionBy("_lf_run").orderBy(_CH).rowsBetween(_UNB, _CUR)
    summ = _same_key_runs(summ).withColumn("_lf_cum", F.struct(*(last(f"_lf_tot.{o}").over(run).alias(o) for o in values)))
    wc = _chunk_order()
    summ = summ.withColumn(_OFF, F.when(F.lag(_LAST).over(wc) == F.col(_FIRST),
                                        F.lag("_lf_cum").over(wc)))
    offs = summ.where(F.col(_OFF).isNotNull()).select(_CH, _FIRST, _OFF)
    joined = local.join(F.broadcast(offs), _CH, "left")
    return joined.withColumns({o: F.coalesce(F.col(o), F.when(F.col(key) == F.col(_FIRST), F.col(_OFF)[o]))
                               for o in values}).drop(_CH, _FIRST, _OFF, _HEAD, _TAIL)


def carry_last(df: DataFrame, key: str, order: Sequence[str], value: str,
               out: str, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among the key's rows up to and
    including each row, in ``order`` (an as-of lookup)."""
    return carry_lasts(df, key, order, {out: value}, num_chunks)


def previous_row(df: DataFrame, key: str, order: Sequence[str], value: str | Column,
                 out: str, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (null for
    the key's first row)."""
    c, w, pos = _chunked(df, key, order, num_chunks)
    val = F.col(value) if isinstance(value, str) else value
    local = (c.withColumn("_lf_v", val)
             .withColumns({out: F.lag("_lf_v").over(w), **_edge_flags(w)}))
    local = _fixed(local)
    summ = _edges(local).groupBy(_CH).agg(F.min(key).alias(_FIRST), F.max(key).alias(_LAST),
                                  F.max_by(F.col("_lf_v"), pos).alias("_lf_tot"))
    wc = _chunk_order()
    summ = summ.withColumn(_OFF, F.when(F.lag(_LAST).over(wc) == F.col(_FIRST),
                                        F.lag("_lf_tot").over(wc)))
    offs = summ.where(F.col(_OFF).isNotNull()).select(_CH, _FIRST, _OFF)
    fix = F.when(F.col(_HEAD) & (F.col(key) == F.col(_FIRST)), F.col(_OFF)) \
        .otherwise(F.col(out))
    return _apply(local, offs, fix, out, ("_lf_v",))


def next_row(df: DataFrame, key: str, order: Sequence[str], value: str | Column,
             out: str, num_chunks: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's next row in ``order`` (null for the
    key's last row)."""
    c, w, pos = _chunked(df, key, order, num_chunks)
    val = F.col(value) if isinstance(value, str) else value
    local = (c.withColumn("_lf_v", val)
             .withColumns({out: F.lead("_lf_v").over(w), **_edge_flags(w)}))
    local = _fixed(local)
    summ = _edges(local).groupBy(_CH).agg(F.min(key).alias(_FIRST), F.max(key).alias(_LAST),
                                  F.min_by(F.col("_lf_v"), pos).alias("_lf_head"))
    wc = _chunk_order()
    summ = summ.withColumn(_OFF, F.when(F.lead(_FIRST).over(wc) == F.col(_LAST),
                                        F.lead("_lf_head").over(wc)))
    offs = summ.where(F.col(_OFF).isNotNull()).select(_CH, F.col(_LAST), _OFF)
    fix = F.when(F.col(_TAIL) & (F.col(key) == F.col(_LAST)), F.col(_OFF)) \
        .otherwise(F.col(out))
    return _apply(local, offs, fix, out, ("_lf_v",))
