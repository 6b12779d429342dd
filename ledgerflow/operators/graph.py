"""Graph analyses of the money-flow network, as iterative DataFrame jobs.

Parties are vertices named by their exact text; transfers are edges. Each
iteration is a join and an aggregation; lineage is cut after every round
with ``checkpoint()`` into the session's checkpoint folder, so a lost
executor recomputes at most one round, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import partitions_for, settings, work_dir
from ledgerflow.functions.amounts import is_finite


def _cut(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)  # makes sure the checkpoint folder is set
    return df.checkpoint(eager=True)


def _vertices(transfers: DataFrame) -> DataFrame:
    return (transfers.select(F.explode(F.array("debtor", "credit")).alias("party"))
            .distinct())


# ------------------------------------------------------- connected components

def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")) \
        .where(F.col("u") != F.col("v"))
    m = o.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    star = o.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")) \
        .unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return (star.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())


def connected_components(transfers: DataFrame) -> DataFrame:
    """Label each party with the smallest name in its connected component of
    the undirected transfer graph, and the component size.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edge set is stable; each vertex then points straight at its component's
    minimum. Rounds grow with the logarithm of the graph size, not its
    diameter.
    """
    verts = _vertices(transfers)
    e = (transfers.where(F.col("debtor") != F.col("credit"))
         .select(F.greatest("debtor", "credit").alias("u"), F.least("debtor", "credit").alias("v"))
         .distinct())
    e = _cut(e)
    while True:
        nxt = _cut(_small_star(_large_star(e)))
        diff = (nxt.withColumn("_new", F.lit(True))
                .join(e.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
                .where(F.col("_new").isNull() | F.col("_old").isNull()))
        changed = diff.limit(1).count()
        e = nxt
        if changed == 0:
            break
    label = (e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
             .groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
             .withColumnRenamed("u", "party"))
    comp = verts.join(label, "party", "left").select(
        "party", F.coalesce("component", "party").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("party", "component", "size")


# ------------------------------------------------------------------ PageRank

def _party_id(party: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), party)


def _numbered(parties: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """Parties with an ``id``, and the seed of the ids, for which no two parties share one."""
    seed = 0
    while True:
        named = _cut(parties.select(_party_id("party", seed).alias("id"), "party").repartition(parts, "id"))
        if named.groupBy("id").count().where("count > 1").isEmpty():
            return named, seed
        seed += 1


def pagerank(transfers: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             num_partitions: int | None = None) -> DataFrame:
    """Weighted PageRank: edge weight is the number of records from payer to
    receiver (self-transfers left out); the rank of vertices without outgoing
    edges is spread evenly over all vertices.

    Power iteration until the largest relative change of a rank is below
    ``tol``; the distance to the fixed point is then at most about
    ``tol * damping / (1 - damping)``. Parties are numbered, edges are
    hash-partitioned by payer and ranks by party with the same partition count,
    so each iteration shuffles only the per-receiver partial sums, as numbers.
    Checkpoints keep the partitioning only of plans that Spark does not adapt
    while they run, so that is switched off here. Each iteration runs two jobs:
    the checkpoint of the new ranks and one aggregate giving both the
    convergence test and the dangling mass.
    """
    parts = num_partitions or partitions_for(transfers)
    with settings(transfers.sparkSession, {"spark.sql.adaptive.enabled": "false",
                                           "spark.sql.shuffle.partitions": str(parts)}):
        return _pagerank(transfers.where(F.col("debtor") != F.col("credit")), damping, tol, parts)


def _pagerank(t: DataFrame, damping: float, tol: float, parts: int) -> DataFrame:
    named, seed = _numbered(_vertices(t), parts)
    w = (t.groupBy(_party_id("debtor", seed).alias("src"), _party_id("credit", seed).alias("dst"))
         .agg(F.count(F.lit(1)).alias("w")))
    w = _cut(w.repartition(parts, "src").sortWithinPartitions("src"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    edges = _cut(w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    ranks = _cut(named.join(out.withColumnRenamed("src", "id"), "id", "left")
                 .select("id", F.col("out").isNotNull().alias("has_out")))
    n, sinks = ranks.agg(F.count(F.lit(1)), F.count(F.when(~F.col("has_out"), 1))).first()
    if n == 0:
        return named.select("party", F.lit(None).cast("double").alias("rank"))
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    dangling = sinks / n
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (edges.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        new = _cut(ranks.join(flow, "id", "left").select(
            "id", "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old")))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
                        F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        ranks = new.drop("_old")
        dangling = stats[1] or 0.0
        if stats[0] is not None and stats[0] < tol:
            break
    return named.join(ranks, "id").select("party", "rank")


# --------------------------------------------------------------- reachability

def money_reach(transfers: DataFrame, source: str, max_hops: int = 4) -> DataFrame:
    """Parties reachable from ``source`` through chains of transfers moving
    forward in time (each no earlier than the previous one), with at most
    ``max_hops`` transfers. Per party: the fewest hops and, among chains of
    that length, the earliest time of the last transfer.

    Hop k keeps, per party, the earliest arrival over chains of exactly k
    transfers; extending from the earliest arrival dominates any later one.
    """
    t = transfers.where(is_finite("amount") & (F.col("amount") > 0)).select("debtor", "credit", "ts")
    t = _cut(t)
    frontier = (t.where(F.col("debtor") == F.lit(source))
                .groupBy(F.col("credit").alias("party")).agg(F.min("ts").alias("arrive")))
    frontier = _cut(frontier)
    found = frontier.select("party", F.lit(1).alias("hops"), F.col("arrive").alias("first_ts"))
    for k in range(2, max_hops + 1):
        nxt = (t.join(frontier.withColumnRenamed("party", "debtor"), "debtor")
               .where(F.col("ts") >= F.col("arrive"))
               .groupBy(F.col("credit").alias("party")).agg(F.min("ts").alias("arrive")))
        frontier = _cut(nxt)
        new = frontier.join(found.select("party"), "party", "left_anti") \
            .select("party", F.lit(k).alias("hops"), F.col("arrive").alias("first_ts"))
        found = _cut(found.unionByName(new))
    return found.where(F.col("party") != F.lit(source)).select(
        "party", F.col("hops").cast("int").alias("hops"), "first_ts")


# -------------------------------------------------------------------- cycles

def transfer_cycles(transfers: DataFrame, within_seconds: int = 86400,
                    num_chunks: int | None = None) -> DataFrame:
    """Money sent from A to B and returned by B to A within ``within_seconds``:
    for each transfer A->B, the earliest transfer B->A no earlier than it.

    Every transfer plays two roles under the pair key (payer, receiver): as an
    opening transfer, and (with the parties swapped) as a possible return.
    Scanning each pair's rows from the latest to the earliest and carrying the
    last return seen gives every opening transfer its earliest return in one
    linear, skew-safe pass; no transfer is paired with all others of a pair.
    Self-transfers are left out.
    """
    from ledgerflow.operators.ordered import carry_last
    t = transfers.where(F.col("debtor") != F.col("credit")).select(
        "seq", "ts", "debtor", "credit", "amount")
    ret = F.struct("seq", "ts", "amount")
    opening = t.select(F.struct("debtor", "credit").alias("_k"), "ts", F.lit(1).alias("_side"),
                       "seq", F.struct("seq", "ts", "amount").alias("_open"),
                       F.lit(None).cast("struct<seq:bigint,ts:timestamp,amount:double>").alias("_ret"))
    closing = t.select(F.struct(F.col("credit").alias("debtor"), F.col("debtor").alias("credit"))
                       .alias("_k"), "ts", F.lit(0).alias("_side"), "seq",
                       F.lit(None).cast("struct<seq:bigint,ts:timestamp,amount:double>").alias("_open"),
                       ret.alias("_ret"))
    rows = opening.unionByName(closing).withColumn("_rev", -F.unix_micros("ts")) \
        .withColumn("_rseq", -F.col("seq"))
    c = carry_last(rows, "_k", ["_rev", "_side", "_rseq"], "_ret", "_next", num_chunks)
    gap = F.unix_micros("_next.ts") - F.unix_micros("_open.ts")
    return (c.where((F.col("_side") == 1) & F.col("_next").isNotNull()
                    & (gap <= within_seconds * 1_000_000))
            .select(F.col("_open.seq").alias("first_seq"), F.col("_next.seq").alias("return_seq"),
                    F.col("_k.debtor").alias("payer"), F.col("_k.credit").alias("receiver"),
                    F.col("_open.ts").alias("first_ts"), F.col("_next.ts").alias("return_ts"),
                    F.col("_open.amount").alias("first_amount"),
                    F.col("_next.amount").alias("return_amount"),
                    F.floor(gap / 1000).cast("long").alias("gap_ms")))
