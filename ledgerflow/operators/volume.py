"""Volume reports over distinct transfers: rankings, time buckets, rollups,
pairs, amount bands, exact percentiles and first-digit profiles.

All are aggregations that combine partially before the shuffle. Exact
percentiles avoid Spark's ``percentile`` aggregate, which holds every value of
a group in one task's memory; they rank amounts with the skew-safe running
count of ``ordered`` instead, so a location holding a third of all transfers
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import amount_band, is_finite, leading_digit
from ledgerflow.functions.dates import utc_date, utc_hour
from ledgerflow.operators.ordered import running_sum


def top_parties(transfers: DataFrame, party: str, total_name: str, n: int = 100) -> DataFrame:
    """The ``n`` parties (column ``party``) with the greatest sum of finite
    amounts; ties by name. ``rank, party, total, transfers``."""
    agg = (transfers.where(is_finite("amount")).groupBy(party)
           .agg(F.sum("amount").alias(total_name), F.count(F.lit(1)).alias("transfers")))
    order = [F.col(total_name).desc(), F.col(party).asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      party, total_name, "transfers")


def hourly_by_location(transfers: DataFrame) -> DataFrame:
    fin = is_finite("amount")
    return (transfers.groupBy("location", utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.coalesce(F.sum(F.when(fin, F.col("amount"))), F.lit(0.0)).alias("volume"),
                 F.max(F.when(fin, F.col("amount"))).alias("max_amount")))


def volume_rollup(transfers: DataFrame) -> DataFrame:
    """Grouping sets (location, day), (location), (day), (): a cube; level is
    the grouping id (0 both set, 1 location only, 2 day only, 3 total)."""
    t = transfers.where(is_finite("amount")).withColumn("day", utc_date("ts"))
    return (t.cube("location", "day")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("volume"))
            .select("location", "day", "level", "transfers", "volume"))


def counterparty_pairs(transfers: DataFrame) -> DataFrame:
    fin = is_finite("amount")
    return (transfers.groupBy("debtor", "credit")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.coalesce(F.sum(F.when(fin, F.col("amount"))), F.lit(0.0)).alias("volume"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def amount_histogram(transfers: DataFrame) -> DataFrame:
    t = transfers.withColumn("band", amount_band("amount"))
    return (t.groupBy("band").agg(F.count(F.lit(1)).alias("transfers"),
                                  F.sum("amount").alias("_v"))
            .select("band", "transfers",
                    F.when(F.col("band").isin("nan", "infinite"), F.lit(None).cast("double"))
                    .otherwise(F.col("_v")).alias("volume")))


def exact_percentiles(values: DataFrame, group: str, value: str, ps: dict[str, float],
                      tie: str = "seq", num_chunks: int | None = None) -> DataFrame:
    """Exact percentiles per group by linear interpolation at 1-based position
    1 + p*(n-1). Values are ranked by a skew-safe running count; only the rows
    at the needed ranks are kept and joined back, two per percentile and group.
    ``tie`` must be unique within a group, to make the ranking total.
    Returns ``group, n, <name> for each p``."""
    v = values.select(group, F.col(value).alias("_x"), F.col(tie).alias("_tie"),
                      F.lit(1).alias("_one"))
    ranked = running_sum(v, group, ["_x", "_tie"], "_one", "_r", num_chunks)
    n = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for name, p in ps.items():
        pos = F.lit(1.0) + F.lit(p) * (F.col("n") - 1)
        wanted.append(F.struct(F.lit(name).alias("name"), F.floor(pos).cast("long").alias("lo"),
                               F.ceil(pos).cast("long").alias("hi"),
                               (pos - F.floor(pos)).alias("frac")))
    need = n.select(group, "n", F.explode(F.array(*wanted)).alias("w"))
    ranks = need.select(group, F.explode(F.array_distinct(F.array("w.lo", "w.hi"))).alias("_r"))
    picked = ranked.join(ranks.distinct(), [group, "_r"], "inner").select(group, "_r", "_x")
    lo = picked.select(group, F.col("_r").alias("lo"), F.col("_x").alias("x_lo"))
    hi = picked.select(group, F.col("_r").alias("hi"), F.col("_x").alias("x_hi"))
    res = (need.select(group, "n", "w.*").join(lo, [group, "lo"]).join(hi, [group, "hi"])
           .withColumn("val", F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))))
    return res.groupBy(group, "n").pivot("name", list(ps)).agg(F.first("val"))


def percentiles_by_location(transfers: DataFrame, num_chunks: int | None = None) -> DataFrame:
    t = transfers.where(is_finite("amount"))
    p = exact_percentiles(t, "location", "amount", {"p50": 0.5, "p99": 0.99},
                          num_chunks=num_chunks)
    mm = t.groupBy("location").agg(F.min("amount").alias("min_amount"),
                                   F.max("amount").alias("max_amount"))
    return p.join(mm, "location").select("location", "n", "p50", "p99", "min_amount", "max_amount")


def first_digit_profile(transfers: DataFrame) -> DataFrame:
    """Leading-digit counts per receiver, with the logarithmic-law share."""
    t = transfers.where(is_finite("amount") & (F.abs("amount") >= 0.01))
    digit = leading_digit("amount")
    per = t.groupBy("credit", digit.alias("digit")).agg(F.count(F.lit(1)).alias("n"))
    tot = t.groupBy("credit").agg(F.count(F.lit(1)).alias("_tot"))
    return (per.join(tot, "credit")
            .select("credit", "digit", "n", (F.col("n") / F.col("_tot")).alias("share"),
                    F.log10(F.lit(1.0) + F.lit(1.0) / F.col("digit")).alias("expected")))


def robust_outliers(transfers: DataFrame, min_count: int = 20, cutoff: float = 5.0,
                    num_chunks: int | None = None) -> DataFrame:
    """Transfers far above their receiver's median by the MAD score
    (amount - median) / (1.4826 * MAD) > cutoff, for receivers with at least
    ``min_count`` finite positive amounts. Medians are exact, from ranks."""
    t = transfers.where(is_finite("amount") & (F.col("amount") > 0)).select("seq", "credit", "amount")
    cnt = t.groupBy("credit").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    t = t.join(cnt.select("credit"), "credit", "left_semi")
    med = exact_percentiles(t, "credit", "amount", {"median": 0.5}, num_chunks=num_chunks).select("credit", "median")
    dev = t.join(med, "credit").withColumn("_d", F.abs(F.col("amount") - F.col("median")))
    mad = exact_percentiles(dev, "credit", "_d", {"mad": 0.5}, num_chunks=num_chunks).select("credit", "mad")
    s = dev.join(mad, "credit").where(F.col("mad") > 0).withColumn(
        "score", (F.col("amount") - F.col("median")) / (F.lit(1.4826) * F.col("mad")))
    return s.where(F.col("score") > cutoff).select("seq", "credit", "amount", "median", "score")

