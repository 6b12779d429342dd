"""Network analyses of parties and transfers, and the per-party anomaly
model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import anomaly as M
from ledgerflow.operators import graph as G
from ledgerflow.operators import laundering as L
from ledgerflow.operators.records import distinct_records
from ledgerflow.operators.trails import money_trails
from ledgerflow.plans.common import table, transfers, user_log

DEFAULT_SOURCE = "Paie Armelle SA"
# Transfers before this instant train the anomaly model; later ones are scored.
MODEL_CUTOFF = "2024-03-01 00:00:00"


def counterparty_components(spark: SparkSession, base: str) -> DataFrame:
    return G.connected_components(transfers(spark, base, "debtor", "credit"))


def party_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return G.pagerank(transfers(spark, base, "debtor", "credit"))


def money_reach(spark: SparkSession, base: str, source: str = DEFAULT_SOURCE,
                max_hops: int = 4) -> DataFrame:
    return G.money_reach(transfers(spark, base, "debtor", "credit", "ts", "amount"), source, max_hops)


def transfer_cycles(spark: SparkSession, base: str) -> DataFrame:
    return G.transfer_cycles(transfers(spark, base, "debtor", "credit", "ts", "amount"))


def transfer_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    t = transfers(spark, base, "key", "debtor", "credit", "amount", "ts", "location")
    return M.anomaly_scores(t, user_log(spark, base), MODEL_CUTOFF)


def _instant(spark: SparkSession, base: str) -> DataFrame:
    return distinct_records(table(spark, base, "instant_log"), ["ts", "debtor", "credit", "amount"])


def three_party_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Instant payments that return money to its first payer through three parties within a day."""
    return L.three_party_cycles(_instant(spark, base))


def laundering_cases_job(spark: SparkSession, base: str) -> DataFrame:
    """Suspicious instant payments and the case that each belongs to."""
    return L.laundering_cases(_instant(spark, base))


def money_trail_job(spark: SparkSession, base: str) -> DataFrame:
    """Which received money each instant payment passes on, oldest first."""
    return money_trails(_instant(spark, base))
