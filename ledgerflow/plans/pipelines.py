"""The four long-running pipelines, source to sink, on stable folders.

The named jobs elsewhere in ``plans`` write each run to a fresh folder and
return the result, which suits one-off runs. A deployment instead keeps its
output and checkpoint folders across restarts, so that a stopped pipeline
resumes where it left off. Each function here starts one pipeline over the
topic folders below ``topics`` and writes below ``out``:

- ``large_amounts``: transfers above 15000 to ``out/alert-huge-amount``;
- ``bursts``: keys with 2+ transfers in a 3-second window to
  ``out/alert-too-many-operations``;
- ``away_from_home``: transfers made away from the user's city, against the
  version in force, to ``out/alert-different-location``;
- ``balances``: the exactly-once balance table ``out/user-balance`` and a
  top-10 leaderboard.

``trigger`` defaults to draining what is there; pass
``{"processingTime": "10 seconds"}`` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.config import partitions_for_paths
from ledgerflow.sources.tables import read_stream_table, table_path
from ledgerflow.streaming import jobs as J


def _parts(spark: SparkSession, topics: str, *names: str) -> int:
    return partitions_for_paths(spark, *[table_path(topics, n) for n in names])


def large_amounts(spark: SparkSession, topics: str, out: str,
                  trigger: dict | None = None) -> StreamingQuery:
    return J.big_amount_alert_job(read_stream_table(spark, topics, "transfer_log"),
                                  f"{out}/alert-huge-amount", f"{out}/_checkpoints/huge-amount",
                                  trigger=trigger, partitions=_parts(spark, topics, "transfer_log"))


def bursts(spark: SparkSession, topics: str, out: str,
           trigger: dict | None = None) -> StreamingQuery:
    return J.burst_alert_job(read_stream_table(spark, topics, "transfer_log"),
                             f"{out}/alert-too-many-operations", f"{out}/_checkpoints/too-many",
                             trigger=trigger, partitions=_parts(spark, topics, "transfer_log"))


def away_from_home(spark: SparkSession, topics: str, out: str,
                   trigger: dict | None = None) -> StreamingQuery:
    return J.location_alert_as_of_job(
        read_stream_table(spark, topics, "transfer_log"), read_stream_table(spark, topics, "user_log"),
        f"{out}/alert-different-location", f"{out}/_checkpoints/different-location",
        trigger=trigger, partitions=_parts(spark, topics, "transfer_log", "user_log"))


def balances(spark: SparkSession, topics: str, out: str,
             trigger: dict | None = None) -> StreamingQuery:
    return J.user_balance_job(read_stream_table(spark, topics, "transfer_log"),
                              f"{out}/user-balance", f"{out}/_checkpoints/user-balance",
                              leaderboard=f"{out}/balance-leaderboard", trigger=trigger,
                              partitions=_parts(spark, topics, "transfer_log"))


def start_all(spark: SparkSession, topics: str, out: str,
              trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the four pipelines; the caller waits on or stops the queries."""
    return [f(spark, topics, out, trigger) for f in (large_amounts, bursts, away_from_home, balances)]
