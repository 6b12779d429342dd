"""ledgerflow: monitoring of money transfers on Spark.

The package turns keyed transfer and user logs into alerts, enriched
records, balances and reports. Every operator is a plain function from
DataFrames to a DataFrame, so the same code serves batch tables and
Structured Streaming sources; `ledgerflow.plans` wires the operators into
named jobs that read a folder of tables.
"""

__all__ = ["config", "schemas"]
