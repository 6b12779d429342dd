"""Loading headerless ``;``-separated user and transfer files.

Raw files arrive as one row per line (``line_id, path, line_no, line``), so
that file order is explicit data rather than a property of a reader. Lines
are validated in the JVM with built-in string functions: a trailing carriage
return is removed, the line is split on ``;`` and trailing empty fields are
dropped. Rejected lines are kept with a reason instead of failing the load.

User lines are ``name;city``; transfer lines ``credit;debtor;amount;location``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_finite
from ledgerflow.functions.dates import format_date_text

USER_FIELDS = 2
TRANSFER_FIELDS = 4

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. Words such as NaN or Infinity are not.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Blanks trimmed around an amount before it is read.
_BLANKS = r"^[ \t]+|[ \t]+\z"


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``body`` (line without its carriage return), ``fields`` and ``nf``."""
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    # Trailing empty fields are dropped by stripping trailing separators.
    fields = F.split(F.regexp_replace(body, r";+\z", ""), ";", -1)
    nf = F.when(F.regexp_replace(body, r";+\z", "") == "", 0).otherwise(F.size(fields))
    return lines.withColumn("body", body).withColumn("fields", fields).withColumn("nf", nf)


def _amount_text(fields: Column) -> Column:
    return F.regexp_replace(F.get(fields, 2), _BLANKS, "")


def reject_reason(kind: str) -> Column:
    """Reason a split line is rejected, first match wins; null when accepted."""
    need = USER_FIELDS if kind == "user" else TRANSFER_FIELDS
    reason = (F.when(F.col("body") == "", F.lit("empty"))
              .when(F.col("nf") < need, F.lit("too_few_fields")))
    if kind == "transfer":
        txt = _amount_text(F.col("fields"))
        num = txt.try_cast("double")
        ok = txt.rlike(_DECIMAL) & num.isNotNull() & is_finite(num)
        reason = reason.when(~ok, F.lit("bad_amount"))
    return reason


def parse_user_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split user lines into (accepted changelog rows, rejected lines).

    Accepted: ``line_id, path, line_no, key, name, city, deleted``; values are
    kept byte for byte. Rejected: ``line_id, path, line_no, line, reason``.
    """
    s = split_lines(lines).withColumn("reason", reject_reason("user"))
    ok = s.where(F.col("reason").isNull()).select(
        "line_id", "path", "line_no",
        F.get("fields", 0).alias("key"), F.get("fields", 0).alias("name"),
        F.get("fields", 1).alias("city"), F.lit(False).alias("deleted"))
    bad = s.where(F.col("reason").isNotNull()).select("line_id", "path", "line_no", "line", "reason")
    return ok, bad


def parse_transfer_lines(lines: DataFrame, load_ts: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split transfer lines into (accepted transfer records, rejected lines).

    ``load_ts`` stamps ``ts`` and the ``date`` text (default: the current
    time, fixed once per query). Accepted rows are keyed by ``credit``.
    """
    ts = load_ts if load_ts is not None else F.current_timestamp()
    s = split_lines(lines).withColumn("reason", reject_reason("transfer"))
    ok = s.where(F.col("reason").isNull()).select(
        "line_id", "path", "line_no",
        F.get("fields", 0).alias("key"),
        ts.alias("ts"),
        _amount_text(F.col("fields")).try_cast("double").alias("amount"),
        F.get("fields", 1).alias("debtor"),
        F.get("fields", 0).alias("credit"),
        format_date_text(ts).alias("date"),
        F.get("fields", 3).alias("location"))
    bad = s.where(F.col("reason").isNotNull()).select("line_id", "path", "line_no", "line", "reason")
    return ok, bad


def reject_report(user_lines: DataFrame, transfer_lines: DataFrame) -> DataFrame:
    """Rejected line counts per kind, file and reason, with the first line number."""
    def rej(lines, kind):
        s = split_lines(lines).withColumn("reason", reject_reason(kind))
        return s.where(F.col("reason").isNotNull()).select(
            F.lit(kind).alias("kind"), "path", "reason", "line_no")
    both = rej(user_lines, "user").unionByName(rej(transfer_lines, "transfer"))
    return both.groupBy("kind", "path", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("line_no").alias("first_line_no"))


def latest_user_lines(user_lines: DataFrame) -> DataFrame:
    """Current city per name from raw user files: the last accepted line in
    file order (path, then line number) wins."""
    ok, _ = parse_user_lines(user_lines)
    pos = F.struct("path", "line_no")
    return ok.groupBy("name").agg(
        F.max_by("city", pos).alias("city"),
        F.count(F.lit(1)).alias("versions"),
        F.max(pos).alias("_last")).select(
        "name", "city", "versions",
        F.col("_last.path").alias("last_path"), F.col("_last.line_no").alias("last_line_no"))
