"""Rendering of records as text: JSON objects with a fixed field order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(c) -> Column:
    """A JSON string literal (quotes and escapes; non-ASCII kept); null -> null."""
    x = F.col(c) if isinstance(c, str) else c
    # to_json of a one-element array gives ["..."]; strip the brackets.
    arr = F.to_json(F.array(x))
    return F.when(x.isNotNull(), F.regexp_replace(arr, r"^\[|\]$", ""))


def json_double(c) -> Column:
    """Shortest text that reads back as the same double: plain from 0.001 to below
    10000000, else with an exponent (1.0E7); NaN, Infinity and -Infinity as such."""
    x = F.col(c) if isinstance(c, str) else c
    text = x.cast("string")
    # The JVM may print 16 or 17 digits where fewer read back the same: 1.9999999999999998E23 is 2.0E23.
    rounded = F.transform(F.sequence(F.lit(1), F.lit(15)), lambda n: F.call_function(
        "format_string", F.concat(F.lit("%."), n, F.lit("E")), x))
    shortest = F.try_element_at(F.filter(rounded, lambda t: t.cast("double") == x), F.lit(1))
    exponent = F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    plain = F.regexp_replace(shortest.cast("decimal(38,20)").cast("string"), r"(\.\d+?)0+$", "$1")
    digits = F.length(F.regexp_replace(text, r"^-?0?\.?0*|\.|E.*", ""))
    return F.when(digits > 15, F.coalesce(F.when(F.contains(text, F.lit("E")), exponent).otherwise(plain), text)).otherwise(text)


def json_object(fields: list[tuple[str, Column, str]], sep: str = ", ", colon: str = ": ") -> Column:
    """Build ``{"a": 1.0, "b": "x"}`` from (name, column, kind) with kind in
    {'double', 'string'}; null values print as null."""
    parts = []
    for i, (name, c, kind) in enumerate(fields):
        v = json_double(c) if kind == "double" else json_string(c)
        prefix = ("{" if i == 0 else sep) + f'"{name}"{colon}'
        parts.append(F.lit(prefix))
        parts.append(F.coalesce(v, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)
