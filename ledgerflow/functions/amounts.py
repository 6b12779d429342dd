"""Column expressions on transfer amounts.

Balances are kept as whole cents in a 64-bit integer: each leg is rounded to
cents once, half away from zero, and sums of cents are exact whatever the
order in which partial sums are combined across tasks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The large-amount alert threshold (strictly greater alerts).
BIG_AMOUNT_THRESHOLD = 15000.0


# Balances count amounts below this.
COUNTABLE = 1e13


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor an infinity."""
    x = col_of(c)
    return ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))


def is_countable(c) -> Column:
    """True for a finite amount of less than ten trillion, of which balances in
    cents can sum thousands. Larger ones are set aside, not counted."""
    return is_finite(c) & (F.abs(col_of(c)) < COUNTABLE)


def above(c, threshold: float = BIG_AMOUNT_THRESHOLD) -> Column:
    """Strictly above a threshold; NaN never is (Spark orders NaN above all)."""
    x = col_of(c)
    return (x > F.lit(threshold)) & ~F.isnan(x)


def to_cents(c) -> Column:
    """Round an amount to whole cents, halves away from zero, as BIGINT.

    The decimal text of the amount is rounded, not its binary value: 1.005 is
    101 cents.
    """
    return (F.round(col_of(c).cast("decimal(38,18)"), 2) * 100).cast("long")


def cents_to_amount(c) -> Column:
    """Exact cents back to a double (correctly rounded by IEEE division)."""
    return col_of(c).cast("double") / F.lit(100.0)


def amount_band(c) -> Column:
    """Power-of-ten band: 'nan', 'infinite', 'negative', 'zero', 'lt1', or k
    for 10^k <= amount < 10^(k+1)."""
    x = col_of(c)
    k = F.floor(F.log10(x)).cast("long")
    # log10 can land a hair off at exact powers of ten; correct by comparison.
    k = (F.when(F.pow(F.lit(10.0), k) > x, k - 1)
         .when(F.pow(F.lit(10.0), k + 1) <= x, k + 1).otherwise(k))
    return (F.when(F.isnan(x), "nan")
            .when(~is_finite(x), "infinite")
            .when(x < 0, "negative")
            .when(x == 0, "zero")
            .when(x < 1, "lt1")
            .otherwise(k.cast("string")))


def leading_digit(c) -> Column:
    """First nonzero decimal digit of |amount| (amount must be finite, != 0).

    Read from the shortest decimal text of the value (such as 0.3 or 1.0E7),
    so that 0.3 gives 3 even though its binary value lies just below; in that
    text the first nonzero digit always belongs to the significand.
    """
    return F.regexp_extract(F.abs(col_of(c)).cast("string"), r"([1-9])", 1).cast("int")
