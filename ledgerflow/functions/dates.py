"""The transfer ``date`` field: the loader's clock written as text.

The text looks like ``Mon Jan 01 00:53:30 UTC 2024``. Spark can format this
pattern but cannot parse a day-of-week field, so parsing checks the weekday
shape with a pattern and parses the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month abbreviations in English, as the loader writes them.
DAY_NAMES = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTH_NAMES = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

_SHAPE = rf"^({DAY_NAMES}) ({MONTH_NAMES}) \d{{2}} \d{{2}}:\d{{2}}:\d{{2}} UTC \d{{4}}$"


def format_date_text(ts) -> Column:
    """Format an instant as UTC text, the way the loader stamps transfers.
    Spark formats in the session time zone, so the instant is shifted by the
    session zone's offset first (a no-op in a UTC session)."""
    x = F.col(ts) if isinstance(ts, str) else ts
    x = F.to_utc_timestamp(x, F.current_timezone())
    return F.date_format(x, "EEE MMM dd HH:mm:ss 'UTC' yyyy")


def parse_date_text(c) -> Column:
    """Parse loader date text to an instant, read as UTC; null for any other
    shape or an impossible date. The weekday name is not checked."""
    x = F.col(c) if isinstance(c, str) else c
    rest = F.substring(x, 5, 100)
    parsed = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss 'UTC' yyyy"))
    return F.when(x.rlike(_SHAPE), F.from_utc_timestamp(parsed, F.current_timezone()))


# Calendar buckets in UTC from the epoch microseconds of an instant, so that
# results do not depend on the session time zone.
_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _US_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / _US_PER_HOUR) * _US_PER_HOUR)


def utc_hour_of_day(ts) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _US_PER_HOUR), F.lit(24)).cast("int")


def utc_month(ts) -> Column:
    """The first day of the instant's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text such as '2024-02-15 00:00:00', read as UTC."""
    import datetime as dt
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
