"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market time is UTC+07:00; trade dates are calendar dates at that offset.
MARKET_OFFSET_SECONDS = 7 * 3600

# An ISO-8601 date-time that carries its own offset or Z.  A space may stand
# for the "T" separator; fractional seconds are optional.
ISO_TIME_WITH_OFFSET = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
)

# Monday 1970-01-05 anchors the business-day numbering below.
_FIRST_MONDAY = "1970-01-05"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def parse_instant(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 text with an explicit offset, else NULL.

    Texts without an offset are rejected rather than read in the session
    time zone, so the result never depends on where the job runs.
    """
    text = col_or_name(text)
    return F.when(text.rlike(ISO_TIME_WITH_OFFSET), text.try_cast("timestamp"))


def market_date(instant: Column | str, offset_seconds: int = MARKET_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at a fixed UTC offset (session time zone free)."""
    instant = col_or_name(instant)
    day = F.floor((F.unix_seconds(instant) + F.lit(offset_seconds)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(day)


def epoch_seconds_market_date(seconds: Column, offset_seconds: int = MARKET_OFFSET_SECONDS) -> Column:
    """Calendar date at a fixed UTC offset of an epoch-seconds count."""
    day = F.floor((seconds + F.lit(offset_seconds)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(day)


def business_day_number(d: Column | str) -> Column:
    """Count of Monday-to-Friday dates from 1970-01-05 up to, not including, ``d``.

    ``N(b) - N(a)`` is the number of weekdays in ``[a, b)``.
    """
    d = col_or_name(d)
    days = F.datediff(d, F.lit(_FIRST_MONDAY).cast("date"))
    return F.lit(5) * F.floor(days / F.lit(7)).cast("int") + F.least(F.weekday(d), F.lit(5))


def business_days_between(start: Column | str, end: Column | str) -> Column:
    """Weekdays in ``[start, end)``; holidays are not excluded."""
    return (business_day_number(end) - business_day_number(start)).cast("int")


def is_weekend(d: Column | str) -> Column:
    return F.weekday(col_or_name(d)) >= 5


def offset_label(offset: Column | str) -> Column:
    """'T' for 0, else 'T-2', 'T+1' and so on."""
    offset = col_or_name(offset)
    return F.when(offset == 0, F.lit("T")).otherwise(F.format_string("T%+d", offset))


def month_start(d: Column | str) -> Column:
    return F.trunc(col_or_name(d), "month")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is 0 (never raises)."""
    return F.try_divide(num, F.when(den != 0, den))
