"""Strict time parsing and UTC calendar arithmetic.

Results never depend on the session time zone: action times are parsed with an explicit
UTC offset, and days, seconds and buckets of epoch milliseconds are integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An action time must be exactly this shape: zero-padded, one space, no zone.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# An activity day must be exactly this shape.
STRICT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_utc_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a UTC instant; null for any other shape or an
    impossible date or clock time (Feb 30, 25:61, a 'T' separator, padding, blanks)."""
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(STRICT_TIME_PATTERN), parsed)


def strict_date(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' naming a real date; null otherwise."""
    text = _col(text)
    return F.when(text.rlike(STRICT_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar day of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def second_of_millis(ms: Column | str) -> Column:
    """Epoch milliseconds truncated to the whole second, as a timestamp."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def bucket_start_of_millis(ms: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket (aligned to the epoch) holding ``ms``."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(seconds * 1000)) * F.lit(seconds))
