"""The click message format: '<epoch ms> <area> <city> <user id> <ad id>'.

Fields are separated by single spaces, so a doubled space makes an empty field. Extra
trailing fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shopflow.functions.times import utc_day_of_millis

FIELD_NAMES = ("ts", "area", "city", "user_id", "ad_id")
_MILLIS_TOKEN = r"^[0-9]{1,15}\z"


def _fields(value: Column) -> Column:
    return F.split(value, " ", -1)


def click_field(value: Column | str, index: int) -> Column:
    """The 0-based ``index``-th space-separated field of a click line, or null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.get(_fields(value), index)


def click_reject_reason(value: Column | str) -> Column:
    """Why a click line fails to parse, or null when it is valid: 'too_few_fields',
    'bad_time' or 'empty_field', checked in that order."""
    value = F.col(value) if isinstance(value, str) else value
    fields = _fields(value)
    any_empty = F.exists(F.slice(fields, 2, 4), lambda f: f == F.lit(""))
    return (F.when(value.isNull() | (F.size(fields) < 5), F.lit("too_few_fields"))
            .when(~F.get(fields, 0).rlike(_MILLIS_TOKEN), F.lit("bad_time"))
            .when(any_empty, F.lit("empty_field")))


def parse_click_columns(value: Column | str) -> list[Column]:
    """Typed columns of a valid click line: ts, area, city, user_id, ad_id, day."""
    value = F.col(value) if isinstance(value, str) else value
    fields = _fields(value)
    millis = F.get(fields, 0).cast("bigint")
    return [
        F.timestamp_millis(millis).alias("ts"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user_id"),
        F.get(fields, 4).alias("ad_id"),
        utc_day_of_millis(millis).alias("day"),
    ]


def format_click_line(ts: Column | str = "ts", area: Column | str = "area",
                      city: Column | str = "city", user_id: Column | str = "user_id",
                      ad_id: Column | str = "ad_id") -> Column:
    """Join a click back into its single-space line form, time as epoch milliseconds."""
    ts, area, city, user_id, ad_id = (F.col(c) if isinstance(c, str) else c
                                      for c in (ts, area, city, user_id, ad_id))
    return F.concat_ws(" ", F.unix_millis(ts).cast("string"), area, city, user_id, ad_id)
