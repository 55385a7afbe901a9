"""Row filters: inclusive date ranges and blacklist screening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_date_range(df: DataFrame, day_col: str, start: str | dt.date | None = None,
                  end: str | dt.date | None = None) -> DataFrame:
    """Keep rows whose ``day_col`` lies in [start, end], both inclusive; a missing bound
    is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(day_col) >= F.lit(_as_date(start)))
    if end is not None:
        cond = cond & (F.col(day_col) <= F.lit(_as_date(end)))
    return df.where(cond)


def string_time_range(time_text: str, start: str | dt.date | None = None,
                      end: str | dt.date | None = None) -> Column:
    """The same inclusive day range as a comparison on the raw 'yyyy-MM-dd HH:mm:ss' text.
    For well-formed text it is equivalent, and unlike a parsed value it reaches the
    Parquet scan as a pushed filter, so row groups outside the range are skipped."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_text) >= F.lit(_as_date(start).isoformat()))
    if end is not None:
        after = _as_date(end) + dt.timedelta(days=1)
        cond = cond & (F.col(time_text) < F.lit(after.isoformat()))
    return cond


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame, key: str = "user_id") -> DataFrame:
    """Clicks whose ``key`` is not on ``blacklist``. A plain anti join: adaptive execution
    broadcasts the list when its measured size is small and otherwise shuffles both sides,
    splitting skewed keys; no size is assumed."""
    return clicks.join(blacklist.select(key).distinct(), on=key, how="left_anti")
