"""Successive active days of a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def next_active_day(user_days: DataFrame, user_col: str = "user_id",
                    day_col: str = "day") -> DataFrame:
    """For distinct (user, day) rows, add ``next_day``: the user's next active day, null
    for the last. A user's window holds one row per distinct day, so it stays small
    however many records the user has."""
    window = Window.partitionBy(user_col).orderBy(day_col)
    return user_days.withColumn("next_day", F.lead(day_col).over(window))
