"""Visits and days at a glance: one row per session, and daily totals per area."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopflow.plans.actions import select_actions
from shopflow.sources import read_city_info, read_user_visit_action


def _kind_counts() -> list[Column]:
    return [F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")]


def session_summaries(actions: DataFrame) -> DataFrame:
    """One row per session: its user, first and last time, actions by kind, and the pages where it
    began and ended. Actions without a session id are left out."""
    rows = select_actions(actions, ["session_id", "user_id", "page_id", "action_time", "search_keyword", "kind"],
                          near=["session_id", F.date_trunc("hour", "action_time")])
    # One number in the order of (time, seq): unlike a struct, it is aggregated in place, without sorting.
    at = (F.unix_micros("action_time").cast("decimal(38,0)") * F.lit(Decimal(10 ** 20)).cast("decimal(38,0)")
          + F.col("seq").cast("decimal(38,0)"))
    return (rows.where(F.col("session_id").isNotNull())
            .select("session_id", "user_id", "page_id", "action_time", "kind", F.col("search_keyword").isNotNull().alias("searches"), at.alias("at"))
            .groupBy("session_id")
            .agg(F.min_by("user_id", "at").alias("user_id"), F.min("action_time").alias("start_time"), F.max("action_time").alias("end_time"),
                 (F.unix_seconds(F.max("action_time")) - F.unix_seconds(F.min("action_time"))).alias("duration_seconds"),
                 F.count("*").alias("action_count"), F.count_if("searches").alias("search_count"), *_kind_counts(),
                 F.min_by("page_id", "at").alias("entry_page"), F.max_by("page_id", "at").alias("exit_page")))


def daily_site_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Users, sessions and actions by kind per day and area, with totals over areas (area null), over
    days (day null) and over both. Actions from unknown cities count in totals over areas only."""
    # With a session's day in one task, the cube shuffles each user and session about once per total, not every action.
    rows = select_actions(actions, ["date", "city_id", "user_id", "session_id", "kind"], near=["user_id", "session_id", "date"])
    placed = rows.join(cities.select("city_id", "area"), "city_id", "left").withColumnRenamed("date", "day")
    return (placed.cube("day", "area")
            .agg(F.grouping("area").alias("all_areas"), F.count_distinct("user_id").alias("user_count"),
                 F.count_distinct("session_id").alias("session_count"), F.count("*").alias("view_count"), *_kind_counts())
            .where((F.col("all_areas") == 1) | F.col("area").isNotNull()).drop("all_areas"))


def session_summaries_job(spark: SparkSession, root: str) -> DataFrame:
    return session_summaries(read_user_visit_action(spark, root))


def daily_site_report_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_site_report(read_user_visit_action(spark, root), read_city_info(spark, root))
