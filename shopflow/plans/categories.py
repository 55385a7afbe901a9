"""Category activity: clicks, orders and payments per category, the top categories, and
the sessions that click them most.

An action counts as one kind only: a click if it has a click category, else an order if
it has an order list, else a payment if it has a payment list. Each list element counts
once, repeats included. Functions taking ``raw`` accept the raw action log or the
ingested actions table (see :func:`shopflow.plans.actions.select_actions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import top_n_per_group, with_task_id
from shopflow.plans.actions import select_actions
from shopflow.session import new_run_dir
from shopflow.sources import append_to_table, read_results_of_run, read_user_visit_action

COUNT_COLUMNS = ("category_id", "click_count", "order_count", "pay_count")


def category_counts(actions: DataFrame) -> DataFrame:
    """Per category, counts of each kind from valid actions carrying ``kind`` and
    ``category_ids``; kinds never seen are 0. The three counts are one aggregate over one
    explode, combined map-side, so the shuffle carries one row per category per task."""
    events = (actions.where(F.col("kind") != F.lit("none"))
              .select("kind", F.explode("category_ids").alias("category_id")))
    return events.groupBy("category_id").agg(
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "order").alias("order_count"),
        F.count_if(F.col("kind") == "pay").alias("pay_count"))


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories by clicks, then orders, then payments, all descending,
    ties by ascending id. Planned as a single top-k, not a full sort."""
    return counts.orderBy(F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
                          F.asc("category_id")).limit(n)


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Click actions per (category, session) from valid actions carrying
    ``click_category_id`` (null when not a click) and ``session_id``. Counting is combined
    map-side, so a very long session adds one row per task, not one per click."""
    return (actions.where(F.col("click_category_id").isNotNull())
            .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_sessions(actions: DataFrame, categories: DataFrame, n: int = 10) -> DataFrame:
    """For each category in ``categories`` (a short list, such as a top ten), the ``n``
    sessions with most clicks on it, ties by session id; rank 1..n. Clicks are filtered
    to those categories before counting; the category list is bounded by its own top-k,
    so it is broadcast."""
    wanted = F.broadcast(categories.select("category_id"))
    clicks = actions.where(F.col("click_category_id").isNotNull()).join(
        wanted, F.col("click_category_id") == F.col("category_id"), "left_semi")
    counts = category_session_clicks(clicks)
    return (top_n_per_group(counts, ["category_id"],
                            [F.desc("click_count"), F.asc_nulls_last("session_id")], n)
            .select("category_id", "session_id", "click_count", F.col("rank").cast("int")))


def _counted_actions(raw: DataFrame, start=None, end=None, extra=()) -> DataFrame:
    return select_actions(raw, ["kind", "category_ids", *extra], start=start, end=end)


def category_top10_report(raw: DataFrame, start: str, end: str, table: str,
                          location: str | None = None, n: int = 10) -> str:
    """Rank categories over valid actions of UTC days [start, end] and append the top
    ``n`` to ``table`` under one new task id, which is returned."""
    top = top_categories(category_counts(_counted_actions(raw, start, end)), n)
    tagged, task_id = with_task_id(top.select(*COUNT_COLUMNS))
    append_to_table(tagged, table, location)
    return task_id


def category_top10_session_report(raw: DataFrame, task_id: str, start: str, end: str,
                                  categories_table: str, table: str,
                                  location: str | None = None, n: int = 10) -> DataFrame:
    """For the categories stored in ``categories_table`` by run ``task_id``, the ``n``
    sessions with most clicks over UTC days [start, end], appended to ``table`` under the
    same task id. Returns the appended rows."""
    spark = raw.sparkSession
    stored = read_results_of_run(spark, categories_table, task_id).select("category_id")
    actions = select_actions(raw, ["click_category_id", "session_id"], start=start, end=end)
    ranked, _ = with_task_id(top_sessions(actions, stored, n), task_id)
    append_to_table(ranked, table, location)
    return read_results_of_run(spark, table, task_id)


def top_sessions_in_top_categories(raw: DataFrame, n_categories: int = 10,
                                   n_sessions: int = 10) -> DataFrame:
    """Top categories and their top sessions in one plan over all valid actions.

    Both branches start from the same category events (one row per click, order or
    payment element, with its session). The top categories filter applies to the
    exploded category and clicks are counted after it, so nothing can be pushed below
    the explode into the deduplication: both branches share one scan and one
    deduplicating shuffle."""
    actions = _counted_actions(raw, extra=("session_id",))
    top = top_categories(category_counts(actions), n_categories)
    events = (actions.where(F.col("kind") != F.lit("none"))
              .select("kind", "session_id", F.explode("category_ids").alias("category_id")))
    clicks = (events.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
              .groupBy("category_id", "session_id")
              .agg(F.count_if(F.col("kind") == F.lit("click")).alias("click_count"))
              .where(F.col("click_count") > 0))
    return (top_n_per_group(clicks, ["category_id"],
                            [F.desc("click_count"), F.asc_nulls_last("session_id")], n_sessions)
            .select("category_id", "session_id", "click_count", F.col("rank").cast("int")))


# Jobs over a data root -------------------------------------------------------------

def category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(_counted_actions(read_user_visit_action(spark, root)))


def top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active categories over all valid actions."""
    return top_categories(category_counts(_counted_actions(read_user_visit_action(spark, root))))


def category_session_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    actions = select_actions(read_user_visit_action(spark, root), ["click_category_id", "session_id"])
    return category_session_clicks(actions)


def top_sessions_in_top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sessions_in_top_categories(read_user_visit_action(spark, root))


def category_top10_as_written_job(spark: SparkSession, root: str) -> DataFrame:
    """Top ten with no lower date bound and the end day (2025-03-31) excluded: the
    result of comparing the bounds as text with a space-padded start date, kept so that
    reports made that way can be reproduced."""
    actions = _counted_actions(read_user_visit_action(spark, root), end="2025-03-30")
    return top_categories(category_counts(actions))


# The month the stored reports are run for.
REPORT_START, REPORT_END = "2025-03-01", "2025-03-31"
CATEGORY_TOP10_TABLE = "category_top10"
CATEGORY_TOP10_SESSION_TABLE = "category_top10_session_count"


def _results_location(spark: SparkSession, table: str) -> str | None:
    """Where a result table lives: its catalog location once created, else a folder under
    the shared checkpoint folder."""
    if spark.catalog.tableExists(table):
        return None
    return new_run_dir(spark, table)


def category_top10_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Append this run's top ten for March 2025 to ``category_top10``; returns its rows."""
    location = _results_location(spark, CATEGORY_TOP10_TABLE)
    task_id = category_top10_report(read_user_visit_action(spark, root), REPORT_START,
                                    REPORT_END, CATEGORY_TOP10_TABLE, location)
    return read_results_of_run(spark, CATEGORY_TOP10_TABLE, task_id)


def category_top10_session_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a top-ten run, then append the top sessions of exactly that run's
    categories to ``category_top10_session_count``; returns the appended rows."""
    raw = read_user_visit_action(spark, root)
    task_id = category_top10_report(raw, REPORT_START, REPORT_END, CATEGORY_TOP10_TABLE,
                                    _results_location(spark, CATEGORY_TOP10_TABLE))
    return category_top10_session_report(
        raw, task_id, REPORT_START, REPORT_END, CATEGORY_TOP10_TABLE,
        CATEGORY_TOP10_SESSION_TABLE, _results_location(spark, CATEGORY_TOP10_SESSION_TABLE))
