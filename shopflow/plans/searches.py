"""What visitors search for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import session_transitions
from shopflow.operators.chunks import DEFAULT_ROWS_PER_CHUNK
from shopflow.plans.actions import select_actions
from shopflow.sources import read_user_visit_action


def search_keyword_report(actions: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per keyword: its searches, the users behind them, and how many searches the very next action
    of the session follows up with a click. Keywords are the same whatever their case and outer
    spaces; empty ones are left out. A search without a session id is never followed."""
    rows = select_actions(actions, ["session_id", "user_id", "action_time", "search_keyword", "click_category_id"], distinct=False)
    steps = session_transitions(rows, following={"next_click": "click_category_id"}, rows_per_chunk=rows_per_chunk)
    followed = F.col("session_id").isNotNull() & F.col("next_click").isNotNull()
    return (steps.select(F.trim(F.lower("search_keyword")).alias("keyword"), "user_id", followed.alias("followed"))
            .where(F.col("keyword") != "")
            .groupBy("keyword").agg(F.count("*").alias("search_count"), F.count_distinct("user_id").alias("user_count"),
                                    F.count_if("followed").alias("followed_count"))
            .withColumn("follow_rate", F.col("followed_count") / F.col("search_count")))


def search_keyword_report_job(spark: SparkSession, root: str) -> DataFrame:
    return search_keyword_report(read_user_visit_action(spark, root))
