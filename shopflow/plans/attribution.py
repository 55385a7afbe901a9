"""Which ads lead to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import with_latest
from shopflow.operators.chunks import DEFAULT_ROWS_PER_CHUNK
from shopflow.plans.actions import select_actions
from shopflow.plans.ads import parse_clicks
from shopflow.sources import read_ad_click_log, read_user_visit_action


def ad_payment_attribution(messages: DataFrame, actions: DataFrame,
                           rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Credit each payment to the ad that its user clicked last before it, however long ago.

    One row per clicked ad with its clicks, the payments credited to it and their distinct users.
    A click at the very time of a payment counts as before it; of ads clicked at one time, the least
    id gets the credit. Payments without an earlier click are credited to no ad.
    """
    payments = (select_actions(actions, ["user_id", "action_time", "kind"]).where(F.col("kind") == "pay")
                .select(F.col("user_id").cast("string").alias("user_id"), F.col("action_time").alias("ts")))
    # A replayed click changes nothing here, so copies need no shuffle of their own.
    clicks = parse_clicks(messages, ["user_id", "ts", "ad_id"], dedupe=False)
    credited = (with_latest(payments, clicks, "user_id", "ts", "ad_id", rows_per_chunk)
                .where(F.col("ad_id").isNotNull())
                .groupBy("ad_id").agg(F.count("*").alias("payment_count"), F.count_distinct("user_id").alias("buyer_count")))
    counted = parse_clicks(messages, ["ad_id"]).groupBy("ad_id").agg(F.count("*").alias("click_count"))
    return (counted.join(credited, "ad_id", "left")
            .select("ad_id", "click_count", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("payment_count", "buyer_count"))))


def ad_payment_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_payment_attribution(read_ad_click_log(spark, root), read_user_visit_action(spark, root))
