"""When ad clicks come: how late they reach the topic, and bursts of clicks on an ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopflow.plans.ads import parse_clicks
from shopflow.sources import read_ad_click_log

#: Size of a delay summary: at 2,000 its ranks are off by about 0.15%, and groups below are exact.
SUMMARY_SIZE = 2000


def click_delay_summaries(messages: DataFrame) -> DataFrame:
    """(area, day, delays): a mergeable summary of how many milliseconds after the click each
    message arrived. Clicks of a broken clock may have negative delays."""
    clicks = parse_clicks(messages, ["area", "day", "ts", "arrival_time"])
    delay = F.unix_millis("arrival_time") - F.unix_millis("ts")
    return clicks.groupBy("area", "day").agg(F.kll_sketch_agg_bigint(delay, SUMMARY_SIZE).alias("delays"))


def click_delay_percentiles(summaries: DataFrame, *keys: str) -> DataFrame:
    """Clicks per ``keys``, among area and day, and the 50th, 90th and 99th percentile of their
    delays, within half a percent of the clicks. Summaries are merged, clicks not read again."""
    merged = summaries.groupBy(*keys).agg(F.kll_merge_agg_bigint("delays", SUMMARY_SIZE).alias("delays"))
    return merged.select(*keys, F.kll_sketch_get_n_bigint("delays").alias("click_count"),
                         *(F.kll_sketch_get_quantile_bigint("delays", F.lit(q / 100)).alias(f"p{q}_ms") for q in (50, 90, 99)))


def ad_click_bursts(messages: DataFrame, least: int = 10, times: int = 5, hours: int = 24) -> DataFrame:
    """The hours in which an ad gets at least ``least`` clicks and ``times`` its baseline: the median
    of its hourly counts in the ``hours`` before, where an hour without clicks counts as 0."""
    hour = F.floor(F.unix_seconds("ts") / 3600)
    counts = parse_clicks(messages, ["ad_id", "ts"]).groupBy("ad_id", hour.alias("hour")).agg(F.count("*").alias("click_count"))
    # At most one row per hour, so an ad's window is short however many clicks it gets.
    before = F.collect_list("click_count").over(Window.partitionBy("ad_id").orderBy("hour").rangeBetween(-hours, -1))
    # Only hours with clicks have rows; the others are the lowest counts.
    quiet = F.lit(hours) - F.size("before")

    def ranked(i: int):
        return F.coalesce(F.get(F.array_sort("before"), (F.lit(i) - quiet).cast("int")), F.lit(0))
    baseline = (ranked((hours - 1) // 2) + ranked(hours // 2)) / 2
    return (counts.withColumn("before", before).where(F.col("click_count") >= least)
            .select("ad_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "click_count", baseline.alias("baseline"))
            .where(F.col("click_count") >= times * F.col("baseline")))


def ad_click_delay_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return click_delay_percentiles(click_delay_summaries(read_ad_click_log(spark, root)), "area", "day")


def ad_click_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_click_bursts(read_ad_click_log(spark, root))
