"""Ad clicks: parsing the click topic, per-place totals, the click-abuse blacklist, top
ads per area and click trends.

A message is one distinct (kafka_partition, kafka_offset): a consumer replay reads the
same row twice and counts once; a producer retry is a new offset and counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions import (
    bucket_start_of_millis, click_reject_reason, format_click_line, parse_click_columns,
    ranked_pairs_json, second_of_millis)
from shopflow.operators import drop_blacklisted, top_n_per_group
from shopflow.session import new_run_dir, stored
from shopflow.sources import read_ad_click_log, read_click_lines_text, write_click_lines_text

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "ts", "area", "city", "user_id", "ad_id",
                 "arrival_time", "day"]
DEFAULT_THRESHOLD = 100


def parse_clicks(raw: DataFrame, columns: list[str] | tuple[str, ...] = CLICK_COLUMNS,
                 dedupe: bool = True) -> DataFrame:
    """Valid clicks with the message key (kafka_partition, kafka_offset) and the requested
    typed ``columns`` among ts (UTC), area, city, user_id, ad_id, arrival_time and day
    (the UTC day of ts).

    A replay reads the whole message row again, so replayed offsets are dropped by
    removing repeated rows of the key and the requested columns: one hash aggregate
    combined map-side, whose shuffle carries only what the job needs."""
    wanted = list(dict.fromkeys([*MESSAGE_KEY, *columns]))
    parsed = (raw.where(click_reject_reason("value").isNull())
              .select("kafka_partition", "kafka_offset", *parse_click_columns("value"),
                      "arrival_time")
              .select(*wanted))
    return parsed.distinct() if dedupe else parsed


def click_line_rejects(raw: DataFrame) -> DataFrame:
    """Messages that fail parsing, one per offset, with the raw value and the reason."""
    return (raw.select(*MESSAGE_KEY, "value", click_reject_reason("value").alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def ad_click_totals(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ad), unscreened."""
    return (clicks.groupBy("day", "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def ad_clicks_per_second(clicks: DataFrame) -> DataFrame:
    """Clicks per (second, area, city, ad): the keys incremental counters get when their
    day pattern is left out of the time format."""
    return (clicks.groupBy(second_of_millis(F.unix_millis("ts")).alias("second"),
                           "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def user_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, ad, user): the counters behind the blacklist."""
    return (clicks.groupBy("day", "ad_id", "user_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def blacklist_users(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one UTC day; counts of
    different days or ads never add up."""
    return (user_ad_daily_clicks(clicks).where(F.col("click_count") >= threshold)
            .select("user_id").distinct())


def blacklist_of_messages(messages: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`blacklist_users` of clicks from which replays are not removed yet.

    Replays only add to a user's counts, so counting every row misses nobody and shuffles
    counts, not messages. Only the messages of users found that way are shuffled to drop
    replays and count exactly."""
    suspects = stored(blacklist_users(messages, threshold), "suspects")
    return blacklist_users(messages.join(suspects, "user_id", "left_semi").distinct(), threshold)


def admitted_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                    messages: DataFrame | None = None) -> DataFrame:
    """Clicks of users not on the blacklist; a listed user's clicks are all dropped.

    The blacklist is made and stored when this is called, so that the join is planned for its
    real size: a short list screens clicks before they are shuffled, a long one is joined as any
    large table. ``messages`` may give the same clicks, replays included, with only the message
    key and the columns that the blacklist needs (day, ad_id, user_id)."""
    listed = blacklist_users(clicks, threshold) if messages is None else blacklist_of_messages(messages, threshold)
    return drop_blacklisted(clicks, stored(listed, "blacklist"))


def rank_ads(totals: DataFrame, n: int = 3) -> DataFrame:
    """Per (day, area), the ``n`` ads of (day, area, ad_id, click_count) totals with most
    clicks, ties by ad id; rank 1..n."""
    return (top_n_per_group(totals, ["day", "area"], [F.desc("click_count"), F.asc("ad_id")], n)
            .select("day", "area", "ad_id", "click_count", F.col("rank").cast("int")))


def top_ads_per_area(clicks: DataFrame, n: int = 3) -> DataFrame:
    """Per (day, area), the ``n`` ads with most clicks summed over the area's cities."""
    return rank_ads(clicks.groupBy("day", "area", "ad_id")
                    .agg(F.count(F.lit(1)).alias("click_count")), n)


def top_ads_per_city_ad(clicks: DataFrame, n: int = 3) -> DataFrame:
    """As written: per (day, area), the ``n`` (city, ad) totals with most clicks, so one
    ad can take several places; ties by ad id, then city."""
    totals = ad_click_totals(clicks)
    return (top_n_per_group(totals, ["day", "area"],
                            [F.desc("click_count"), F.asc("ad_id"), F.asc("city")], n)
            .select("day", "area", "city", "ad_id", "click_count", F.col("rank").cast("int")))


def top_ads_json(ranked: DataFrame) -> DataFrame:
    """One row per (day, area): its ranked ads as '[{"<ad>":<count>},...]'."""
    return (ranked.groupBy("day", "area")
            .agg(ranked_pairs_json("rank", "ad_id", "click_count").alias("ads")))


def click_counts_per_bucket(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per epoch-aligned event-time bucket."""
    return (clicks.groupBy(bucket_start_of_millis(F.unix_millis("ts"), bucket_seconds)
                           .alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("click_count")))


def window_starts(t_seconds, window_seconds: int, slide_seconds: int, width_seconds: int):
    """Array of the starts s (multiples of the slide, in epoch seconds) of every window
    [s, s + window) that contains the span [t, t + width); empty if none does."""
    first = F.ceil((t_seconds + F.lit(width_seconds - window_seconds)) / F.lit(slide_seconds))
    last = F.floor(t_seconds / F.lit(slide_seconds))
    starts = F.sequence(first * slide_seconds, last * slide_seconds, F.lit(slide_seconds))
    return F.when(first <= last, starts).otherwise(F.array().cast("array<bigint>"))


def with_window_end(df: DataFrame, window_seconds: int) -> DataFrame:
    return df.select(
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(window_seconds)).alias("window_end"),
        *[c for c in df.columns if c != "_ws"])


def click_trend(clicks: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
                bucket_seconds: int = 10) -> DataFrame:
    """For every window [s, s + window) with s a multiple of the slide, the clicks of each
    event-time bucket inside it. Buckets are counted first and then fanned out to their
    windows, so the fan-out multiplies buckets, not clicks."""
    if bucket_seconds > window_seconds:
        raise ValueError("a bucket must fit in a window")
    buckets = click_counts_per_bucket(clicks, bucket_seconds)
    starts = window_starts(F.unix_seconds("bucket_start"), window_seconds, slide_seconds,
                            bucket_seconds)
    fanned = buckets.select(F.explode(starts).alias("_ws"), "bucket_start", "click_count")
    return with_window_end(fanned, window_seconds)


def click_trend_by_arrival(clicks: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
                           bucket_seconds: int = 10) -> DataFrame:
    """As written: sliding windows follow arrival time while buckets follow event time,
    so a window may hold buckets outside it. Clicks are first counted per (arrival slide,
    event bucket), then each slide is fanned out to its windows and summed."""
    if window_seconds % slide_seconds:
        raise ValueError("the window must be a whole number of slides")
    arrival_slide = F.floor(F.unix_micros("arrival_time") / F.lit(slide_seconds * 1_000_000)) \
        * F.lit(slide_seconds)
    bucket = bucket_start_of_millis(F.unix_millis("ts"), bucket_seconds)
    slides = (clicks.groupBy(arrival_slide.alias("_slide"), bucket.alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("_n")))
    starts = window_starts(F.col("_slide"), window_seconds, slide_seconds, slide_seconds)
    fanned = slides.select(F.explode(starts).alias("_ws"), "bucket_start", "_n")
    summed = fanned.groupBy("_ws", "bucket_start").agg(F.sum("_n").alias("click_count"))
    return with_window_end(summed, window_seconds)


def click_lines(clicks: DataFrame) -> DataFrame:
    """Valid clicks as clean single-space lines, time in epoch milliseconds; parsing a
    line back gives the same click."""
    return clicks.select(format_click_line().alias("value"))


# Jobs over a data root -------------------------------------------------------------

def _clicks(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return parse_clicks(read_ad_click_log(spark, root), columns or CLICK_COLUMNS)


def click_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return click_line_rejects(read_ad_click_log(spark, root))


def parsed_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    return _clicks(spark, root)


def ad_click_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_click_totals(_clicks(spark, root, "day", "area", "city", "ad_id"))


def ad_clicks_per_second_job(spark: SparkSession, root: str) -> DataFrame:
    return ad_clicks_per_second(_clicks(spark, root, "ts", "area", "city", "ad_id"))


def user_ad_daily_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    return user_ad_daily_clicks(_clicks(spark, root, "day", "ad_id", "user_id"))


def blacklist_users_job(spark: SparkSession, root: str) -> DataFrame:
    return blacklist_users(_clicks(spark, root, "day", "ad_id", "user_id"))


def admitted_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    clicks = _clicks(spark, root, "ts", "area", "city", "user_id", "ad_id")
    messages = parse_clicks(read_ad_click_log(spark, root), ["day", "ad_id", "user_id"], dedupe=False)
    return admitted_clicks(clicks, messages=messages).select(
        "kafka_partition", "kafka_offset", "ts", "area", "city", "user_id", "ad_id")


def top_ads_per_area_job(spark: SparkSession, root: str) -> DataFrame:
    return top_ads_per_area(_clicks(spark, root, "day", "area", "ad_id"))


def top_ads_per_city_ad_job(spark: SparkSession, root: str) -> DataFrame:
    return top_ads_per_city_ad(_clicks(spark, root, "day", "area", "city", "ad_id"))


def top_ads_json_job(spark: SparkSession, root: str) -> DataFrame:
    return top_ads_json(top_ads_per_area(_clicks(spark, root, "day", "area", "ad_id")))


def click_counts_per_10s_job(spark: SparkSession, root: str) -> DataFrame:
    return click_counts_per_bucket(_clicks(spark, root, "ts"), 10)


def click_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return click_trend(_clicks(spark, root, "ts"))


def click_trend_by_arrival_job(spark: SparkSession, root: str) -> DataFrame:
    return click_trend_by_arrival(_clicks(spark, root, "ts", "arrival_time"))


def publish_click_lines(clicks: DataFrame, folder: str) -> None:
    """Write valid clicks as clean lines to a text folder, adding files only. For a topic,
    pass :func:`click_lines` to :func:`shopflow.sources.write_kafka_topic`."""
    write_click_lines_text(click_lines(clicks), folder)


def publish_click_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the valid clicks under ``root`` to a fresh text folder under the shared
    checkpoint folder; returns the lines as written."""
    folder = f"{new_run_dir(spark, 'click_lines')}/lines"
    publish_click_lines(_clicks(spark, root, "ts", "area", "city", "user_id", "ad_id"), folder)
    return read_click_lines_text(spark, folder)
