"""What users do on the site after clicking an ad, from both live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow import schemas
from shopflow.plans.actions import valid_action_rows
from shopflow.plans.ads import MESSAGE_KEY
from shopflow.session import new_run_dir
from shopflow.sources import stream_ad_click_log
from shopflow.streaming.jobs import DEFAULT_TRIGGER, Trigger, valid_clicks

FOLLOWUP_SCHEMA = ("kafka_partition int, kafka_offset bigint, seq bigint, user_id string, ad_id string, "
                   "click_time timestamp, action_time timestamp, page_id bigint")


def click_followups(messages: DataFrame, actions: DataFrame, minutes: int = 30, lateness: str | None = None) -> DataFrame:
    """Every pair of a click and an action of its user at most ``minutes`` after it, as a join of two
    streams (or tables).

    Copies of messages and actions count once. By default a side waits for the other however late
    that is read, so no pair is lost and the state keeps all rows. With a ``lateness``, such as
    "2 hours", rows later than that behind the latest of their stream are dropped, and the state
    keeps only what can still find a partner.

    Rows meet by user and by stretch of ``minutes``: a click asks in its own stretch and in the next.
    So a very active user is spread over tasks.
    """
    clicks = valid_clicks(messages).select(*MESSAGE_KEY, "user_id", "ad_id", F.col("ts").alias("click_time"))
    acted = valid_action_rows(actions, ["seq", "user_id", "action_time", "page_id"])
    if lateness:
        clicks, acted = clicks.withWatermark("click_time", lateness), acted.withWatermark("action_time", lateness)
    clicks = clicks.dropDuplicates([*MESSAGE_KEY, "click_time"])
    acted = acted.dropDuplicates(["seq", "action_time"])

    def stretch(time: str):
        return F.floor(F.unix_seconds(time) / (60 * minutes))
    asked = clicks.withColumn("stretch", F.explode(F.array(stretch("click_time"), stretch("click_time") + 1)))
    found = acted.select("seq", F.col("user_id").cast("string").alias("acting_user"), "action_time", "page_id", stretch("action_time").alias("at"))
    within = F.col("action_time").between(F.col("click_time"), F.col("click_time") + F.expr(f"INTERVAL {minutes} MINUTES"))
    return (asked.join(found, (F.col("user_id") == F.col("acting_user")) & (F.col("stretch") == F.col("at")) & within)
            .select("kafka_partition", "kafka_offset", "seq", "user_id", "ad_id", "click_time", "action_time", "page_id"))


def start_followup_stream(messages: DataFrame, actions: DataFrame, folder: str, checkpoint: str, minutes: int = 30,
                          lateness: str | None = None, trigger: Trigger | None = None) -> StreamingQuery:
    """Append each pair to Parquet files in ``folder`` once, when both sides have been read. Spark's
    checkpoint and the folder's own log make a restart lose and repeat nothing."""
    return (click_followups(messages, actions, minutes, lateness)
            .writeStream.queryName("ad_click_followups").outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", folder)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_followups(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FOLLOWUP_SCHEMA).parquet(folder)


def stream_user_visit_action(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Stream raw actions from Parquet files in ``folder``, optionally only those matching ``glob``."""
    reader = spark.readStream.schema(schemas.USER_VISIT_ACTION)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(folder)


def ad_click_followups_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run both streams over the tables under ``root`` to their end; returns the pairs as written."""
    run = new_run_dir(spark, "ad_click_followups_stream")
    start_followup_stream(stream_ad_click_log(spark, root, glob="ad_click_log.parquet"),
                          stream_user_visit_action(spark, root, glob="user_visit_action.parquet"),
                          f"{run}/pairs", f"{run}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return read_followups(spark, f"{run}/pairs")
