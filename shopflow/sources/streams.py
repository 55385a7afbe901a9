"""Streaming sources for the click topic.

The Kafka form needs the Kafka connector on the classpath; the Parquet file form carries
the same columns (value, partition, offset, arrival time) and serves replay, backfill and
tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow import schemas


def stream_ad_click_log(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw click messages from Parquet files in ``folder`` (optionally only files
    matching ``glob``), bound to the declared message schema."""
    reader = spark.readStream.schema(schemas.AD_CLICK_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_messages(records: DataFrame) -> DataFrame:
    """Kafka source records (value, partition, offset, timestamp, ...) in the raw click
    message shape: value as text, kafka_partition, kafka_offset, arrival_time."""
    return records.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_time"))


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a Kafka topic of text messages, in the raw message shape."""
    return kafka_messages(spark.readStream.format("kafka")
                          .option("kafka.bootstrap.servers", bootstrap_servers)
                          .option("subscribe", topic)
                          .option("startingOffsets", starting_offsets)
                          .load())


def write_kafka_topic(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a ``value`` column of text messages to a Kafka topic, from every partition
    in parallel (batch write)."""
    (lines.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
