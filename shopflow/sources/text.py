"""Delimited text logs: shop visits, activity records and click lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow import schemas


def read_shop_visits_text(spark: SparkSession, path: str) -> DataFrame:
    """Space-delimited visit lines 'user shop', no header."""
    return (spark.read.schema(schemas.SHOP_VISIT)
            .option("sep", " ").option("header", "false").option("mode", "PERMISSIVE")
            .csv(path))


def read_activity_text(spark: SparkSession, path: str) -> DataFrame:
    """Comma-delimited activity lines 'day,user,age', no header. Days stay text so that
    malformed ones can be screened by the jobs rather than nulled by the reader."""
    return (spark.read.schema(schemas.USER_ACTIVITY)
            .option("header", "false").option("mode", "PERMISSIVE")
            .csv(path))


def read_click_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """Click lines from text files, one message per line, as a ``value`` column. Only a line
    feed ends a line, so a carriage return within a field survives."""
    return spark.read.text(path, lineSep="\n")


def write_click_lines_text(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column of click lines as text files, adding new files only."""
    lines.select(F.col("value")).write.mode("append").text(path, lineSep="\n")
