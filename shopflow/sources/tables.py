"""Parquet tables: one folder or file per table under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopflow import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read table ``name`` under ``root`` bound to ``schema``; filters and column pruning
    reach the Parquet scan."""
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_user_visit_action(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action", schemas.USER_VISIT_ACTION)


def read_ad_click_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_click_log", schemas.AD_CLICK_LOG)


def read_user_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_info", schemas.USER_INFO)


def read_product_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_info", schemas.PRODUCT_INFO)


def read_city_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_info", schemas.CITY_INFO)


def read_shop_visit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_visit", schemas.SHOP_VISIT)


def read_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_activity", schemas.USER_ACTIVITY)
