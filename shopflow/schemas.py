"""Declared schemas for every input and typed intermediate.

Nothing is inferred: each reader binds its input to one of these, so a changed upstream
type fails at read time instead of silently changing results.
"""

from pyspark.sql import types as T

# Raw action log, one row per user action as the loader wrote it.
USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# Typed, deduplicated actions (the ingested actions table).
ACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.LongType())),
    T.StructField("order_product_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
    T.StructField("city_id", T.LongType()),
])

# Raw ad-click messages as read from the click topic.
AD_CLICK_LOG = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])

# Parsed ad clicks.
CLICKS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("day", T.DateType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

# Shop visit log: two whitespace-separated fields per line in its text form.
SHOP_VISIT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("shop", T.StringType()),
])

# Daily activity records: day, user, age; comma-separated in text form.
USER_ACTIVITY = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

# Key column of each dimension table, checked on load.
DIMENSION_KEYS = {"user_info": "user_id", "product_info": "product_id", "city_info": "city_id"}
DIMENSIONS = {"user_info": USER_INFO, "product_info": PRODUCT_INFO, "city_info": CITY_INFO}
