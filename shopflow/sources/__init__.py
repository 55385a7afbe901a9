"""Readers and writers. Every reader binds a declared schema; nothing is inferred."""

from shopflow.sources.tables import (
    read_ad_click_log, read_city_info, read_product_info, read_shop_visit, read_table,
    read_user_activity, read_user_info, read_user_visit_action, table_path)
from shopflow.sources.text import (
    read_activity_text, read_click_lines_text, read_shop_visits_text, write_click_lines_text)
from shopflow.sources.catalog import (
    append_to_table, ensure_external_table, overwrite_table, read_catalog_table,
    read_results_of_run)
from shopflow.sources.jdbc import append_jdbc, read_jdbc_results
from shopflow.sources.streams import (
    kafka_messages, stream_ad_click_log, stream_kafka_topic, write_kafka_topic)

__all__ = [
    "read_ad_click_log", "read_city_info", "read_product_info", "read_shop_visit",
    "read_table", "read_user_activity", "read_user_info", "read_user_visit_action",
    "table_path", "read_activity_text", "read_click_lines_text", "read_shop_visits_text",
    "write_click_lines_text", "append_to_table", "ensure_external_table", "overwrite_table",
    "read_catalog_table", "read_results_of_run", "append_jdbc", "read_jdbc_results", "stream_ad_click_log",
    "kafka_messages", "stream_kafka_topic", "write_kafka_topic",
]
