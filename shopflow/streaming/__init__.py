"""Structured Streaming jobs over the click topic and their exactly-once stores."""

from shopflow.streaming.store import BatchStore
from shopflow.streaming.jobs import (
    read_blacklist, read_daily_totals, read_increment_totals, read_ingested_clicks, read_screening,
    read_top_ads, read_trend, read_watermarked_daily_totals,
    start_blacklist_stream, start_click_ingest, start_daily_totals_stream,
    start_increment_stream, start_screening_stream, start_top_ads_stream,
    start_trend_stream, start_watermarked_daily_totals_stream)

__all__ = [
    "BatchStore", "read_blacklist", "read_daily_totals",
    "read_increment_totals", "read_ingested_clicks", "read_screening", "read_top_ads", "read_trend",
    "read_watermarked_daily_totals", "start_blacklist_stream", "start_click_ingest",
    "start_daily_totals_stream", "start_increment_stream", "start_screening_stream",
    "start_top_ads_stream", "start_trend_stream", "start_watermarked_daily_totals_stream",
]
