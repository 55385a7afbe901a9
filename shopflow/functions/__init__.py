"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run
inside whole-stage code generation with no Python per row."""

from shopflow.functions.clicklines import (
    click_field, click_reject_reason, format_click_line, parse_click_columns)
from shopflow.functions.idlists import parse_id_list
from shopflow.functions.jsonlists import ranked_pairs_json
from shopflow.functions.times import (
    bucket_start_of_millis, second_of_millis, strict_date, strict_utc_timestamp,
    utc_day_of_millis, STRICT_DATE_PATTERN, STRICT_TIME_PATTERN)

__all__ = [
    "click_field", "click_reject_reason", "format_click_line", "parse_click_columns",
    "parse_id_list", "ranked_pairs_json", "bucket_start_of_millis", "second_of_millis",
    "strict_date", "strict_utc_timestamp", "utc_day_of_millis", "STRICT_DATE_PATTERN",
    "STRICT_TIME_PATTERN",
]
