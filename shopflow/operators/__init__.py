"""Reusable DataFrame operators, each a composition of built-in Spark operators."""

from shopflow.operators.asof import with_latest
from shopflow.operators.copies import drop_copies
from shopflow.operators.filters import drop_blacklisted, in_date_range, string_time_range
from shopflow.operators.ranking import top_n_per_group
from shopflow.operators.days import next_active_day
from shopflow.operators.tagging import new_task_id, with_task_id

__all__ = [
    "drop_blacklisted", "in_date_range", "string_time_range", "top_n_per_group",
    "next_active_day", "new_task_id", "with_task_id",
    "with_latest", "drop_copies",
]
