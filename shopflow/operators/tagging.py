"""Run identifiers for appended results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F


def new_task_id() -> str:
    return str(uuid.uuid4())


def with_task_id(df: DataFrame, task_id: str | None = None) -> tuple[DataFrame, str]:
    """Prefix ``df`` with a ``task_id`` column equal on every row of the run. The id is
    fixed once on the driver: a per-row SQL ``uuid()`` would differ between rows."""
    task_id = task_id or new_task_id()
    return df.select(F.lit(task_id).alias("task_id"), "*"), task_id
