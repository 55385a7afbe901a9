"""The action log: validation, deduplication, typing, classification and ingestion.

A valid action has an action time of exactly 'yyyy-MM-dd HH:mm:ss' naming a real UTC
time. Rows sharing ``seq`` are copies loaded twice; one is kept. Every analysis of the
action log starts from :func:`select_actions`, which selects only the columns it is asked
for (so a deduplicating shuffle carries nothing else) and accepts either the raw log or
the ingested actions table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopflow.functions import parse_id_list, strict_utc_timestamp
from shopflow.operators import drop_copies, in_date_range, string_time_range
from shopflow.session import new_run_dir
from shopflow.sources import overwrite_table, read_user_visit_action

def _kind() -> Column:
    """One kind per action: a click wins over an order list, an order over a payment."""
    return (F.when(F.col("click_category_id") != F.lit(-1), F.lit("click"))
            .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
            .otherwise(F.lit("none")))


def _category_ids() -> Column:
    return (F.when(F.col("click_category_id") != F.lit(-1), F.array(F.col("click_category_id")))
            .when(F.col("order_category_ids").isNotNull(), parse_id_list("order_category_ids"))
            .when(F.col("pay_category_ids").isNotNull(), parse_id_list("pay_category_ids")))


def _typed_columns() -> dict[str, Column]:
    """Typed form of each output column, computed from the raw columns."""
    parsed = strict_utc_timestamp("action_time")
    return {
        "seq": F.col("seq"),
        "date": F.to_date(F.substring(F.col("action_time"), 1, 10)),
        "user_id": F.col("user_id"),
        "session_id": F.col("session_id"),
        "page_id": F.col("page_id"),
        "action_time": parsed,
        "search_keyword": F.col("search_keyword"),
        "click_category_id": F.nullif(F.col("click_category_id"), F.lit(-1)),
        "click_product_id": F.nullif(F.col("click_product_id"), F.lit(-1)),
        "order_category_ids": parse_id_list("order_category_ids"),
        "order_product_ids": parse_id_list("order_product_ids"),
        "pay_category_ids": parse_id_list("pay_category_ids"),
        "pay_product_ids": parse_id_list("pay_product_ids"),
        "city_id": F.col("city_id"),
        "kind": _kind(),
        "category_ids": _category_ids(),
    }


ACTION_COLUMNS = ("seq", "date", "user_id", "session_id", "page_id", "action_time",
                  "search_keyword", "click_category_id", "click_product_id",
                  "order_category_ids", "order_product_ids", "pay_category_ids",
                  "pay_product_ids", "city_id")


def valid_action_rows(raw: DataFrame, columns: list[str] | tuple[str, ...] = ACTION_COLUMNS,
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with a valid action time and the requested typed ``columns`` (``seq`` is
    always included), copies not yet removed. ``start``/``end`` keep UTC days in
    [start, end], compared on the raw text: exact for valid times, and unlike a parsed
    value it reaches the Parquet scan and prunes row groups."""
    typed = _typed_columns()
    wanted = ["seq"] + [c for c in columns if c != "seq"]
    rows = raw
    if start is not None or end is not None:
        rows = rows.where(string_time_range("action_time", start, end))
    selected = rows.select(*[typed[c].alias(c) for c in wanted],
                           strict_utc_timestamp("action_time").alias("_t"))
    return selected.where(F.col("_t").isNotNull()).drop("_t")


def valid_actions(raw: DataFrame, columns: list[str] | tuple[str, ...] = ACTION_COLUMNS,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Valid actions, one per ``seq``: :func:`valid_action_rows` without the copies.

    Rows sharing ``seq`` are whole copies, so removing repeated rows of the selected
    columns keeps exactly one per ``seq``. Written as ``distinct`` rather than a per-key
    "first" it plans as a hash aggregate combined map-side (no sort), and its grouping
    columns cannot be pruned apart, so jobs that read the same selection twice share
    one shuffle."""
    return valid_action_rows(raw, columns, start, end).distinct()


def is_ingested(actions: DataFrame) -> bool:
    """Whether ``actions`` is the ingested actions table (typed, one row per ``seq``,
    partitioned by date) rather than the raw log."""
    return dict(actions.dtypes).get("action_time") == "timestamp"


def _ingested_columns() -> dict[str, Column]:
    """The derived columns over the ingested table, where a non-click has a null click
    category and lists are already parsed."""
    click = F.col("click_category_id").isNotNull()
    kind = (F.when(click, F.lit("click"))
            .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
            .otherwise(F.lit("none")))
    ids = (F.when(click, F.array(F.col("click_category_id")))
           .when(F.col("order_category_ids").isNotNull(), F.col("order_category_ids"))
           .when(F.col("pay_category_ids").isNotNull(), F.col("pay_category_ids")))
    return {**{c: F.col(c) for c in ACTION_COLUMNS}, "kind": kind, "category_ids": ids}


def select_actions(actions: DataFrame, columns: list[str] | tuple[str, ...],
                   start: str | None = None, end: str | None = None,
                   distinct: bool = True, near: list[str | Column] | None = None) -> DataFrame:
    """Valid actions with the requested typed ``columns`` (``seq`` included), from either
    the raw log or the ingested actions table.

    From the raw log this parses, validates and (with ``distinct``) removes copies, one
    shuffle per call. The ingested table is already all three, so it needs no shuffle,
    and its date partitions are pruned by ``start``/``end``: ingest once, then analyse
    many times.

    Name in ``near`` what an aggregate that follows groups by, to make its shuffle smaller
    (see :func:`shopflow.operators.drop_copies`)."""
    if not is_ingested(actions):
        rows = valid_action_rows(actions, columns, start, end)
        if distinct and near:
            return drop_copies(rows, near)
        return rows.distinct() if distinct else rows
    derived = _ingested_columns()
    wanted = ["seq"] + [c for c in columns if c != "seq"]
    return in_date_range(actions, "date", start, end).select(
        *[derived[c].alias(c) for c in wanted])


def action_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose action time fails, one per ``seq``, with the raw text and a reason:
    'null_time' for a null, 'bad_time' for anything not a real 'yyyy-MM-dd HH:mm:ss'."""
    reason = (F.when(F.col("action_time").isNull(), F.lit("null_time"))
              .when(strict_utc_timestamp("action_time").isNull(), F.lit("bad_time")))
    return (raw.select("seq", "action_time", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def classify_actions(raw: DataFrame) -> DataFrame:
    """Each valid action's kind and the category ids it concerns (null for 'none')."""
    return select_actions(raw, ["seq", "kind", "category_ids"])


def category_action_events(raw: DataFrame, extra: tuple[str, ...] = (
        "session_id", "user_id", "action_time")) -> DataFrame:
    """One row per category event: each click, and each element of an order or payment
    category list (repeats give repeated rows), with its 1-based position."""
    actions = select_actions(raw, ["seq", "kind", "category_ids", *extra])
    return (actions.where(F.col("kind") != F.lit("none"))
            .select("seq", F.posexplode("category_ids").alias("_pos", "category_id"), "kind", *extra)
            .select("seq", (F.col("_pos") + 1).cast("int").alias("pos"), "kind", "category_id", *extra))


def ingest_actions(raw: DataFrame, table: str, rejects_table: str,
                   location: str | None = None, rejects_location: str | None = None) -> DataFrame:
    """Write the typed actions table partitioned by date and quarantine rejected rows with
    their reason. Both tables are replaced, so a rerun does not append twice. Returns the
    written actions table."""
    spark = raw.sparkSession
    # Rows leave the deduplicating shuffle spread over every task; rebalancing on the
    # date lets each task write few date folders (not tasks x dates small files) while
    # adaptive execution still splits a large day across tasks.
    typed = valid_actions(raw).hint("rebalance", "date")
    overwrite_table(typed, table, partition_by=["date"], location=location)
    overwrite_table(action_rejects(raw), rejects_table, location=rejects_location)
    return spark.table(table).select(*ACTION_COLUMNS)


# Jobs over a data root -------------------------------------------------------------

def valid_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return valid_actions(read_user_visit_action(spark, root))


def action_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return action_rejects(read_user_visit_action(spark, root))


def classify_actions_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_actions(read_user_visit_action(spark, root))


def category_action_events_job(spark: SparkSession, root: str) -> DataFrame:
    return category_action_events(read_user_visit_action(spark, root))


def ingest_user_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into the ``actions`` and ``action_rejects`` catalog tables, kept in a fresh
    folder under the shared checkpoint folder."""
    run = new_run_dir(spark, "ingest_actions")
    return ingest_actions(read_user_visit_action(spark, root), "actions", "action_rejects",
                          location=f"{run}/actions", rejects_location=f"{run}/action_rejects")
