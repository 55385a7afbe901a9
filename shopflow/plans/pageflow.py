"""Page views, page-to-page transitions within sessions, and conversion along a flow.

Every action, of any kind, is a view of its page. Within a session, actions are ordered
by action time, then ``seq``; a transition a -> b is an action on page b directly after
one on page a. Transitions are taken before any page filter, so a visit to another page
in between breaks a step.

All three measures come from one aggregate over (page, next page) pairs, whose size is
bounded by the square of the number of pages; the session ordering is the only large
shuffle, and it is protected against very long sessions
(:func:`shopflow.operators.session_transitions`). Functions taking ``raw`` accept the raw
action log or the ingested actions table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopflow.operators import session_transitions
from shopflow.operators.chunks import DEFAULT_ROWS_PER_CHUNK
from shopflow.plans.actions import select_actions
from shopflow.sources import read_user_visit_action

_STEP_COLUMNS = ["session_id", "page_id", "action_time"]


def page_step_counts(raw: DataFrame, start: str | None = None, end: str | None = None,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """(from_page, to_page, n): how often each page is followed by each page within a
    session; ``to_page`` null counts session ends. Summing ``n`` per ``from_page`` gives
    its views."""
    rows = select_actions(raw, _STEP_COLUMNS, start=start, end=end, distinct=False)
    steps = session_transitions(rows, rows_per_chunk=rows_per_chunk)
    return (steps.groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("n")))


def page_view_counts(raw: DataFrame) -> DataFrame:
    """Views per page over all valid actions."""
    return (select_actions(raw, ["page_id"]).groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("views")))


def session_page_transitions(raw: DataFrame,
                             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Every directly consecutive page pair within sessions, counted."""
    counts = page_step_counts(raw, rows_per_chunk=rows_per_chunk)
    return (counts.where(F.col("to_page").isNotNull())
            .select("from_page", "to_page", F.col("n").alias("transitions")))


def _with_rates(counts: DataFrame) -> DataFrame:
    views = F.sum("n").over(Window.partitionBy("from_page"))
    return (counts.withColumn("views", views)
            .where(F.col("to_page").isNotNull())
            .select("from_page", "to_page", F.col("n").alias("transitions"), "views",
                    F.try_divide(F.col("n").cast("double"), F.col("views")).alias("rate")))


def page_transition_rates(raw: DataFrame,
                          rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For every page pair with a transition, the share of the first page's views that
    are directly followed by the second."""
    return _with_rates(page_step_counts(raw, rows_per_chunk=rows_per_chunk))


def page_flow_conversion(raw: DataFrame, flow: list[int], start: str | None = None,
                         end: str | None = None,
                         rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """For each adjacent step (a, b) of ``flow``: a -> b transitions among valid actions of
    UTC days [start, end], views of a in that range (session-ending ones included) and
    their ratio. A step never taken gives no row."""
    if len(flow) < 2:
        raise ValueError("a flow needs at least two pages")
    steps = list(zip(flow[:-1], flow[1:]))
    spark = raw.sparkSession
    wanted = F.broadcast(spark.createDataFrame(steps, "from_page bigint, to_page bigint"))
    counts = page_step_counts(raw, start, end, rows_per_chunk)
    rates = _with_rates(counts.where(F.col("from_page").isin(list(flow[:-1]))))
    return rates.join(wanted, ["from_page", "to_page"], "left_semi")


# Jobs over a data root -------------------------------------------------------------

# The flow and month the conversion report is run for.
REPORT_FLOW = [1, 2, 3, 4, 5, 6, 7]
REPORT_START, REPORT_END = "2025-03-01", "2025-03-31"


def page_view_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return page_view_counts(read_user_visit_action(spark, root))


def session_page_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return session_page_transitions(read_user_visit_action(spark, root))


def page_transition_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return page_transition_rates(read_user_visit_action(spark, root))


def page_flow_conversion_report_job(spark: SparkSession, root: str) -> DataFrame:
    return page_flow_conversion(read_user_visit_action(spark, root), REPORT_FLOW,
                                REPORT_START, REPORT_END)
