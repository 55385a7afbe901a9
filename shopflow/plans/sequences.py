"""Page sequences that many sessions share, with any other pages in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.operators import with_latest
from shopflow.operators.chunks import DEFAULT_ROWS_PER_CHUNK
from shopflow.plans.actions import select_actions
from shopflow.session import stored
from shopflow.sources import read_user_visit_action

# Sessions up to this many actions are one row each.
MOST_VIEWS_PER_ROW = 1_000


def frequent_page_sequences(actions: DataFrame, support: float = 0.05, least: int = 10,
                            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Sequences of two or more pages that at least ``support`` of all sessions and ``least`` sessions
    view in that order, with session_count and support. Actions without a session id are left out.

    Sequences grow by a page per round. Only sequences whose parts without the first and without the
    last page are frequent are tried, and a session is kept only with the frequent ones that it holds.
    An ordinary session is one row with its pages in order, so that a round looks for longer sequences
    where the row is and shuffles nothing but counts. Long sessions keep a row per view, see
    :func:`_grow_long`.
    """
    rows = (select_actions(actions, ["session_id", "page_id", "action_time"], distinct=False)
            .where(F.col("session_id").isNotNull()))
    sizes = rows.groupBy("session_id").agg(F.count("*").alias("_rows"))
    long_ids = stored(sizes.where(F.col("_rows") > min(rows_per_chunk, MOST_VIEWS_PER_ROW)).select("session_id"), "long-sessions")
    # Spread by session first: collecting before that would only make the shuffled rows larger.
    held = stored(rows.join(long_ids, "session_id", "left_anti").repartition("session_id").groupBy("session_id")
                  .agg(F.sort_array(F.collect_set(F.struct("action_time", "seq", "page_id"))).alias("views"))
                  .select(F.array().cast("array<bigint>").alias("pages"), F.col("views.page_id").alias("ahead")), "session-pages")
    n_long = long_ids.count()
    sessions = held.count() + n_long
    views = ends = held_long = None
    if n_long:
        # Places fall with time, so that the next view is the latest one at or before a place.
        views = stored(rows.join(long_ids, "session_id", "left_semi").select(
            F.struct("session_id", "page_id").alias("key"), F.struct((-F.unix_micros("action_time")).alias("time"), (-F.col("seq")).alias("seq")).alias("place"))
            .withColumn("next", F.col("place")), "page-views")
        ends = stored(views.groupBy("key").agg(F.max("place").alias("first"), F.min("place").alias("last")).select("key.*", "first", "last"), "page-ends")
        held_long = ends.select("session_id", F.array("page_id").alias("pages"), F.col("first").alias("place"))

    # A sequence without its first page, without its last, and the last.
    rest, start, end = F.slice("pages", F.lit(2), F.size("pages") - 1), F.slice("pages", F.lit(1), F.size("pages") - 1), F.element_at("pages", -1)
    after = F.slice("ahead", (F.array_position("ahead", F.col("page_id")) + 1).cast("int"), F.size("ahead"))
    tried = found = None
    while True:
        grown = held.select("pages", F.explode(F.array_distinct("ahead")).alias("page_id"))
        if tried is not None:
            grown = grown.join(tried, ["pages", "page_id"], "left_semi")
            if n_long:
                held_long = _grow_long(held_long, tried, views, ends, rows_per_chunk)
        counts = grown.groupBy("pages", "page_id").agg(F.count("*").alias("n")).select(F.concat("pages", F.array("page_id")).alias("pages"), "n")
        if n_long:
            counts = counts.union(held_long.groupBy("pages").agg(F.count("*").alias("n")))
        known = stored(counts.groupBy("pages").agg(F.sum("n").alias("session_count"))
                       .withColumn("support", F.col("session_count") / F.lit(float(sessions or 1)))
                       .where((F.col("support") >= support) & (F.col("session_count") >= least)), "frequent-sequences")
        if tried is not None:
            found = known if found is None else found.union(known)
            if known.isEmpty():
                return found
        # Stored, so that Spark sees how small it is and brings it to the sessions.
        tried = stored(known.select("pages", rest.alias("shared"))
                       .join(known.select(start.alias("shared"), end.alias("page_id")), "shared").select("pages", "page_id"), "tried-sequences")
        held = stored(held.select("pages", "ahead", F.explode(F.array_distinct("ahead")).alias("page_id"))
                      .join(known.select(start.alias("pages"), end.alias("page_id")), ["pages", "page_id"], "left_semi")
                      .select(F.concat("pages", F.array("page_id")).alias("pages"), after.alias("ahead")).where(F.size("ahead") > 0), "sequence-holders")
        if n_long:
            held_long = held_long.join(known, "pages", "left_semi")


def _grow_long(held: DataFrame, tried: DataFrame, views: DataFrame, ends: DataFrame, rows_per_chunk: int) -> DataFrame:
    """The sequences of ``tried`` (pages, page_id) that long sessions hold, and where each is first complete.

    A longer sequence needs the next view of its last page after the place where the shorter one is
    complete: an as-of join per session and page, which cuts very large groups.
    """
    before = F.struct(F.col("place.time").alias("time"), (F.col("place.seq") - 1).alias("seq"))
    # Only pages that the session still has ahead can follow.
    asked = (held.join(tried, "pages").join(ends.select("session_id", "page_id", "last"), ["session_id", "page_id"]).where("last < place")
             .select(F.struct("session_id", "page_id").alias("key"), before.alias("place"), "pages"))
    return stored(with_latest(asked, views, "key", "place", "next", rows_per_chunk).where(F.col("next").isNotNull())
                  .select("key.session_id", F.concat("pages", F.array("key.page_id")).alias("pages"), F.col("next").alias("place")), "long-sequence-holders")


def frequent_page_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_page_sequences(read_user_visit_action(spark, root))
