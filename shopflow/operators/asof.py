"""As-of join: the latest earlier value of a key, without pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopflow.operators.chunks import DEFAULT_ROWS_PER_CHUNK, chunk_window, cut_large_groups, with_seams


def with_latest(rows: DataFrame, changes: DataFrame, key: str, time: str, value: str,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add to ``rows`` the ``value`` that ``changes`` (key, time, value) last gave their key at or
    before their time; null if there is none.

    Of changes at the same time the least value holds. Changes whose key, time or value is null
    never match. Both sides are put in one order per key, where each row sees the last change
    before it, so the work grows with the rows, not with pairs. Keys above ``rows_per_chunk`` rows
    are cut, and each chunk starts with the change in force; results don't change.
    """
    known = (changes.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(value).isNotNull())
             .groupBy(key, time).agg(F.min(value).alias("_value")).withColumn("_asks", F.lit(False)))
    asked = rows.select(key, time, F.lit(True).alias("_asks"), F.struct(*rows.columns).alias("_row"))
    order = [time, "_asks"]
    events, cut = cut_large_groups(known.unionByName(asked, allowMissingColumns=True), key, order, rows_per_chunk)
    seams = None
    if cut is not None:
        latest = F.max(F.when(~F.col("_asks"), F.struct(time, "_value")))
        earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        seams = (cut.groupBy(key, "_chunk").agg(latest.alias("_latest"))
                 .withColumn("_latest", F.max("_latest").over(earlier)).where(F.col("_latest").isNotNull())
                 .select(key, "_chunk", "_latest.*", F.lit(False).alias("_asks")))
    last = F.last("_value", ignorenulls=True).over(chunk_window(key, order))
    return with_seams(events, seams).withColumn("_last", last).where("_asks").select("_row.*", F.col("_last").alias(value))
