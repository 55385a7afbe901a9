"""Per-group top-n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group of ``keys``, ranked 1..n by ``order`` without gaps.
    ``order`` should end in unique columns so that ties are broken deterministically.
    The filter on ``row_number`` lets Spark insert a group limit before the shuffle, so
    each task forwards at most ``n`` rows per group however large the group is."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= n))
