"""Drop copies of rows in the shuffle that a later aggregate needs anyway."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def drop_copies(rows: DataFrame, near: list[str | Column]) -> DataFrame:
    """``rows.distinct()``, with rows that are equal in ``near`` in one task.

    ``distinct`` spreads such rows over all tasks, so an aggregate by some of these columns hardly
    combines anything before its own shuffle. Here each task hands on few partial results.

    Add a stretch of time to ``near``: a session may last forever and hold a large share of all
    rows, but its rows of an hour or a day are bounded by how fast one client acts. Copies are told
    by sorting, which spills, while two hash tables of all rows would have to fit in memory.
    """
    computed = {f"_near_{i}": c for i, c in enumerate(near) if isinstance(c, Column)}
    placed = rows.repartition(*near).select("*", *(c.alias(name) for name, c in computed.items()))
    copies = Window.partitionBy(*placed.columns).orderBy(placed.columns[0])
    return placed.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).select(*rows.columns)
