"""JSON encoding of ranked lists, as the dashboard store serves them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def ranked_pairs_json(rank: str, key: str, count: str) -> Column:
    """Aggregate expression: the group's rows as '[{"<key>":<count>},...]' in rank order,
    one single-member object per row and no spaces. Keys are JSON strings, counts integers.
    Each object is its own map, so a key repeated at two ranks is kept twice."""
    ranked = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(key).alias("k"),
                                                  F.col(count).alias("n"))))
    return F.to_json(F.transform(ranked, lambda x: F.create_map(x["k"], x["n"])))
