"""Comma-joined id lists, as the order and payment columns store them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INTEGER_TOKEN = r"^[+-]?[0-9]+\z"


def parse_id_list(text: Column | str) -> Column:
    """Split on commas, trim spaces from each token and drop empty or non-integer tokens,
    keeping order and repeats. A null list stays null; an empty string gives []."""
    text = F.col(text) if isinstance(text, str) else text
    tokens = F.transform(F.split(text, ",", -1), lambda t: F.trim(t))
    kept = F.filter(tokens, lambda t: t.rlike(_INTEGER_TOKEN) & t.try_cast("bigint").isNotNull())
    return F.transform(kept, lambda t: t.cast("bigint"))
