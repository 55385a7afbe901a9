"""Dimension tables: users, products and cities, replaced from their sources.

Each table is read with its declared schema and its key checked; only when all three
keys are sound are the catalog tables replaced, so a source with a repeated or missing
key leaves every table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.schemas import DIMENSION_KEYS, DIMENSIONS
from shopflow.sources import overwrite_table, read_table
from shopflow.session import new_run_dir


class DimensionKeyError(ValueError):
    """A dimension source has a null or repeated key."""


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, null keys and distinct keys. One aggregate; the distinct count
    shuffles keys only."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_if(F.col(key).isNull()).alias("null_keys"),
                  F.count_distinct(key).alias("distinct_keys"))


def check_keys(sources: dict[str, tuple[DataFrame, str]]) -> None:
    """Raise :class:`DimensionKeyError` if any table's key column is null or repeats.
    ``sources`` maps a name to (table, key column); all are profiled in one job."""
    profiles = [key_profile(df, key).select(F.lit(name).alias("name"), F.lit(key).alias("key"), "*")
                for name, (df, key) in sources.items()]
    combined = profiles[0]
    for other in profiles[1:]:
        combined = combined.unionByName(other)
    bad = [p for p in combined.collect()
           if p["null_keys"] or p["distinct_keys"] != p["row_count"]]
    if bad:
        raise DimensionKeyError("; ".join(
            f"{p['name']}: {p['row_count']} rows, {p['null_keys']} null keys, "
            f"{p['distinct_keys']} distinct keys in {p['key']}" for p in bad))


def check_key(df: DataFrame, key: str, name: str) -> None:
    """Raise :class:`DimensionKeyError` if ``key`` is null or repeats in ``df``."""
    check_keys({name: (df, key)})


def load_dimension_tables(spark: SparkSession, root: str, database: str | None = None,
                          location_root: str | None = None) -> DataFrame:
    """Replace the user_info, product_info and city_info catalog tables (in ``database``
    if given, at ``location_root/<table>`` if given) from the tables under ``root``.
    Returns, per table, the rows written and the distinct keys, counted on the written
    tables."""
    sources = {name: read_table(spark, root, name, schema) for name, schema in DIMENSIONS.items()}
    # Every key is checked before any table is replaced, so a bad source changes nothing.
    check_keys({name: (source, DIMENSION_KEYS[name]) for name, source in sources.items()})
    written = []
    for name, source in sources.items():
        table = f"{database}.{name}" if database else name
        location = f"{location_root.rstrip('/')}/{name}" if location_root else None
        overwrite_table(source, table, location=location)
        written.append((name, table))
    summaries = [
        spark.table(table).agg(F.lit(name).alias("table_name"),
                               F.count(F.lit(1)).alias("row_count"),
                               F.count_distinct(DIMENSION_KEYS[name]).alias("distinct_keys"))
        for name, table in written]
    result = summaries[0]
    for other in summaries[1:]:
        result = result.unionByName(other)
    return result


def load_dimension_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the dimensions into the current database, at a fresh location under the
    shared checkpoint folder."""
    return load_dimension_tables(spark, root, location_root=new_run_dir(spark, "dimensions"))
