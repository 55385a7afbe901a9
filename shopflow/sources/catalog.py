"""Catalog tables: result tables appended per run and replaced dimension tables.

Result tables are external Parquet tables at a caller-chosen location, registered in the
session catalog, so appends from separate runs and sessions land in one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_external_table(spark: SparkSession, table: str, df: DataFrame, location: str) -> None:
    """Register ``table`` over Parquet files at ``location`` with ``df``'s schema if the
    catalog does not know it yet."""
    if spark.catalog.tableExists(table):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(table)} ({columns}) USING parquet "
              f"LOCATION '{location}'")


def append_to_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append ``df`` to a catalog table, creating it (at ``location`` if given) on first
    use. Columns are matched by position, as ``INSERT INTO`` does."""
    spark = df.sparkSession
    if location is not None:
        ensure_external_table(spark, table, df, location)
    if spark.catalog.tableExists(table):
        df.write.insertInto(table)
    else:
        df.write.mode("append").format("parquet").saveAsTable(table)


def overwrite_table(df: DataFrame, table: str, partition_by: list[str] | None = None,
                    location: str | None = None) -> None:
    """Replace the contents of catalog table ``table`` with ``df`` (a rerun replaces
    rather than appends). The table is created if missing, at ``location`` if given."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def read_catalog_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A catalog table by name, optionally in ``database``; filters and column pruning
    reach its files as for any table scan."""
    return spark.table(f"{database}.{table}" if database else table)


def read_results_of_run(spark: SparkSession, table: str, task_id: str) -> DataFrame:
    """Rows of one run of a result table."""
    return spark.table(table).where(F.col("task_id") == F.lit(task_id))
