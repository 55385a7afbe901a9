"""Result tables in a relational database over JDBC.

Writes are batched by the JDBC writer (``batchsize``) from every partition in parallel;
reads push the run filter into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append ``df`` to ``table`` at ``url``."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url=url, table=table, mode="append", properties=props)


def read_jdbc_results(spark: SparkSession, url: str, table: str, task_id: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of one run of a result table; the filter is pushed to the database."""
    return (spark.read.jdbc(url=url, table=table, properties=properties or {})
            .where(F.col("task_id") == F.lit(task_id)))
