"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs them nothing, and a table
    that several steps read is computed once. Each call writes to a folder of its own,
    which stays until the storage's expiry rule removes it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_place(df: DataFrame) -> Column:
    """Rises in the order in which the rows of ``df`` were sorted before they were written.

    Readers take files in any order, but their names begin with the number of the partition that
    they hold. A table that does not come straight from files still has its partitions in order.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    name = F.col("_metadata.file_name")
    return F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name, F.col("_metadata.row_index"))
