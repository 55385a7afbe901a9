"""Tables that streams keep from ``foreachBatch``, exact whatever is run again.

A micro-batch can run twice with the same id: after a failure between writing its output and
committing its offsets, the engine replays it on restart. So each batch is a partition of its own,
which Spark overwrites: a replay writes the same rows in the same place.

A table has a meaning that resolves its rows into a view: ``latest`` (the last value per key, an
upsert), ``sum`` (counters: the sum of increments per key), ``set`` (distinct members) or ``log``
(all rows as they came).

Every ``merge_every`` batches, an ordinary job writes the view so far as the base that later
batches add to. A reader needs one base and the batches after it, however long a stream runs.
Nothing else reads older folders; the storage's expiry rules may remove them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

MODES = ("latest", "sum", "set", "log")


class BatchStore:
    """A table at ``root`` holding rows of ``schema``, resolved by ``mode`` over ``keys`` (the
    other columns are values). It belongs to one query."""

    def __init__(self, root: str, schema: T.StructType, keys: tuple[str, ...] = (),
                 mode: str = "latest", partition_by: tuple[str, ...] = (), merge_every: int = 500):
        if mode not in MODES:
            raise ValueError(f"mode is one of {MODES}")
        if merge_every < 1:
            raise ValueError("merge_every is 1 or more")
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys) or tuple(schema.fieldNames())
        self.mode = mode
        self.partition_by = tuple(partition_by)
        self.merge_every = merge_every

    @property
    def values(self) -> list[str]:
        return [c for c in self.schema.fieldNames() if c not in self.keys]

    @staticmethod
    def _names(spark: SparkSession, folder: str, column: str) -> list[str]:
        """The values of a partition column in ``folder``."""
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]

    # Writing ---------------------------------------------------------------------------

    def _overwrite(self, df: DataFrame, batch_id: int, folder: str) -> None:
        rows = df.select(F.lit(batch_id).cast("long").alias("batch_id"), *[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.partition_by:
            # About one file per partition value per batch, not one per task and value.
            rows = rows.hint("rebalance", *self.partition_by)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *self.partition_by).parquet(folder))

    def write(self, df: DataFrame, batch_id: int, writer: str | None = None) -> None:
        """Apply ``df`` as batch ``batch_id`` of the query ``writer``; again, if it is a replay."""
        spark, writer = df.sparkSession, writer or "none"
        if [q for q in self._names(spark, self.root, "query") if q != writer]:
            # Its batch ids start again, so its batches would take the places of others.
            raise ValueError(f"{self.root} belongs to another query; restart that one from its "
                             "checkpoint, or give this one a store of its own")
        since = batch_id // self.merge_every
        if since and batch_id % self.merge_every == 0:
            self._overwrite(self.view(spark, batch_id), batch_id - 1, f"{self.root}/query={writer}/base/since={since}")
        self._overwrite(df, batch_id, f"{self.root}/query={writer}/batches/since={since}")

    # Reading ---------------------------------------------------------------------------

    def _resolved(self, rows: DataFrame) -> DataFrame:
        if self.mode in ("set", "log"):
            members = rows.select(*self.schema.fieldNames())
            return members.distinct() if self.mode == "set" else members
        if self.mode == "sum":
            return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])
        last = F.max_by(F.struct(*self.values), F.col("batch_id")).alias("_last")
        return (rows.groupBy(*self.keys).agg(last)
                .select(*self.keys, *[F.col(f"_last.{v}").alias(v) for v in self.values]))

    def folders(self, spark: SparkSession, before_batch: int | None = None) -> list[str]:
        """The folders that a view as of the batches below ``before_batch`` reads."""
        found = []
        for query in self._names(spark, self.root, "query"):
            home = f"{self.root}/query={query}"
            # Batches follow their base, so one that has batches is complete.
            begun = [int(n) for n in self._names(spark, f"{home}/batches", "since")]
            since = max((n for n in begun if before_batch is None or n * self.merge_every < before_batch), default=None)
            if since is None:
                continue
            found.append(f"{home}/batches/since={since}")
            if self._names(spark, f"{home}/base/since={since}", "batch_id"):
                found.append(f"{home}/base/since={since}")
        return found

    def view(self, spark: SparkSession, before_batch: int | None = None,
             where: Column | None = None) -> DataFrame:
        """The store's content as of the batches below ``before_batch`` (all if None), of the
        rows that ``where`` keeps, a condition on keys."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        rows = None
        for folder in self.folders(spark, before_batch):
            part = spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
            rows = part if rows is None else rows.union(part)
        if rows is None:
            rows = spark.createDataFrame([], schema)
        if before_batch is not None:
            rows = rows.where(F.col("batch_id") < before_batch)
        return self._resolved(rows if where is None else rows.where(where))


def restrict_to(df: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` occur in ``touched`` (a micro-batch's keys)."""
    return df.join(touched.select(*keys).distinct(), keys, "left_semi")
