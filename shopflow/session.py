"""Session construction and the shared working folder.

Jobs that write intermediate tables, results or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
(HDFS, object store) so that work survives the loss of any executor.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package is written for: UTC day boundaries, adaptive
# execution for runtime re-planning (partition coalescing, skew splits, runtime
# broadcast choice) and Arrow for any pandas hand-off.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``); jobs keep outputs
    and stream state beneath it. Without one, a local session uses the catalog's
    warehouse folder; on a cluster that may be one machine's disk, so it is an error."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/shopflow/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs them nothing, and a table
    that several steps read is computed once. Each call writes to a folder of its own,
    which stays until the storage's expiry rule removes it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
