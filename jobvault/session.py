"""Session settings and the shared folder used to cut lineage and publish state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on; a cluster may override sizes but should keep the semantics.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[8]", shuffle_partitions: int = 8, app: str = "jobvault", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own builder."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set. In local mode the driver is the only executor,
    so a fresh temporary folder of its own does as well.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        d = tempfile.mkdtemp(prefix="jobvault-")
        sc.setCheckpointDir(d)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(d, "rdd-checkpoints"))
    return d


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    This cuts the lineage: later steps survive lost executors without redoing
    earlier ones, and read only the columns they need.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
