"""The raw archive: every landed response once, partitioned by load day.

Later loads read only their day's partition. A rerun, or a rerun after a
stop, adds nothing twice: files already archived are found by ``page_uid``
(reading only that column) and skipped, and copies of one file are identical,
so one of them is kept. Both are found on the ids alone: only the bodies of
files that landed more than once are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobvault.session import save_table
from jobvault.sources.landing import LANDING_COLUMNS

ARCHIVE_COLUMNS = LANDING_COLUMNS

#: Most file ids sent to every executor; beyond it the pages are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _having(pages: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("page_uid").alias("uid"))
    few = ids.count() <= BROADCAST_IDS
    return pages.join(F.broadcast(ids) if few else ids, F.col("page_uid").eqNullSafe(F.col("uid")), how)


def write_archive(pages: DataFrame, target: str) -> None:
    """Append the files not yet archived, one row per page_uid, partitioned by load_day."""
    spark = pages.sparkSession
    pages = pages.select(*ARCHIVE_COLUMNS)
    landed = pages.groupBy("page_uid").agg(F.count("*").alias("n"))
    if _exists(spark, target):
        stored = spark.read.parquet(target).select(F.col("page_uid").alias("uid")).distinct()
        seen = landed.join(stored, F.col("page_uid").eqNullSafe(F.col("uid")), "left_semi")
        pages = _having(pages, save_table(seen, "archived-pages"), "left_anti")
    repeated = save_table(landed.where("n > 1"), "repeated-pages")
    new = _having(pages, repeated, "left_anti").union(_having(pages, repeated, "left_semi").dropDuplicates(["page_uid"]))
    new.write.mode("append").partitionBy("load_day").parquet(target)


def read_archive(spark: SparkSession, target: str, load_day=None) -> DataFrame:
    """The archive, or one day of it (partition pruned)."""
    df = spark.read.parquet(target)
    if load_day is not None:
        df = df.where(F.col("load_day") == F.lit(load_day).cast("date"))
    return df.select(*ARCHIVE_COLUMNS)
