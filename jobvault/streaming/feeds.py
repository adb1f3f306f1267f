"""Structured Streaming over landed pages: stage ingest, fetch monitor, live demand, vault feed.

Landed files are read with the file source in arrival order. Every sink is a
``foreachBatch`` that is safe to replay: a micro-batch that is processed again
after a restart (its offsets were logged but its commit was not) subtracts the
rows already stored, so nothing is lost or counted twice, and no state store
has to remember every row ever seen. Checkpoints live under the shared folder.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobvault.operators import ingest, reports
from jobvault.operators import settings as settings_ops
from jobvault.plans.history import History
from jobvault.plans.warehouse import Warehouse, _FS
from jobvault.schemas import DAY_STAGE_SCHEMA, RESULT_PAGES_SCHEMA, STAGE_COLUMNS
from jobvault.sources.landing import with_parsed

STAGE_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DAY_STAGE_SCHEMA.fields)
#: Rows that a scan of landed files holds at once for each task. A body may have hundreds of
#: kilobytes, so the thousands of rows that suit narrow tables would fill the memory.
PAGES_AT_ONCE = 128
LATENESS_DAYS = 4  # fetches land up to three days after their load day


def stream_path(path: str) -> str:
    """The file source reads folders or globs; a single landed file is addressed by a glob."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_landing_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages as a stream; a micro-batch takes every file that has landed since the last one.

    Most of a micro-batch's time does not depend on its size, so a backlog of
    many small files costs no more than one large file.
    """
    return spark.readStream.schema(RESULT_PAGES_SCHEMA).parquet(stream_path(path))


def _exists(spark: SparkSession, path: str) -> bool:
    return _FS(spark, path).exists(path)


class StageSink:
    """Appends each micro-batch's stage rows to a table partitioned by load day.

    ``first_day`` is the first load day of the schedule: its look-back window
    is 30 days, every later day's one day.
    """

    def __init__(self, spark: SparkSession, root: str, first_day: dt.date):
        self.spark = spark
        self.root = root
        self.first_day = first_day
        self.stage_path = os.path.join(root, "stage")
        self.quarantine_path = os.path.join(root, "quarantine")

    def read(self) -> DataFrame:
        if not _exists(self.spark, self.stage_path):
            return self.spark.createDataFrame([], STAGE_DDL)
        return self.spark.read.parquet(self.stage_path).select("load_day", *STAGE_COLUMNS)

    def _stage_rows(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        flat = ingest._flat_rows(pages)
        days = ingest.lookback_days(F.col("load_day"), F.lit(self.first_day).cast("date"))
        flat = flat.withColumn("matched", ingest.rules.search_match(F.col("vacancy_name"))).withColumn(
            "inside", ingest.inside_window(F.col("published_at"), F.col("load_day"), days)
        )
        keep = flat.where(F.col("matched") & F.col("inside"))
        bad_ids = keep.where(F.col("id").isNull()).select(
            "page_uid", F.col("item_pos").cast("long").alias("item_pos"), F.lit("id_not_numeric").alias("reason")
        )
        rows = keep.where(F.col("id").isNotNull()).select("load_day", *STAGE_COLUMNS).distinct()
        bad_pages = with_parsed(pages).where(F.col("reason").isNotNull()).select(
            "page_uid", F.lit(None).cast("long").alias("item_pos"), "reason"
        )
        return rows, bad_pages.unionByName(bad_ids).distinct()

    def process(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's stage rows that are not stored yet.

        Returns all stage rows of the batch, stored before or not, so that
        follow-up work cut short by a stop is done when the batch is replayed.
        They are cached; the caller releases them.
        """
        rows, bad = self._stage_rows(pages)
        rows = rows.cache()
        days = [r["load_day"] for r in rows.select("load_day").distinct().collect()]
        existing = self.read().where(F.col("load_day").isin(days)) if days else None
        new = rows if existing is None else rows.subtract(existing)
        # Days gathered, large ones over several tasks: otherwise every task writes a small file for every day.
        new.hint("rebalance", F.col("load_day")).write.mode("append").partitionBy("load_day").parquet(self.stage_path)
        if _exists(self.spark, self.quarantine_path):
            bad = bad.subtract(self.spark.read.parquet(self.quarantine_path))
        bad.write.mode("append").parquet(self.quarantine_path)
        return rows


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    size = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(size)
    # Landed files are scanned with the settings that this session has at the time.
    spark.conf.set(size, str(min(int(before), PAGES_AT_ONCE)))
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        spark.conf.set(size, before)


def stage_ingest(spark: SparkSession, source: str, root: str, first_day: dt.date) -> DataFrame:
    """Run the ingest stream until the landed files are exhausted; returns the stage table."""
    sink = StageSink(spark, root, first_day)
    stream = read_landing_stream(spark, source)
    _run(spark, stream.writeStream.foreachBatch(lambda df, i: sink.process(df, i).unpersist()), os.path.join(root, "_checkpoint_stage"))
    return sink.read()


def fetch_monitor(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Fetches per hour of arrival and status, each landed file counted once.

    Each micro-batch stores the files that no earlier one held, without their
    bodies, and their counts, both in folders of its own. A batch that is replayed
    writes the same folders again, nothing arriving late is dropped, and the
    counts of all batches add up to the result. So a batch costs one join on the
    file ids, and no state has to hold every file ever seen.
    """
    fetches, counts = os.path.join(root, "fetches"), os.path.join(root, "fetch_monitor")
    s = read_landing_stream(spark, source).select(
        "page_uid", "fetched_at", "http_status", F.coalesce(F.octet_length("body"), F.lit(0)).alias("bytes")
    )

    def process(df: DataFrame, batch_id: int) -> None:
        new = df.dropDuplicates(["page_uid"])
        if _exists(spark, fetches):
            stored = spark.read.schema("page_uid bigint, batch bigint").parquet(fetches)
            stored = stored.where(F.col("batch") < batch_id).select(F.col("page_uid").alias("uid"))
            new = new.join(stored, F.col("page_uid").eqNullSafe(F.col("uid")), "left_anti")
        own = os.path.join(fetches, f"batch={batch_id}")
        new.write.mode("overwrite").parquet(own)
        counted = spark.read.schema(df.schema).parquet(own).groupBy(F.window("fetched_at", "1 hour"), "http_status")
        counted = counted.agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("long").alias("bytes"))
        counted = counted.select(F.col("window.start").alias("window_start"), "http_status", "files", "bytes")
        counted.write.mode("overwrite").parquet(os.path.join(counts, f"batch={batch_id}"))

    _run(spark, s.writeStream.foreachBatch(process), os.path.join(root, "_checkpoint_monitor"))
    per_batch = spark.read.schema("window_start timestamp, http_status int, files bigint, bytes bigint").parquet(counts)
    return per_batch.groupBy("window_start", "http_status").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))


def daily_demand(spark: SparkSession, source: str, root: str, first_day: dt.date) -> DataFrame:
    """Daily per-role counts kept current as pages land; late pages update their own day.

    After each micro-batch only the affected days are recomputed: the batch's
    own days, and for each of its ids the next day with that id, which may have
    been its first day so far. Both follow from the batch and the stored stage
    rows alone, and those days' partitions are overwritten. So a batch replayed
    after a stop at any point ends in the same table.
    """
    sink = StageSink(spark, root, first_day)
    target = os.path.join(root, "daily_demand")

    def process(pages: DataFrame, batch_id: int) -> None:
        rows = sink.process(pages, batch_id)
        seen = rows.select("id", F.col("load_day").alias("seen")).distinct()
        later = sink.read().select("id", "load_day").join(seen, "id").where("load_day > seen")
        later = later.groupBy("id", "seen").agg(F.min("load_day").alias("load_day"))
        affected = rows.select("load_day").union(later.select("load_day")).distinct()
        days = [r["load_day"] for r in affected.collect()]
        rows.unpersist()
        if not days:
            return
        demand = reports.daily_demand_by_role(sink.read()).where(F.col("load_day").isin(days))
        demand.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(target)

    stream = read_landing_stream(spark, source)
    _run(spark, stream.writeStream.foreachBatch(process), os.path.join(root, "_checkpoint_demand"))
    if not _exists(spark, target):
        return spark.createDataFrame([], "load_day date, type string, vacancies bigint, new_vacancies bigint, open_vacancies bigint")
    return spark.read.parquet(target).select("load_day", "type", "vacancies", "new_vacancies", "open_vacancies")


class VaultFeed:
    """Applies load days to a warehouse as soon as the stream shows them complete.

    A day is complete once a fetch arrives more than ``lateness_days`` after
    it, or when the landed files are exhausted. While the warehouse is empty,
    a run of complete days is computed in one pass; afterwards each newly
    complete day is loaded on its own, in order. Pages that land after their day
    was published are noted, and the end of the run publishes a new version of
    all days with them.
    """

    def __init__(self, spark: SparkSession, root: str, first_day: dt.date, initial_settings: DataFrame, source_label: str):
        self.spark = spark
        self.sink = StageSink(spark, root, first_day)
        self.wh = Warehouse(spark, os.path.join(root, "vault"), source_label)
        self.first_day = first_day
        self.init = initial_settings
        self.progress = os.path.join(root, "progress.json")
        self.late = os.path.join(root, "late.json")
        self.fs = _FS(spark, root)

    def _seen_until(self) -> dt.datetime | None:
        if not self.fs.exists(self.progress):
            return None
        v = json.loads(self.fs.read_text(self.progress))["max_fetched_at"]
        return dt.datetime.fromisoformat(v) if v else None

    def process(self, pages: DataFrame, batch_id: int) -> None:
        published = self.wh.last_published()
        if published is not None and not pages.where(F.col("load_day") <= F.lit(published)).isEmpty():
            # Noted before the rows are stored, so a stop in between cannot lose the note.
            self.fs.write_text(self.late, json.dumps({"open": True}))
        self.sink.process(pages, batch_id).unpersist()
        m = pages.agg(F.max("fetched_at")).first()[0]
        seen = self._seen_until()
        if m is not None and (seen is None or m.replace(tzinfo=None) > seen):
            self.fs.write_text(self.progress, json.dumps({"max_fetched_at": m.replace(tzinfo=None).isoformat()}))
        seen = self._seen_until()
        if seen is not None:
            self.apply_until((seen - dt.timedelta(days=LATENESS_DAYS)).date())

    def apply_until(self, last_complete: dt.date) -> None:
        start = self.wh.last_published()
        first = self.first_day if start is None else start + dt.timedelta(days=1)
        if last_complete < first:
            return
        days = [first + dt.timedelta(days=i) for i in range((last_complete - first).days + 1)]
        staged = self.sink.read()
        if start is None and len(days) > 1:
            upto = days[-1]
            h = self._history(upto)
            _, after = settings_ops.load_period(self.init)
            self.wh.publish_history(h, after)
            return
        for d in days:
            after = settings_ops.load_period(self.init)[1] if self.wh.last_published() is None else None
            self.wh.apply_day(d, staged.where(F.col("load_day") == F.lit(d)), after)
        self.wh.release()

    def _history(self, upto: dt.date) -> History:
        days = [self.first_day + dt.timedelta(days=i) for i in range((upto - self.first_day).days + 1)]
        cal = self.spark.createDataFrame([(d,) for d in days], "load_day date")
        return History(self.sink.read().where(F.col("load_day") <= F.lit(upto)), cal, source=self.wh.source)

    def apply_late_pages(self) -> None:
        """Publish the days anew if pages of published days have landed since."""
        day = self.wh.last_published()
        if day is None or not self.fs.exists(self.late) or not json.loads(self.fs.read_text(self.late))["open"]:
            return
        h = self._history(day)
        self.wh.publish_history(h, self.wh.settings(self.init))
        self.fs.write_text(self.late, json.dumps({"open": False}))

    def run(self, source: str, last_day: dt.date) -> DataFrame:
        stream = read_landing_stream(self.spark, source)
        _run(self.spark, stream.writeStream.foreachBatch(self.process), os.path.join(self.sink.root, "_checkpoint_vault"))
        self.apply_until(last_day)
        self.apply_late_pages()
        return self.wh.report()
