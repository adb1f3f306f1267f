"""The vault on plain Parquet: a log of changes, published day by day.

Parquet has no MERGE, no UPDATE and no transactions. A load day therefore writes
only its changes (:mod:`jobvault.plans.changelog`) into a folder of its own, and
then a small marker file. The marker is the commit: readers and restarts only
look at days that have one, so a day stopped halfway leaves no visible change and
is simply redone. A rejected day gets a marker without changes. Every published
day stays readable, whether it was loaded alone or in a backfill.

Layout under ``root``, for each record source::

    changes/<source>/version=<n>/part=<name>/   what the days changed
    bases/<source>/<name>/                      the last change of every key up to some day, so that readers need not start at the first
    report/<source>/<name>/                     row counts per day and table
    published/<source>/<n>/<day>.json           the markers; their presence publishes the days
    version-<source>.json                       the version in force, which a correction of published days moves at once

All file access goes through Hadoop's FileSystem API, so ``root`` can be any
shared file system the cluster can reach.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobvault.operators import settings as settings_ops
from jobvault.operators.entities import DEFAULT_SOURCE, TABLES, with_derived
from jobvault.plans import changelog
from jobvault.plans.history import History
from jobvault.schemas import STAGE_COLUMNS

#: Parts of the log after which a daily load writes a new base.
BASE_EVERY = 20

REPORT_SCHEMA = "load_day date, table_name string, row_count bigint, updated_count bigint, deleted_count bigint, rejected boolean"


def side_by_side(jobs: list[Callable]) -> None:
    """Run Spark jobs at the same time; the first error is raised after all have ended."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


class _FS:
    """Minimal Hadoop FileSystem access for the marker files."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self._path.getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def write_text(self, p: str, text: str) -> None:
        tmp = p + ".tmp"
        out = self.fs.create(self.path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        # A plain rename refuses to replace a file on some file systems.
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path.toUri(), self._conf)
        context.rename(context.makeQualified(self.path(tmp)), context.makeQualified(self.path(p)), options)

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self.path(p)))


class Warehouse:
    """The published vault of one record source under ``root`` and the loads that advance it."""

    def __init__(self, spark: SparkSession, root: str, source: str = DEFAULT_SOURCE):
        self.spark = spark
        self.root = root
        self.source = source
        self.fs = _FS(spark, root)
        self._held: tuple[str, DataFrame] | None = None

    # ------------------------------------------------------------------ reading
    def _p(self, kind: str, *parts: str) -> str:
        return os.path.join(self.root, kind, self.source, *parts)

    @property
    def _pointer(self) -> str:
        return os.path.join(self.root, f"version-{self.source}.json")

    def version(self) -> int:
        return json.loads(self.fs.read_text(self._pointer))["version"] if self.fs.exists(self._pointer) else 0

    def published_days(self) -> list[dt.date]:
        """Days with a marker, oldest first (one small file per day)."""
        names = [n for n in self.fs.list_names(self._p("published", str(self.version()))) if n.endswith(".json")]
        return [dt.date.fromisoformat(n[: -len(".json")]) for n in names]

    def marker(self, day: dt.date) -> dict:
        """What was published with a day: part of the log, its last day, base, report, settings and the last applied day."""
        return json.loads(self.fs.read_text(self._p("published", str(self.version()), f"{day.isoformat()}.json")))

    def last_published(self) -> dt.date | None:
        days = self.published_days()
        return days[-1] if days else None

    def _markers(self, day: dt.date | None = None) -> list[dict]:
        return [self.marker(d) for d in self.published_days() if day is None or d <= day]

    def _latest(self, markers: list[dict]) -> DataFrame:
        """The last change of every key up to the last of these days."""
        based = [k for k, m in enumerate(markers) if m["base"]]
        start = based[-1] if based else -1
        last: dict[tuple[int, str], dict] = {}
        for m in markers[start + 1 :]:
            for version, part in m["parts"]:
                last[version, part] = m
        schema = f"{changelog.CHANGE_SCHEMA}, version int"
        found = []
        if based:
            rows = self.spark.read.schema(changelog.CHANGE_SCHEMA).parquet(self._p("bases", markers[start]["base"]))
            if not last:
                return rows
            found.append(rows.withColumn("version", F.lit(markers[start]["parts"][-1][0] if markers[start]["parts"] else 0)))
        if last:
            paths = [self._p("changes", f"version={version}", f"part={part}") for version, part in last]
            log = self.spark.read.schema(f"{schema}, part string").option("basePath", self._p("changes")).parquet(*paths)
            # A backfill's part also holds the days after this one, and a base the days before its own.
            log = log.where(F.col("load_day") <= F.lit(dt.date.fromisoformat(markers[-1]["load_day"])))
            replaced = F.col("replaced_day").isNotNull()
            if based:
                log = log.where(F.col("load_day") > F.lit(dt.date.fromisoformat(markers[start]["load_day"])))
            for (_, part), m in last.items():
                if m["load_day"] < m["until"]:
                    day = F.lit(dt.date.fromisoformat(m["load_day"]))
                    log = log.where((F.col("part") != part) | (F.col("load_day") <= day))
                    replaced = F.when(F.col("part") == part, F.coalesce(F.col("replaced_day") <= day, F.lit(False))).otherwise(replaced)
            log = log.where(~replaced)
            if not based and len(last) == 1 and markers[-1].get("replay"):
                # What is left of one replay has each key once.
                return log.select(*changelog.CHANGE_COLUMNS)
            found.append(log.drop("part"))
        if not found:
            return self.spark.createDataFrame([], changelog.CHANGE_SCHEMA)
        return changelog.latest(reduce(DataFrame.unionByName, found))

    def snapshot(self, day: dt.date | None = None) -> DataFrame:
        """Every row of all tables as published after ``day`` (default: the latest); none before the first day."""
        markers = self._markers(day)
        applied = dt.date.fromisoformat(markers[-1]["applied"]) if markers and markers[-1]["applied"] else None
        return changelog.snapshot(self._latest(markers), F.lit(applied).cast("date"))

    def state(self, day: dt.date | None = None) -> dict[str, DataFrame]:
        """The fourteen tables as published after ``day`` (default: the latest day)."""
        return changelog.vault_tables(self.snapshot(day), self.source)

    def settings(self, initial: DataFrame, day: dt.date | None = None) -> DataFrame:
        """Loader settings as published with ``day``; ``initial`` before the first day."""
        stored = [m["settings"] for m in self._markers(day) if m["settings"]]
        return self.spark.read.parquet(self._p("settings", stored[-1])) if stored else initial

    def report(self) -> DataFrame:
        """Row counts of every published day and table."""
        markers = self._markers()
        known = sorted({m["report"] for m in markers if m["report"]})
        parts = []
        if known:
            stored = self.spark.read.schema(f"{REPORT_SCHEMA}, part string").option("basePath", self._p("report")).parquet(*(self._p("report", f"part={r}") for r in known))
            days = self.spark.createDataFrame([(dt.date.fromisoformat(m["load_day"]), m["report"]) for m in markers if m["report"]], "load_day date, part string")
            parts.append(stored.join(F.broadcast(days), ["load_day", "part"]).drop("part"))  # one row per published day
        for m in markers:
            if not m["report"]:  # corrected since: counted from the log
                day = dt.date.fromisoformat(m["load_day"])
                parts.append(self._counts(self.snapshot(day), day, m["rejected"]))
        columns = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        return reduce(DataFrame.unionByName, parts).select(columns) if parts else self.spark.createDataFrame([], REPORT_SCHEMA)

    def _counts(self, rows: DataFrame, day: dt.date, rejected: bool) -> DataFrame:
        counts = changelog.day_counts(rows, F.lit(day)).select(F.lit(day).alias("load_day"), "*", F.lit(rejected).alias("rejected"))
        return counts.withColumns({"updated_count": F.lit(0).cast("long"), "deleted_count": F.lit(0).cast("long")}) if rejected else counts

    # ------------------------------------------------------------------ writing
    def _write_changes(self, changes: DataFrame, version: int, part: str) -> None:
        changes.write.mode("overwrite").parquet(self._p("changes", f"version={version}", f"part={part}"))

    def _check(self, rows: DataFrame, what: str) -> None:
        bad = changelog.violations(rows).limit(5).collect()
        if bad:
            raise RuntimeError(f"integrity check failed for {what}: {bad}")

    def write_day(self, day: dt.date, batch: DataFrame, settings: DataFrame | None = None) -> dict:
        """Write the changes of ``day`` without publishing them; returns its marker for :meth:`publish`.

        A batch that gives one satellite key two versions is rejected: nothing
        is written and the previous state stays.
        """
        markers = self._markers()
        if markers and day.isoformat() <= markers[-1]["load_day"]:
            raise ValueError(f"{day} is already published (last published {markers[-1]['load_day']})")
        version, name = self.version(), f"{day.isoformat()}-{os.urandom(4).hex()}"
        applied = markers[-1]["applied"] if markers else None
        marker = {"load_day": day.isoformat(), "until": day.isoformat(), "rejected": False, "applied": applied, "parts": [], "base": None, "report": name, "settings": None}
        last = F.lit(dt.date.fromisoformat(applied) if applied else None).cast("date")
        b = with_derived(batch.select(*STAGE_COLUMNS))
        # The day before may have been loaded just now: its state is then still at hand.
        before = self._held[1] if self._held and markers and markers[-1]["report"] == self._held[0] else self._latest(markers)
        self._write_changes(changelog.day_changes(before, b, F.lit(day), last), version, name)
        written = self.spark.read.schema(changelog.CHANGE_SCHEMA).parquet(self._p("changes", f"version={version}", f"part={name}"))
        if written.where("kind = 'conflict'").isEmpty():
            marker |= {"parts": [[version, name]], "applied": day.isoformat()}
        else:
            marker["rejected"] = True
        # The counts, every part of the check, a new base and the next day's load read these rows.
        rows = self._latest([*markers, marker]).persist()
        now = changelog.snapshot(rows, F.lit(dt.date.fromisoformat(marker["applied"]) if marker["applied"] else None).cast("date"))
        # Independent jobs: submitted together, they run side by side.
        jobs = [lambda: self._counts(now, day, marker["rejected"]).write.parquet(self._p("report", f"part={name}"))]
        if not marker["rejected"]:
            jobs.append(lambda: self._check(now, str(day)))
        if settings is not None:
            jobs.append(lambda: settings.write.parquet(self._p("settings", name)))
            marker["settings"] = name
        since = next((k for k, m in enumerate(reversed(markers)) if m["base"]), len(markers))
        if since + 1 >= BASE_EVERY:
            jobs.append(lambda: rows.write.parquet(self._p("bases", name)))
        self.release()
        self._held = name, rows
        try:
            side_by_side(jobs)
        except BaseException:
            self.release()
            raise
        if since + 1 >= BASE_EVERY:
            marker["base"] = name
        return marker

    def release(self) -> None:
        """Let go of the state that :meth:`write_day` keeps for the day after."""
        if self._held:
            self._held[1].unpersist()
            self._held = None

    def publish(self, marker: dict, version: int | None = None) -> None:
        """Write the day's marker, which makes it visible."""
        version = self.version() if version is None else version
        self.fs.write_text(self._p("published", str(version), f"{marker['load_day']}.json"), json.dumps(marker))

    def apply_day(self, day: dt.date, batch: DataFrame, settings: DataFrame | None = None) -> dict:
        marker = self.write_day(day, batch, settings)
        self.publish(marker)
        return marker

    def publish_history(self, h: History, settings: DataFrame | None = None) -> None:
        """Publish every day of ``h``, computed in one pass, as if each had been loaded alone.

        An empty warehouse gets a marker for each day in turn, so a stop in between
        leaves the days up to it. Published days are replaced at once by a new
        version of them all.
        """
        old = self.last_published()
        version, name = self.version() + (old is not None), f"history-{os.urandom(4).hex()}"
        self._write_changes(changelog.history_changes(h), version, name)
        days = [(r["load_day"], r["rejected"]) for r in h.cal.select("load_day", "rejected").orderBy("load_day").collect()]  # one row per day
        h.report.write.parquet(self._p("report", f"part={name}"))
        if settings is not None:
            settings.write.parquet(self._p("settings", name))
        self._publish_days(days, version, [[version, name]], name, name if settings is not None else None, replay=True)

    def _publish_days(self, days: list[tuple[dt.date, bool]], version: int, parts: list, report: str | None, settings: str | None, replay: bool = False) -> None:
        """Write a base for the last day, check it, then write the markers and put the version in force.

        ``replay`` says that one replay wrote all of the log.
        """
        markers, applied = [], None
        for day, rejected in days:
            applied = applied if rejected else day.isoformat()
            markers.append({"load_day": day.isoformat(), "until": days[-1][0].isoformat(), "rejected": rejected, "applied": applied, "parts": parts, "base": None, "report": report, "settings": settings, "replay": replay})
        if not markers:
            return
        base = f"base-{os.urandom(4).hex()}"
        self._latest(markers).write.parquet(self._p("bases", base))
        markers[-1]["base"] = base
        self._check(changelog.snapshot(self._latest(markers), F.lit(applied).cast("date")), f"the days up to {days[-1][0]}")
        for m in markers:
            self.publish(m, version)
        if version != self.version():
            self.fs.write_text(self._pointer, json.dumps({"version": version}))

    def correct(self, stage: DataFrame, late: DataFrame) -> bool:
        """Bring ``late`` stage rows of published days into the vault; False if they change nothing.

        ``stage`` holds the rows of all published days, the late ones included.
        Only keys of late rows are computed anew, and keys seen next to a day
        that is now rejected, or no longer. Their log is replaced in a new version;
        the rest of it is shared with the version before.
        """
        markers = self._markers()
        if not markers or late.isEmpty():
            return False
        days = [dt.date.fromisoformat(m["load_day"]) for m in markers]
        calendar = self.spark.createDataFrame([(d,) for d in days], "load_day date")
        whole = History(stage, calendar, source=self.source)
        rejected = {r["load_day"] for r in whole.rejected_days.collect()}  # one row per day at most
        before = {d for d, m in zip(days, markers) if m["rejected"]}
        near = set()
        for gone in (rejected, before):
            kept = [d for d in days if d not in gone]
            for d in rejected ^ before:
                near |= {d, *[k for k in kept if k < d][-1:], *[k for k in kept if k > d][:1]}
        touched = with_derived(late).unionByName(whole.s.where(F.col("load_day").isin(sorted(near)))) if near else with_derived(late)
        version, name = self.version() + 1, f"late-{os.urandom(4).hex()}"
        parts = list({tuple(p): p for m in markers for p in m["parts"]}.values()) + [[version, name]]
        changes = changelog.corrected_changes(whole, touched)
        self._write_changes(changes, version, name)
        settings = next((m["settings"] for m in reversed(markers) if m["settings"]), None)
        self._publish_days([(d, d in rejected) for d in days], version, parts, None, settings)
        return True

    # ------------------------------------------------------------------- replay
    def replay(self, stage_days: DataFrame, days: list[dt.date], initial_settings: DataFrame, until: dt.date | None = None) -> DataFrame:
        """Apply every unpublished day of ``days`` in order, resuming after the last published one.

        ``stage_days`` holds ``load_day`` plus the stage columns of all days; a
        day's batch is read with a predicate on ``load_day`` (partition pruning
        when it is stored partitioned). The first applied day records the
        ``is_init`` setting together with its data.
        """
        last = self.last_published()
        for day in days:
            if (last is not None and day <= last) or (until is not None and day > until):
                continue
            first = last is None
            after = settings_ops.load_period(initial_settings)[1] if first else None
            self.apply_day(day, stage_days.where(F.col("load_day") == F.lit(day)), after)
            last = day
        self.release()
        return self.report()


class StageTable:
    """The stage table: replaced by each daily ingest, published with the loader settings.

    Each run writes its batch, its quarantine and the settings it leaves behind
    into a run folder, then points ``current.json`` at it; a failed run never
    moves the pointer, so both the stage and the first-load flag stay as they were.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fs = _FS(spark, root)
        self._pointer = os.path.join(root, "current.json")

    def _run(self, run: str, table: str) -> str:
        return os.path.join(self.root, table, f"run={run}")

    def write(self, day: dt.date, batch: DataFrame, settings: DataFrame | None, quarantine: DataFrame, period_days: int) -> dict:
        """Store the batch of ``day`` beside the one in force, for :meth:`replace`; ``settings`` of None keeps those in force."""
        run = f"{day.isoformat()}-{os.urandom(4).hex()}"
        tables = {"stage": batch.select(*STAGE_COLUMNS), "quarantine": quarantine} | ({} if settings is None else {"settings": settings})
        side_by_side([lambda t=t, df=df: df.write.parquet(self._run(run, t)) for t, df in tables.items()])
        return {"load_day": day.isoformat(), "run": run, "period_days": period_days, "settings": self.current()["settings"] if settings is None else run}

    def replace(self, stored: dict) -> None:
        """Put a written batch and its settings in force."""
        self.fs.write_text(self._pointer, json.dumps(stored))

    def current(self) -> dict | None:
        """What the last finished run stored: its day, look-back period and number of rows."""
        return json.loads(self.fs.read_text(self._pointer)) if self.fs.exists(self._pointer) else None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._run(self.current()["run"], "stage"))

    def quarantine(self) -> DataFrame:
        """Invalid pages and items of all runs, each under its ``run``."""
        return self.spark.read.parquet(os.path.join(self.root, "quarantine"))

    def settings(self) -> DataFrame:
        return self.spark.read.parquet(self._run(self.current()["settings"], "settings"))

    def sizes(self, runs: list[str]) -> dict[str, int]:
        """Number of stage rows of each run."""
        rows = self.spark.read.option("basePath", os.path.join(self.root, "stage")).parquet(*(self._run(r, "stage") for r in runs))
        return {str(r["run"]): r["count"] for r in rows.groupBy("run").count().collect()}  # one row per run
