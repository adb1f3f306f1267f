"""Jobs over a folder of landing tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``result_pages``, ``saved_searches``, ``area_catalog``,
``load_settings`` and ``load_runs`` as Parquet. Jobs that need the vault use
the history of every load day (:class:`jobvault.plans.history.History`), built
once per folder and session: its stage batch is checkpointed to the shared
folder, so the landed JSON is parsed once however many reports read it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobvault.functions.rules import ROLE_RULES
from jobvault.operators import ingest, landing_reports, reports, reposts, requirement_terms, salary_model
from jobvault.operators import settings as settings_ops
from jobvault.operators.entities import DEFAULT_SOURCE, ENTITIES, LINKED, Entity
from jobvault.operators.marts import REPORT_CALLS, Marts, publish_functions, salary_stats, vacancy_rows, vacancy_salary_values
from jobvault.plans import trends
from jobvault.plans.history import History, calendar
from jobvault.plans.daily import DailyLoad
from jobvault.plans.report_tables import store_report_tables
from jobvault.plans.warehouse import Warehouse
from jobvault.session import new_work_dir, save_table, shared_dir
from jobvault.sources import archive
from jobvault.streaming import feeds
from jobvault.sources.landing import landing_scan as _landing_scan
from jobvault.sources.landing import quarantine, read_result_pages

DEFAULT_ROLES = ["Data Engineer"]


class Tables:
    """The landing tables of one folder, read lazily with declared types."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    @property
    def pages(self) -> DataFrame:
        return read_result_pages(self.spark, self.path("result_pages"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


_lock = threading.Lock()
_histories: dict[tuple, History] = {}


def _landed(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every landed file: it changes as soon as pages are added."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(folder)))


def history(spark: SparkSession, folder: str) -> History:
    """The replay of every load day of ``folder``, shared by all jobs of this application until pages are added."""
    key = (spark.sparkContext.applicationId, folder, _landed(spark, Tables(spark, folder).path("result_pages")))
    with _lock:
        h = _histories.get(key)
        if h is None:
            t = Tables(spark, folder)
            h = History(ingest.stage_all_days(t.pages), calendar(t.pages))
            _histories[key] = h
        return h


def published(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse with the vault after every load day, checked for integrity before its markers publish it."""
    h = history(spark, folder)
    with _lock:
        wh = h._cache.get("warehouse")
        if wh is None:
            t = Tables(spark, folder)
            init = _fresh_settings(t.table("load_settings"))
            wh = Warehouse(spark, new_work_dir(spark, "vault"), h.source)
            wh.publish_history(h, settings_ops.load_period(init)[1])
            h._cache["warehouse"] = wh
        return wh


def vault(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The fourteen tables after the last published day, stored for reports."""
    h, wh = history(spark, folder), published(spark, folder)
    with _lock:
        if "report_tables" not in h._cache:
            h._cache["report_tables"] = store_report_tables(wh.snapshot(), wh.source, new_work_dir(spark, "report-tables"))
        return h._cache["report_tables"]


def stage(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder).s.select("load_day", *ingest.STAGE_COLUMNS)


# ------------------------------------------------------------------- landing
def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _landing_scan(Tables(spark, folder).pages)


def page_cap(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.page_cap(Tables(spark, folder).pages)


def page_items(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.page_items(Tables(spark, folder).pages)


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flatten_items(Tables(spark, folder).pages)


def title_search_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.title_search_filter(ingest.flatten_items(Tables(spark, folder).pages))


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    pages = Tables(spark, folder).pages
    return ingest.lookback_filter(ingest.flatten_items(pages), ingest.first_load_day(pages))


def stage_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stage_all_days(Tables(spark, folder).pages)


def item_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.item_duplicates(Tables(spark, folder).pages)


def stale_items(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stale_items(Tables(spark, folder).pages)


def archived_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.archived_flag_audit(Tables(spark, folder).pages)


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.fetch_health(Tables(spark, folder).pages)


def page_cap_loss(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.page_cap_loss(Tables(spark, folder).pages)


def search_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return landing_reports.search_overlap(t.pages, t.table("saved_searches"))


# --------------------------------------------------------- requirement texts
def requirement_terms_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return requirement_terms.terms_by_role(Tables(spark, folder).pages)


def skill_pay_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return requirement_terms.pay_by_term(Tables(spark, folder).pages)


def _boards(spark: SparkSession, folder: str) -> list[DataFrame]:
    t = Tables(spark, folder)
    return [t.pages, read_result_pages(spark, t.path("partner_pages"))]


def near_duplicate_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancies posted again under a new id, on the same board or the other one."""
    own, partner = _boards(spark, folder)
    return reposts.repost_links(ingest.requirement_rows(own.unionByName(partner)))


def job_openings(spark: SparkSession, folder: str) -> DataFrame:
    return reposts.job_openings(_boards(spark, folder))


# ------------------------------------------------------------- stage history
def title_classes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_classes(stage(spark, folder))


def salary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_keys(stage(spark, folder))


def area_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.area_name_drift(stage(spark, folder), Tables(spark, folder).table("area_catalog"))


def experience_mix_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return reports.experience_mix_by_role(stage(spark, folder))


def salary_bands_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_bands_by_role(stage(spark, folder))


def hidden_employer_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hidden_employer_share(stage(spark, folder))


def daily_demand_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_demand_by_role(stage(spark, folder))


def vacancy_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vacancy_lifetimes(stage(spark, folder))


def salary_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_changes(stage(spark, folder))


def employer_renames(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employer_renames(stage(spark, folder))


def unclassified_titles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unclassified_titles(stage(spark, folder))


def salary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_by_currency(stage(spark, folder))


def approx_distinct_vacancies_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_vacancies_by_area(stage(spark, folder))


def approx_distinct_employers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_employers_by_day(stage(spark, folder))


def employer_name_components(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employer_name_components(stage(spark, folder))


# --------------------------------------------------------------------- vault
def _hub(e: Entity):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return vault(spark, folder)[e.hub].select(e.key_col, "external_id", "load_date")

    job.__name__ = e.hub
    job.__doc__ = f"Final {e.hub}: every {e.name} key ever loaded, with the day it first arrived."
    return job


def _sat(e: Entity):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        cols = [e.key_col, "external_id", *e.attr_names, "load_date", "created_at", "updated_at", "deleted_at"]
        return vault(spark, folder)[e.sat].select(*cols)

    job.__name__ = e.sat
    job.__doc__ = f"Final {e.sat}: current attributes, first load time and last change time."
    return job


def _link(e: Entity):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return vault(spark, folder)[e.link]

    job.__name__ = e.link
    job.__doc__ = f"Final {e.link}: first day of each pair and the last day it was missing."
    return job


hub_vacancy, hub_employer, hub_experience, hub_area, hub_salary = (_hub(e) for e in ENTITIES)
sat_vacancy, sat_employer, sat_experience, sat_area, sat_salary = (_sat(e) for e in ENTITIES)
link_vacancy_employer, link_vacancy_experience, link_vacancy_area, link_vacancy_salary = (_link(e) for e in LINKED)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.surrogate_keys(vault(spark, folder))


def vault_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.integrity_check(vault(spark, folder))


def batch_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder).conflicts


def satellite_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder).changes


def vacancy_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder).expiry


def vacancy_area_rows(spark: SparkSession, folder: str) -> DataFrame:
    return vacancy_rows(vault(spark, folder), "area")


def vacancy_employer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return vacancy_rows(vault(spark, folder), "employer")


def vacancy_salary_values_job(spark: SparkSession, folder: str) -> DataFrame:
    v = vacancy_salary_values(vault(spark, folder))
    return v.select("vacancy_external_id", "salary_external_id", F.col("value_dec").cast("double").alias("value"))


vacancy_salary_values_job.__name__ = "vacancy_salary_values"


def _marts(spark: SparkSession, folder: str) -> Marts:
    h = history(spark, folder)
    m = h._cache.get("marts")
    if m is None:
        # Names of its own: one session may report on several folders.
        m = Marts(spark, vault(spark, folder), prefix=f"jv_{uuid.uuid4().hex[:8]}_")
        h._cache["marts"] = m
    return m


def mart_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return _marts(spark, folder).by_role()


def mart_by_region(spark: SparkSession, folder: str, types: list[str] | None = None) -> DataFrame:
    return _marts(spark, folder).by_region(DEFAULT_ROLES if types is None else types)


def mart_by_region_all_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The region report with every role pooled."""
    return _marts(spark, folder).by_region([role for role, _ in ROLE_RULES])


def mart_by_employer(spark: SparkSession, folder: str, types: list[str] | None = None) -> DataFrame:
    return _marts(spark, folder).by_employer(DEFAULT_ROLES if types is None else types)


def grade_salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return salary_stats(vault(spark, folder), "grade")


def experience_salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return salary_stats(vault(spark, folder), "experience_name")


def district_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.district_demand(vault(spark, folder), Tables(spark, folder).table("area_catalog"))


def top_employers_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_employers_by_role(vault(spark, folder))


def employer_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.employer_namesakes(vault(spark, folder))


def approx_salary_quantiles_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_salary_quantiles_by_role(vault(spark, folder))


# -------------------------------------------------------------- daily loads
def _days(pages: DataFrame) -> list:
    """The calendar of load days, oldest first: one date per day, bounded by the calendar."""
    return [r["load_day"] for r in calendar(pages).orderBy("load_day").collect()]


def _fresh_settings(settings: DataFrame) -> DataFrame:
    """Settings of a loader that has never loaded: everything but the first-load flag."""
    return settings.where(~(F.col("name") == F.lit(settings_ops.INIT_NAME)) | F.col("name").isNull())


def _staged_history(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """stage_all_days written once, partitioned by load day, so each day reads one partition."""
    path = os.path.join(root, "stage_history")
    stage(spark, folder).write.mode("overwrite").partitionBy("load_day").parquet(path)
    return spark.read.parquet(path)


def _source(settings: DataFrame) -> str:
    """The record source label, from the setting named ``record_source`` if there is one."""
    row = settings.where(F.col("name") == "record_source").select("value").limit(1).collect()
    return row[0]["value"] if row and row[0]["value"] else DEFAULT_SOURCE


def vault_replay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily vault load run day by day over every load day from an empty vault.

    It gives the same rows as :func:`vault_replay`, with a few jobs per day.
    """
    t = Tables(spark, folder)
    init = _fresh_settings(t.table("load_settings"))
    wh = Warehouse(spark, new_work_dir(spark, "vault"), _source(init))
    staged = _staged_history(spark, folder, wh.root)
    return wh.replay(staged, _days(t.pages), init)


def vault_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and table: the state of the vault after each load day, replayed from empty.

    The changes of all days are computed at once (see
    :mod:`jobvault.plans.changelog`), written and checked; then each day is
    published by a marker of its own and stays readable. The day-by-day load in
    :func:`vault_replay_daily` yields the same rows.
    """
    return published(spark, folder).report()


def vault_restart_after_stop(spark: SparkSession, folder: str, published_days: int | None = None) -> DataFrame:
    """Resume the daily load after it stopped, once between days and once in the middle of a day.

    The days up to the stop are published in one backfill; the next day is
    then written but not published, as if the job died before its marker; the
    restart redoes that day and loads every later day in order. The result is
    the per-day report, which equals an uninterrupted replay. Without
    ``published_days`` the stop is where the recorded runs say: before the first
    day that they leave to resume.
    """
    t = Tables(spark, folder)
    init = _fresh_settings(t.table("load_settings"))
    wh = Warehouse(spark, new_work_dir(spark, "vault"), _source(init))
    staged = _staged_history(spark, folder, wh.root)
    days = _days(t.pages)
    if published_days is None:
        open_days = settings_ops.runs_to_resume(t.table("load_runs"), t.pages).count()  # one row per day
        published_days = len(days) - open_days
    if published_days:
        upto = F.lit(days[published_days - 1])
        prefix = History(staged.where(F.col("load_day") <= upto), calendar(t.pages).where(F.col("load_day") <= upto), source=wh.source)
        wh.publish_history(prefix, settings_ops.load_period(init)[1])
    if published_days < len(days):
        following = days[published_days]
        wh.write_day(following, staged.where(F.col("load_day") == F.lit(following)))
    return wh.replay(staged, days, init)


def vacancy_snapshot_as_of(spark: SparkSession, folder: str, as_of_day: dt.date | None = None) -> DataFrame:
    """Every row of the fourteen vault tables as published after a day; by default seven days before the last load day."""
    wh = published(spark, folder)
    last = wh.last_published()
    day = as_of_day or (last - dt.timedelta(days=7) if last else dt.date.min)
    return wh.snapshot(day)


def daily_warehouse_run(spark: SparkSession, folder: str, root: str | None = None, until: dt.date | None = None) -> DataFrame:
    """The whole daily job for every load day that ``root`` does not hold yet; one row per day run so far.

    By default ``root`` is a lasting place in the shared folder that belongs to
    the landed pages, so another session goes on where this one stopped.
    """
    t = Tables(spark, folder)
    landed = hashlib.sha256(repr((folder, _landed(spark, t.path("result_pages")))).encode()).hexdigest()[:16]
    load = DailyLoad(spark, root or os.path.join(shared_dir(spark), f"daily-warehouse-{landed}"), t.table("load_settings"))
    return load.run(t.pages, _days(t.pages), until)


def late_page_correction(spark: SparkSession, folder: str) -> DataFrame:
    """What the vault gains by the pages that landed after 09:00 UTC of their load day, per table.

    The vault is first published without them. The correction then brings in
    the rows that only they hold.
    """
    pages = Tables(spark, folder).pages
    late = F.col("fetched_at") > F.to_timestamp(F.col("load_day")) + F.expr("INTERVAL 9 HOURS")
    first = ingest.first_load_day(pages)
    noted = save_table(pages.where(late).select("page_uid", "load_day", "fetched_at").distinct(), "late-pages")
    in_time = save_table(ingest.stage_all_days(pages.join(noted.select("page_uid"), "page_uid", "left_anti"), first_day=first), "stage-in-time")
    whole = stage(spark, folder)
    wh = Warehouse(spark, new_work_dir(spark, "corrected-vault"))
    wh.publish_history(History(in_time, calendar(pages)))
    before = wh.snapshot()
    wh.correct(whole, save_table(whole.exceptAll(in_time.select(whole.columns)), "late-rows"))
    return reports.snapshot_difference(before, wh.snapshot())


def two_source_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """Both job boards in one vault: rows, updated and deleted rows per record source and table.

    Each source has its own calendar, look-back, rejections and surrogate keys,
    and its own markers in the shared warehouse.
    """
    t = Tables(spark, folder)
    root = new_work_dir(spark, "two-source-vault")
    counts = []
    for source, name in ((DEFAULT_SOURCE, "result_pages"), ("partner", "partner_pages")):
        pages = read_result_pages(spark, t.path(name))
        save_table(quarantine(pages), f"quarantine-{source}")
        rows = stage(spark, folder) if source == DEFAULT_SOURCE else ingest.stage_all_days(pages)
        wh = Warehouse(spark, root, source)
        wh.publish_history(History(rows, calendar(pages), source=source))
        counts.append(reports.stored_counts(wh.snapshot()).select(F.lit(source).alias("record_source"), "*"))
    return counts[0].unionByName(counts[1])


def report_sql_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The seven report calls that users make from SQL, over the published vault."""
    publish_functions(spark, vault(spark, folder), new_work_dir(spark, "report-tables"))
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("mart")
    try:
        return spark.sql(REPORT_CALLS)
    finally:
        spark.catalog.setCurrentDatabase(current)


def runs_to_resume(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return settings_ops.runs_to_resume(t.table("load_runs"), t.pages)


def load_period(spark: SparkSession, folder: str) -> DataFrame:
    return settings_ops.period_days(Tables(spark, folder).table("load_settings"))


def daily_stage_load(spark: SparkSession, folder: str, load_day: dt.date | None = None) -> DataFrame:
    """The daily ingest of one load day (default: the latest) with the current settings.

    The stage table is replaced, and a first load publishes its ``is_init``
    setting in the same step, so a failed run changes neither.
    """
    t = Tables(spark, folder)
    day = load_day or t.pages.agg(F.max("load_day")).first()[0]
    load = DailyLoad(spark, new_work_dir(spark, "daily-stage"), t.table("load_settings"))
    load.stage_day(t.pages, day)
    return load.stage.read()


def archive_pages_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses written once each into an archive partitioned by load day."""
    target = new_work_dir(spark, "archive")
    archive.write_archive(Tables(spark, folder).pages, target)
    return archive.read_archive(spark, target)


# ------------------------------------------------------------------ streams
def _schedule_start(t: Tables):
    """First load day of the schedule: the earliest load day landed."""
    return t.pages.agg(F.min("load_day")).first()[0]


def stream_stage_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows appended per load day as landed files stream in; equals stage_all_days."""
    t = Tables(spark, folder)
    return feeds.stage_ingest(spark, t.path("result_pages"), new_work_dir(spark, "stream-stage"), _schedule_start(t))


def stream_fetch_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches per UTC hour of arrival and HTTP status, each landed file once."""
    t = Tables(spark, folder)
    return feeds.fetch_monitor(spark, t.path("result_pages"), new_work_dir(spark, "stream-monitor"))


def stream_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-role demand kept current while pages land; equals daily_demand_by_role."""
    t = Tables(spark, folder)
    return feeds.daily_demand(spark, t.path("result_pages"), new_work_dir(spark, "stream-demand"), _schedule_start(t))


def stream_vault_load(spark: SparkSession, folder: str) -> DataFrame:
    """The vault fed from the landing stream, each day applied once judged complete."""
    t = Tables(spark, folder)
    init = _fresh_settings(t.table("load_settings"))
    feed = feeds.VaultFeed(spark, new_work_dir(spark, "stream-vault"), _schedule_start(t), init, _source(init))
    last = t.pages.agg(F.max("load_day")).first()[0]
    return feed.run(t.path("result_pages"), last)


def mart_by_role_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The role report's totals as they stood after each load day, for trend charts."""
    return trends.role_totals_by_day(history(spark, folder))


def salary_estimate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated salary figure for every vacancy posted without one."""
    return salary_model.estimate_missing(stage(spark, folder))
