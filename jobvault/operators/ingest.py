"""From landed pages to the stage batch: page cap, items, flattening, filters, de-duplication.

The chain for one load is scan -> cap -> explode -> flatten -> search filter ->
look-back filter -> distinct. Everything is a narrow transformation except the
final ``distinct``, which is also what collapses copies of a landed file, so
building the stage of any number of days costs a single shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobvault.functions import rules
from jobvault.schemas import BODY_SCHEMA, REQUIREMENT_BODY_SCHEMA, STAGE_COLUMNS
from jobvault.sources.landing import valid_pages

PAGE_CAP = 25  # pages read per search, whatever a search's own setting says


def kept_expr(page_no: Column, pages: Column, cap: int = PAGE_CAP) -> Column:
    """Page 0 up to the last reported page, at most ``cap`` pages; page 0 always."""
    return page_no < F.least(F.lit(cap), F.greatest(pages, F.lit(1)))


def page_cap(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Valid pages (one per page_uid) with a ``kept`` flag."""
    v = valid_pages(pages).select(
        "page_uid", "search_id", "load_day", "page_no", F.col("j.pages").alias("pages")
    )
    return v.withColumn("kept", kept_expr(F.col("page_no"), F.col("pages"), cap)).dropDuplicates(["page_uid"])


def _kept_items(pages: DataFrame, cap: int = PAGE_CAP, schema: StructType = BODY_SCHEMA) -> DataFrame:
    """Exploded items of kept pages, one row per landed copy (not de-duplicated)."""
    v = valid_pages(pages, schema).where(kept_expr(F.col("page_no"), F.col("j.pages"), cap))
    return v.select(
        "page_uid",
        "load_day",
        "search_id",
        F.posexplode("j.items").alias("item_pos", "it"),
    )


def page_items(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """One row per item of a kept page; copies of a landed file count once."""
    items = _kept_items(pages, cap).select(
        "page_uid",
        F.col("item_pos").cast("int").alias("item_pos"),
        "load_day",
        "search_id",
        F.col("it.id").alias("vacancy_id"),
    )
    return items.dropDuplicates(["page_uid", "item_pos"])


def flatten_columns(it: Column) -> list[Column]:
    """The sixteen stage columns of one raw item, by the loader's field rules."""
    exp = it["experience"]
    return [
        it["id"].try_cast("int").alias("id"),
        it["name"].alias("vacancy_name"),
        it["published_at"].try_cast("timestamp_ntz").alias("published_at"),
        # Only the JSON *string* "true" marks an archived vacancy.
        F.coalesce(F.to_json(it["archived"]) == F.lit('"true"'), F.lit(False)).alias("is_archive"),
        F.coalesce(it["type"]["id"] == F.lit("open"), F.lit(False)).alias("is_open"),
        it["employer"]["id"].try_cast("int").alias("employer_id"),
        it["employer"]["name"].alias("employer_name"),
        F.coalesce(it["employer"]["accredited_it_employer"], F.lit(False)).alias("is_accredited_it_employer"),
        F.try_element_at(exp, F.lit("id")).alias("experience_id"),
        F.try_element_at(exp, F.lit("name")).alias("experience_name"),
        # Area fields are guarded by the keys of *experience*, as the loader does.
        F.when(F.map_contains_key(exp, "id"), it["area"]["id"].try_cast("int")).alias("area_id"),
        F.when(F.map_contains_key(exp, "name"), it["area"]["name"]).alias("area_name"),
        it["salary"]["from"].alias("salary_from"),
        it["salary"]["to"].alias("salary_to"),
        it["salary"]["currency"].alias("salary_currency"),
        F.coalesce(it["salary"]["gross"], F.lit(False)).alias("is_gross"),
    ]


@cache
def _stage_columns() -> list[Column]:
    return flatten_columns(F.col("it"))


def _flat_rows(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Flattened items with page_uid/item_pos/search_id, copies not yet collapsed."""
    items = _kept_items(pages, cap)
    return items.select(
        "page_uid",
        F.col("item_pos").cast("int").alias("item_pos"),
        "load_day",
        "search_id",
        F.col("it.id").alias("raw_id"),
        *_stage_columns(),
    )


def requirement_rows(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Items of kept pages with a numeric id: the stage columns and ``requirement``, copies not yet collapsed."""
    items = _kept_items(pages, cap, REQUIREMENT_BODY_SCHEMA)
    rows = items.select(
        "load_day",
        *flatten_columns(F.col("it")),
        # Areas as posted: the stage keeps them only beside an experience.
        F.coalesce("it.area.id", "it.area.name").alias("posted_area"),
        F.col("it.snippet.requirement").alias("requirement"),
    )
    return rows.where(F.col("id").isNotNull())


def flatten_items(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """One flattened row per page item (copies of a landed file count once)."""
    flat = _flat_rows(pages, cap).dropDuplicates(["page_uid", "item_pos"])
    return flat.select("page_uid", "item_pos", "load_day", *STAGE_COLUMNS)


def first_load_day(pages: DataFrame) -> Column:
    """Scalar subquery: the earliest load day present in the landed pages."""
    return pages.agg(F.min("load_day")).scalar()


def lookback_days(load_day: Column, first_day: Column, first_window: int = 30, later_window: int = 1) -> Column:
    return F.when(load_day == first_day, F.lit(first_window)).otherwise(F.lit(later_window))


def inside_window(published_at: Column, load_day: Column, days: Column) -> Column:
    """Published at or after ts(load_day) minus ``days`` days; NULL is outside."""
    start = rules.day_ts(load_day) - F.make_dt_interval(days)
    return F.coalesce(published_at >= start, F.lit(False))


def title_search_filter(flat: DataFrame) -> DataFrame:
    return flat.select("page_uid", "item_pos", rules.search_match(F.col("vacancy_name")).alias("matched"))


def lookback_filter(flat: DataFrame, first_day: Column) -> DataFrame:
    days = lookback_days(F.col("load_day"), first_day)
    return flat.select("page_uid", "item_pos", inside_window(F.col("published_at"), F.col("load_day"), days).alias("inside"))


def candidate_rows(pages: DataFrame, cap: int = PAGE_CAP, first_day: Column | None = None) -> DataFrame:
    """Flattened rows (copies included) with ``matched`` and ``inside`` flags."""
    flat = _flat_rows(pages, cap)
    days = lookback_days(F.col("load_day"), first_load_day(pages) if first_day is None else first_day)
    return flat.withColumn("matched", rules.search_match(F.col("vacancy_name"))).withColumn(
        "inside", inside_window(F.col("published_at"), F.col("load_day"), days)
    )


def stage_all_days(pages: DataFrame, cap: int = PAGE_CAP, first_day: Column | None = None) -> DataFrame:
    """The de-duplicated stage batch of every load day; ``first_day`` is the schedule's first one, if not that of ``pages``.

    Rows equal in load_day and all sixteen columns collapse; two versions of one
    id on one day both stay. Rows whose id is missing or not numeric are
    dropped here and reported by :func:`stage_quarantine`.
    """
    rows = candidate_rows(pages, cap, first_day).where(F.col("matched") & F.col("inside") & F.col("id").isNotNull())
    return rows.select("load_day", *STAGE_COLUMNS).distinct()


def stage_quarantine(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Selected items whose id is missing or not numeric, with their raw id text."""
    rows = candidate_rows(pages, cap).where(F.col("matched") & F.col("inside") & F.col("id").isNull())
    return rows.select("page_uid", "item_pos", "load_day", "raw_id", F.lit("id_not_numeric").alias("reason")).dropDuplicates(
        ["page_uid", "item_pos"]
    )


def day_stage(pages: DataFrame, load_day, period_days: int | Column, cap: int = PAGE_CAP) -> DataFrame:
    """The stage batch of one load day with a given look-back period.

    ``pages`` may be the whole landing table or an archive partition: the
    load-day predicate is applied first, so a partitioned source is pruned.
    """
    day = F.lit(load_day).cast("date")
    one_day = pages.where(F.col("load_day") == day)
    period = period_days if isinstance(period_days, Column) else F.lit(period_days)
    rows = _flat_rows(one_day, cap)
    rows = rows.where(
        rules.search_match(F.col("vacancy_name"))
        & inside_window(F.col("published_at"), F.col("load_day"), period)
        & F.col("id").isNotNull()
    )
    return rows.select(*STAGE_COLUMNS).distinct()


def day_quarantine(pages: DataFrame, period_days: int, cap: int = PAGE_CAP) -> DataFrame:
    """Selected items of one load day's pages whose id is missing or not numeric."""
    rows = _flat_rows(pages, cap).where(
        F.col("id").isNull() & rules.search_match(F.col("vacancy_name")) & inside_window(F.col("published_at"), F.col("load_day"), F.lit(period_days))
    )
    return rows.select("page_uid", "item_pos", F.lit("id_not_numeric").alias("reason")).distinct()


def item_duplicates(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per load day: selected item rows, stage rows, rows removed, ids with several versions."""
    selected = (
        candidate_rows(pages, cap)
        .where(F.col("matched") & F.col("inside"))
        .dropDuplicates(["page_uid", "item_pos"])
    )
    items = selected.groupBy("load_day").agg(F.count(F.lit(1)).alias("item_rows"))
    stage = stage_all_days(pages, cap)
    per_id = stage.groupBy("load_day", "id").agg(F.count(F.lit(1)).alias("n"))
    st = per_id.groupBy("load_day").agg(
        F.sum("n").alias("stage_rows"), F.count_if(F.col("n") >= 2).alias("multi_version_ids")
    )
    out = items.join(st, "load_day", "left").select(
        "load_day",
        "item_rows",
        F.coalesce(F.col("stage_rows"), F.lit(0)).cast("long").alias("stage_rows"),
        (F.col("item_rows") - F.coalesce(F.col("stage_rows"), F.lit(0))).cast("long").alias("removed_rows"),
        F.coalesce(F.col("multi_version_ids"), F.lit(0)).cast("long").alias("multi_version_ids"),
    )
    return out


def stale_items(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per load day: items that match a role search but fall outside the look-back window."""
    rows = (
        candidate_rows(pages, cap)
        .where(F.col("matched") & ~F.col("inside"))
        .dropDuplicates(["page_uid", "item_pos"])
    )
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("id").alias("vacancies"),
        F.min("published_at").alias("oldest"),
        F.count_if(F.col("published_at").isNull()).alias("null_published"),
    )


def archived_flag_audit(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per load day, how the archived flag arrives, and how many items count as archived."""
    items = _kept_items(pages, cap).select("page_uid", "item_pos", "load_day", F.col("it.archived").alias("a"))
    items = items.dropDuplicates(["page_uid", "item_pos"])
    js = F.to_json(F.col("a"))
    kind = (
        F.when(F.col("a").isNull(), F.lit("absent"))
        .when(js == F.lit("true"), F.lit("json_true"))
        .when(js == F.lit("false"), F.lit("json_false"))
        .when(js == F.lit('"true"'), F.lit("string_true"))
        .when(js == F.lit('"false"'), F.lit("string_false"))
        .when(js == F.lit("null"), F.lit("null"))
        .otherwise(F.lit("other"))
    )
    return (
        items.withColumn("kind", kind)
        .groupBy("load_day", "kind")
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("kind") == "string_true").alias("archived"))
    )
