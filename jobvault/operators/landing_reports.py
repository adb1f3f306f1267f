"""Quality reports over the landed pages: fetch health, paging loss and search overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.operators.ingest import PAGE_CAP, kept_expr, page_items
from jobvault.sources.landing import with_parsed

LATE_AFTER_SECONDS = 9 * 3600  # 12 hours after midnight at UTC+3, i.e. 09:00 UTC


def fetch_health(pages: DataFrame) -> DataFrame:
    """Per load day: rows, distinct files, repeats, failed, invalid, empty and late fetches.

    Copies of one file are identical, so every per-file figure is taken after a
    single shuffle on page_uid; the per-day roll-up is then tiny.
    """
    p = with_parsed(pages).select(
        "page_uid",
        "load_day",
        "http_status",
        "fetched_at",
        F.col("reason").isNull().alias("valid"),
        F.coalesce(F.size("j.items"), F.lit(0)).alias("n_items"),
    )
    files = p.groupBy("page_uid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("load_day").alias("load_day"),
        F.any_value("http_status").alias("http_status"),
        F.any_value("fetched_at").alias("fetched_at"),
        F.any_value("valid").alias("valid"),
        F.any_value("n_items").alias("n_items"),
    )
    late = F.unix_micros(F.col("fetched_at")) > (F.unix_date(F.col("load_day")).cast("long") * 86400 + LATE_AFTER_SECONDS) * 1_000_000
    return files.groupBy("load_day").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
        F.count_if((F.col("http_status") == 200) & ~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid") & (F.col("n_items") <= 0)).alias("empty"),
        F.count_if(late).alias("late"),
    )


def page_cap_loss(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per search and day: how much of the reported result the cap and missing pages left unread."""
    v = with_parsed(pages).where(F.col("reason").isNull()).select(
        "page_uid",
        "search_id",
        "load_day",
        "page_no",
        F.col("j.pages").alias("pages"),
        F.col("j.found").alias("found"),
        F.coalesce(F.size("j.items"), F.lit(0)).alias("n_items"),
    )
    v = v.dropDuplicates(["page_uid"]).withColumn("kept", kept_expr(F.col("page_no"), F.col("pages"), cap))
    n = F.greatest(F.col("n_items"), F.lit(0))
    out = v.groupBy("search_id", "load_day").agg(
        F.max("found").alias("found"),
        F.max("pages").alias("reported_pages"),
        F.countDistinct("page_no").alias("valid_pages"),
        F.countDistinct(F.when(F.col("kept"), F.col("page_no"))).alias("kept_pages"),
        F.sum(F.when(F.col("kept"), n).otherwise(0)).cast("long").alias("kept_items"),
        F.sum(F.when(~F.col("kept"), n).otherwise(0)).cast("long").alias("dropped_items"),
    )
    return out.withColumn("unread", (F.col("found") - F.col("kept_items")).cast("long"))


def search_overlap(pages: DataFrame, searches: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per day: how many vacancies were returned by one, two or all three role queries."""
    roles = searches.select("search_id", F.trim(F.col("query_text")).alias("role_query"))
    items = page_items(pages, cap).where(F.col("vacancy_id").isNotNull()).select("load_day", "search_id", "vacancy_id")
    per_vacancy = (
        items.join(roles, "search_id", "inner")
        .groupBy("load_day", "vacancy_id")
        .agg(F.countDistinct("role_query").cast("int").alias("queries"))
    )
    return per_vacancy.groupBy("load_day", "queries").agg(F.count(F.lit(1)).alias("vacancies"))
