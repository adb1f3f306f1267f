"""Analytical reports over the stage history and the vault.

All of them are plain aggregations, windows and joins: skewed keys (one
employer holds about a tenth of the items, one area a tenth of the pages) only
ever reach a ``groupBy`` after partial aggregation, and windows are partitioned
by the entity key, never by a hot dimension alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators.components import connected_components
from jobvault.operators.entities import ENTITIES, LINKED, with_derived

STAGE_SALARY = ["salary_from", "salary_to", "salary_currency", "is_gross"]
BAND_WIDTH = 50000


def _typed(stage: DataFrame) -> DataFrame:
    return stage.withColumn("type", rules.classify_type(F.col("vacancy_name")))


# ---------------------------------------------------------------- stage history
def title_classes(stage: DataFrame) -> DataFrame:
    t = stage.where(F.col("vacancy_name").isNotNull()).select("vacancy_name").distinct()
    return t.select(
        "vacancy_name",
        rules.classify_type(F.col("vacancy_name")).alias("type"),
        rules.classify_grade(F.col("vacancy_name")).alias("grade"),
    )


def salary_keys(stage: DataFrame) -> DataFrame:
    d = stage.select(*STAGE_SALARY).distinct()
    return d.withColumn("salary_key", rules.salary_key(*[F.col(c) for c in STAGE_SALARY]))


def area_name_drift(stage: DataFrame, catalog: DataFrame) -> DataFrame:
    pairs = stage.where(F.col("area_id").isNotNull()).groupBy("area_id", "area_name").agg(
        F.countDistinct("load_day").alias("days"), F.min("load_day").alias("first_day"), F.max("load_day").alias("last_day")
    )
    cat = catalog.select("area_id", F.col("name").alias("catalog_name"))
    out = pairs.join(cat, "area_id", "left")
    return out.select(
        "area_id",
        "area_name",
        "catalog_name",
        F.coalesce(F.col("area_name") == F.col("catalog_name"), F.lit(False)).alias("matches"),
        "days",
        "first_day",
        "last_day",
    )


def experience_mix_by_role(stage: DataFrame) -> DataFrame:
    s = _typed(stage).where(F.col("type").isNotNull())
    per = s.groupBy("type", "experience_name").agg(F.countDistinct("id").alias("vacancies"))
    tot = s.groupBy("type").agg(F.countDistinct("id").alias("total"))
    return per.join(tot, "type").select(
        "type", "experience_name", "vacancies", (F.col("vacancies") / F.col("total")).alias("share")
    )


def salary_bands_by_role(stage: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    s = _typed(stage).where(
        F.col("type").isNotNull() & (F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())
    )
    s = s.select("id", "type", "salary_from", "salary_to").distinct()
    value = rules.salary_value(F.col("salary_from"), F.col("salary_to"))
    band = (F.floor(value / F.lit(width)) * F.lit(width)).try_cast("decimal(18,2)")
    return s.withColumn("band", band).groupBy("type", "band").agg(
        F.count(F.lit(1)).alias("offers"), F.countDistinct("id").alias("vacancies")
    )


def hidden_employer_share(stage: DataFrame) -> DataFrame:
    s = _typed(stage).where(F.col("type").isNotNull())
    out = s.groupBy("load_day", "type").agg(
        F.countDistinct("id").alias("vacancies"),
        F.countDistinct(F.when(F.col("employer_id").isNull(), F.col("id"))).alias("hidden"),
    )
    return out.withColumn("share", F.col("hidden") / F.col("vacancies"))


def daily_demand_by_role(stage: DataFrame) -> DataFrame:
    first = stage.groupBy("id").agg(F.min("load_day").alias("first_day"))
    s = _typed(stage).where(F.col("type").isNotNull())
    per = s.groupBy("load_day", "type", "id").agg(F.max(F.col("is_open").cast("int")).alias("any_open"))
    per = per.join(first, "id")
    return per.groupBy("load_day", "type").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count_if(F.col("first_day") == F.col("load_day")).alias("new_vacancies"),
        F.count_if(F.col("any_open") == 1).alias("open_vacancies"),
    )


def vacancy_lifetimes(stage: DataFrame) -> DataFrame:
    others = [c for c in stage.columns if c not in ("id", "load_day")]
    out = stage.groupBy("id").agg(
        F.min("load_day").alias("first_day"),
        F.max("load_day").alias("last_day"),
        F.countDistinct("load_day").alias("days_seen"),
        F.countDistinct(F.struct(*others)).alias("versions"),
        F.countDistinct("published_at").alias("publications"),
        F.min("published_at").alias("p_lo"),
        F.max("published_at").alias("p_hi"),
    )
    return out.select(
        "id",
        "first_day",
        "last_day",
        "days_seen",
        "versions",
        "publications",
        F.timestamp_diff("DAY", F.col("p_lo"), F.col("p_hi")).cast("int").alias("span_days"),
    )


def _agreeing_days(rows: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(key, load_day, cols) for the days on which all of a key's rows agree on ``cols``."""
    per = rows.groupBy(key, "load_day").agg(
        F.count_distinct(F.struct(*cols)).alias("n"), F.any_value(F.struct(*cols)).alias("v")
    )
    return per.where(F.col("n") == 1).select(key, "load_day", *[F.col(f"v.{c}").alias(c) for c in cols])


def salary_changes(stage: DataFrame) -> DataFrame:
    days = _agreeing_days(stage, "id", STAGE_SALARY)
    w = Window.partitionBy("id").orderBy("load_day")
    prev = {c: F.lag(c).over(w) for c in STAGE_SALARY}
    d = days.select("*", F.lag("load_day").over(w).alias("prev_day"), *[prev[c].alias(f"p_{c}") for c in STAGE_SALARY])
    same = F.lit(True)
    for c in STAGE_SALARY:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    d = d.where(F.col("prev_day").isNotNull() & ~same)
    return d.select(
        "id",
        "load_day",
        "prev_day",
        *STAGE_SALARY,
        F.col("p_salary_from").alias("prev_from"),
        F.col("p_salary_to").alias("prev_to"),
        F.col("p_salary_currency").alias("prev_currency"),
        F.col("p_is_gross").alias("prev_gross"),
    )


def employer_renames(stage: DataFrame) -> DataFrame:
    rows = stage.where(F.col("employer_id").isNotNull())
    days = _agreeing_days(rows, "employer_id", ["employer_name"])
    w = Window.partitionBy("employer_id").orderBy("load_day")
    d = days.select(
        "employer_id",
        "load_day",
        F.lag("load_day").over(w).alias("prev_day"),
        F.lag("employer_name").over(w).alias("old_name"),
        F.col("employer_name").alias("new_name"),
    )
    return d.where(F.col("prev_day").isNotNull() & ~F.col("old_name").eqNullSafe(F.col("new_name")))


def unclassified_titles(stage: DataFrame) -> DataFrame:
    s = _typed(stage).where(F.col("vacancy_name").isNotNull() & F.col("type").isNull())
    return s.groupBy("vacancy_name").agg(F.countDistinct("id").alias("vacancies"), F.min("load_day").alias("first_day"))


def salary_by_currency(stage: DataFrame) -> DataFrame:
    s = stage.where(F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())
    s = s.select("id", *STAGE_SALARY).distinct()
    out = s.groupBy("salary_currency").agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("id").alias("vacancies"),
        F.sum("salary_from").alias("sum_from"),
        F.count("salary_from").alias("n_from"),
        F.sum("salary_to").alias("sum_to"),
        F.count("salary_to").alias("n_to"),
        F.min("salary_from").alias("min_from"),
        F.max("salary_to").alias("max_to"),
        F.count_if(F.col("is_gross")).alias("n_gross"),
    )
    return out.select(
        "salary_currency",
        "offers",
        "vacancies",
        (F.col("sum_from").cast("double") / F.col("n_from")).alias("avg_from"),
        (F.col("sum_to").cast("double") / F.col("n_to")).alias("avg_to"),
        "min_from",
        "max_to",
        (F.col("n_gross") / F.col("offers")).alias("gross_share"),
    )


def approx_distinct_vacancies_by_area(stage: DataFrame, rsd: float = 0.01) -> DataFrame:
    s = stage.where(F.col("area_id").isNotNull())
    return s.groupBy("area_id").agg(F.approx_count_distinct("id", rsd).cast("double").alias("estimate"))


def approx_distinct_employers_by_day(stage: DataFrame, rsd: float = 0.01) -> DataFrame:
    s = stage.where(F.col("employer_id").isNotNull())
    return s.groupBy("load_day").agg(F.approx_count_distinct("employer_id", rsd).cast("double").alias("estimate"))


def employer_name_components(stage: DataFrame) -> DataFrame:
    """Connected groups of employer ids that ever carried one name (exact comparison).

    Each id is linked to the smallest id of every name it carried.
    """
    named = stage.where(F.col("employer_id").isNotNull() & F.col("employer_name").isNotNull())
    named = named.select("employer_id", "employer_name").distinct()
    least = named.groupBy("employer_name").agg(F.min("employer_id").alias("least"))
    links = named.join(least, "employer_name").select(F.col("employer_id").alias("a"), F.col("least").alias("b"))
    alone = stage.where(F.col("employer_id").isNotNull()).select(F.col("employer_id").alias("a"), F.col("employer_id").alias("b"))
    label = connected_components(links.union(alone).distinct())
    size = label.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return label.join(size, "component").select(F.col("node").alias("employer_id"), "component", "size")


# ------------------------------------------------------------------------ vault
def _vacancy_types(vault: dict[str, DataFrame]) -> DataFrame:
    return vault["sat_vacancy"].select("vacancy_id", "type", "is_open")


def district_demand(vault: dict[str, DataFrame], catalog: DataFrame) -> DataFrame:
    links = vault["link_vacancy_area"].select("vacancy_id", F.col("area_external_id").try_cast("int").alias("area_id"))
    cat = catalog.select("area_id", F.col("parent_id").alias("district_id"))
    names = catalog.select(F.col("area_id").alias("district_id"), F.col("name").alias("district_name"))
    paid = (
        vault["link_vacancy_salary"]
        .where(F.col("salary_external_id") != F.lit(rules.NO_SALARY_KEY))
        .select("vacancy_id")
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    d = links.join(cat, "area_id", "left").select("vacancy_id", "district_id").distinct()
    d = d.join(_vacancy_types(vault), "vacancy_id").where(F.col("type").isNotNull()).join(paid, "vacancy_id", "left")
    out = d.groupBy("district_id", "type").agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.count_if(F.col("is_open")).alias("open_vacancies"),
        F.count_if(F.coalesce(F.col("paid"), F.lit(False))).alias("with_salary"),
    )
    return out.join(names, "district_id", "left").select(
        "district_id", "district_name", "type", "vacancies", "open_vacancies", "with_salary"
    )


def top_employers_by_role(vault: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` employers with the most open vacancies per role (ties by id text)."""
    links = vault["link_vacancy_employer"].select("vacancy_id", "employer_id", "employer_external_id")
    v = _vacancy_types(vault).where(F.col("type").isNotNull() & F.col("is_open"))
    per = (
        links.join(v, "vacancy_id")
        .select("type", "employer_id", "employer_external_id", "vacancy_id")
        .distinct()
        .groupBy("type", "employer_id", "employer_external_id")
        .agg(F.count(F.lit(1)).alias("open_vacancies"))
    )
    w = Window.partitionBy("type").orderBy(F.col("open_vacancies").desc(), F.col("employer_external_id").asc())
    top = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = vault["sat_employer"].select("employer_id", "employer_name")
    return top.join(names, "employer_id", "left").select(
        "type", "rank", "employer_external_id", "employer_name", "open_vacancies"
    )


def employer_namesakes(vault: dict[str, DataFrame]) -> DataFrame:
    s = vault["sat_employer"].where(F.col("employer_name").isNotNull())
    out = s.groupBy("employer_name").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.array_sort(F.collect_list(F.col("external_id").cast("bigint"))).alias("ids"),
    )
    return out.where(F.col("id_count") >= 2)


def approx_salary_quantiles_by_role(vault: dict[str, DataFrame], accuracy: int = 1_000_000) -> DataFrame:
    from jobvault.operators.marts import vacancy_salary_values

    v = vacancy_salary_values(vault).where(F.col("salary_external_id") != F.lit(rules.NO_SALARY_KEY))
    v = v.join(_vacancy_types(vault).where(F.col("type").isNotNull()), "vacancy_id")
    q = v.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("value_dec").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def surrogate_keys(vault: dict[str, DataFrame]) -> DataFrame:
    parts = [
        vault[e.hub].select(F.lit(e.name).alias("entity"), "external_id", F.col(e.key_col).alias("surrogate"))
        for e in ENTITIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one(table: str, metric: str, value_df: DataFrame) -> DataFrame:
    return value_df.select(F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), F.col("v").cast("long"))


def _dup_count(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v"))


def _null_count(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.agg(F.count_if(cond).alias("v"))


def _missing(df: DataFrame, ref: DataFrame, col: str) -> DataFrame:
    return df.join(ref.select(col).distinct(), col, "left_anti").agg(F.count(F.lit(1)).alias("v"))


def integrity_check(vault: dict[str, DataFrame]) -> DataFrame:
    """Per table: duplicate keys, dangling references and NULLs in required columns.

    Every figure is a one-row aggregate; they are unioned and summed per table,
    so the whole check is a single job whose independent stages run side by side.
    """
    parts = []
    for e in ENTITIES:
        hub = vault[e.hub]
        parts += [
            _one(e.hub, "dup", _dup_count(hub, e.key_col)),
            _one(e.hub, "dup", _dup_count(hub, "external_id")),
            _one(e.hub, "nulls", _null_count(hub, [e.key_col, "record_source", "load_date", "external_id"])),
        ]
    for e in ENTITIES:
        sat = vault[e.sat]
        parts += [
            _one(e.sat, "dup", _dup_count(sat, e.key_col)),
            _one(e.sat, "orphans", _missing(sat, vault[e.hub], e.key_col)),
            _one(e.sat, "nulls", _null_count(sat, [e.key_col, "record_source", "load_date"])),
        ]
    for e in LINKED:
        link = vault[e.link]
        parts += [
            _one(e.link, "dup", _dup_count(link, "link_id")),
            _one(e.link, "orphans", _missing(link, vault["hub_vacancy"], "vacancy_id")),
            _one(e.link, "orphans", _missing(link, vault[e.hub], e.key_col)),
            _one(e.link, "nulls", _null_count(link, ["link_id", "vacancy_id", e.key_col, "date_from"])),
        ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)

    def total(metric: str):
        return F.coalesce(F.sum(F.when(F.col("metric") == metric, F.col("v"))), F.lit(0)).cast("long")

    return allp.groupBy("table_name").agg(
        total("dup").alias("duplicate_keys"), total("orphans").alias("orphan_refs"), total("nulls").alias("null_required")
    )


def stage_typed(stage: DataFrame) -> DataFrame:
    """Stage rows with role and grade, as the satellites store them."""
    return with_derived(stage)


def stored_counts(rows: DataFrame) -> DataFrame:
    """Per table of a vault snapshot: rows, rows ever updated or closed, and vacancies stamped deleted."""
    return rows.groupBy("table_name").agg(
        F.count("*").alias("row_count"), F.count("changed_at").alias("updated_count"), F.count("deleted_at").alias("deleted_count")
    )


def snapshot_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per table, how the rows of two vault snapshots differ by key."""
    key = ["table_name", "external_id", "linked_external_id"]
    values = F.struct(*(c for c in before.columns if c not in key))
    both = before.select(*key, values.alias("old"), F.lit(None).cast(before.select(values).schema[0].dataType).alias("new"), F.lit(1).alias("was"), F.lit(0).alias("is"))
    both = both.unionByName(after.select(*key, F.lit(None).cast(both.schema["old"].dataType).alias("old"), values.alias("new"), F.lit(0).alias("was"), F.lit(1).alias("is")))
    pairs = both.groupBy(*key).agg(F.max("was").alias("was"), F.max("is").alias("is"), F.first("old", True).alias("old"), F.first("new", True).alias("new"))
    counted = pairs.groupBy("table_name").agg(
        F.sum("was").cast("long").alias("rows_before"),
        F.sum("is").cast("long").alias("rows_after"),
        F.count_if(F.col("was") < F.col("is")).alias("added"),
        F.count_if(F.col("was") > F.col("is")).alias("removed"),
        F.count_if((F.col("was") == F.col("is")) & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )
    tables = [t for e in ENTITIES for t in (e.hub, e.sat)] + [e.link for e in LINKED]
    return before.sparkSession.createDataFrame([(t,) for t in tables], "table_name string").join(counted, "table_name", "left").na.fill(0)
