"""One day's vault load: the generic hub, satellite, expiry and link transforms.

Each transform takes the current state of one table and the day's batch and
returns the next state; nothing is updated in place. Surrogate keys are hashes
of the business keys, so no transform needs a lookup against a hub to find
them, and hubs and satellites can be computed independently.

Order within a day, as the loader defines it: hubs, then satellites (merge,
then expiry of vacancies), then link inserts and closes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators.entities import (
    AREA,
    DEFAULT_SOURCE,
    ENTITIES,
    LINKED,
    SALARY,
    UPSERTED,
    VACANCY,
    Entity,
    hub_columns,
    incoming_attrs,
    link_columns,
    sat_columns,
    stored_attrs,
    with_derived,
)

NTZ = "timestamp_ntz"


def _sk(source: str, e: Entity, col: str = "external_id") -> Column:
    return rules.surrogate_key(source, F.col(col))


def hub_next(hub: DataFrame, batch: DataFrame, e: Entity, ts: Column, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Append the business keys not seen before; existing rows never change."""
    bk = f"bk_{e.name}"
    keys = batch.where(F.col(bk).isNotNull()).select(F.col(bk).alias("external_id")).distinct()
    new = keys.join(hub.select("external_id"), "external_id", "left_anti")
    rows = new.select(
        _sk(source, e).alias(e.key_col), F.lit(source).alias("record_source"), ts.alias("load_date"), "external_id"
    )
    if e is AREA:
        rows = rows.select("*", *[F.lit(None).cast(NTZ).alias(c) for c in ("created_at", "updated_at", "deleted_at")])
    return hub.unionByName(rows.select(*hub_columns(e)))


def sat_upsert_next(sat: DataFrame, batch: DataFrame, e: Entity, ts: Column, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Type-1 merge: insert new keys, overwrite changed ones (NULL-replaced comparison)."""
    bk = f"bk_{e.name}"
    inc = batch.where(F.col(bk).isNotNull()).select(F.col(bk).alias("external_id"), *incoming_attrs(e)).distinct()
    s = sat.alias("s")
    i = inc.alias("i")
    j = s.join(i, F.col("s.external_id") == F.col("i.external_id"), "full_outer")
    is_new = F.col("s.external_id").isNull()
    present = F.col("i.external_id").isNotNull()
    changed = (
        ~is_new
        & present
        & reduce(lambda a, b: a | b, [rules.differs(F.col(f"s.{a}"), F.col(f"i.{a}"), k) for a, k in e.attrs])
    )
    take = is_new | changed
    ext = F.coalesce(F.col("s.external_id"), F.col("i.external_id"))
    out = j.select(
        F.coalesce(F.col(f"s.{e.key_col}"), rules.surrogate_key(source, F.col("i.external_id"))).alias(e.key_col),
        ext.alias("external_id"),
        F.coalesce(F.col("s.record_source"), F.lit(source)).alias("record_source"),
        F.coalesce(F.col("s.load_date"), ts).alias("load_date"),
        *[F.when(take, F.col(f"i.{a}")).otherwise(F.col(f"s.{a}")).alias(a) for a in e.attr_names],
        F.coalesce(F.col("s.created_at"), ts).alias("created_at"),
        F.when(changed, ts).otherwise(F.col("s.updated_at")).alias("updated_at"),
        F.col("s.deleted_at").alias("deleted_at"),
    )
    return out.select(*sat_columns(e))


def sat_insert_next(sat: DataFrame, batch: DataFrame, e: Entity, ts: Column, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Insert-only satellite: a key is written once, from its first batch."""
    bk = f"bk_{e.name}"
    inc = batch.select(F.col(bk).alias("external_id"), *stored_attrs(e)).distinct()
    new = inc.join(sat.select("external_id"), "external_id", "left_anti")
    rows = new.select(
        _sk(source, e).alias(e.key_col),
        "external_id",
        F.lit(source).alias("record_source"),
        ts.alias("load_date"),
        *e.attr_names,
        ts.alias("created_at"),
        F.lit(None).cast(NTZ).alias("updated_at"),
        F.lit(None).cast(NTZ).alias("deleted_at"),
    )
    return sat.unionByName(rows.select(*sat_columns(e)))


def expire_vacancies(sat: DataFrame, ts: Column) -> DataFrame:
    """Stamp ``deleted_at = ts`` on every row published 31 whole days or more before ``ts``."""
    return sat.withColumn(
        "deleted_at", F.when(rules.expired(F.col("published_at"), ts), ts).otherwise(F.col("deleted_at"))
    )


def link_next(link: DataFrame, batch: DataFrame, e: Entity, ts: Column, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Insert the new pairs, then close every link whose pair the batch lacks."""
    bk = f"bk_{e.name}"
    ext = f"{e.name}_external_id"
    pairs = batch.where(F.col(bk).isNotNull()).select(
        F.col("bk_vacancy").alias("vacancy_external_id"), F.col(bk).alias(ext)
    ).distinct()
    new = pairs.join(link.select("vacancy_external_id", ext), ["vacancy_external_id", ext], "left_anti")
    vsk = _sk(source, VACANCY, "vacancy_external_id")
    esk = _sk(source, e, ext)
    rows = new.select(
        rules.link_key(vsk, esk).alias("link_id"),
        vsk.alias("vacancy_id"),
        esk.alias(e.key_col),
        "vacancy_external_id",
        ext,
        ts.alias("date_from"),
        F.lit(None).cast(NTZ).alias("date_to"),
    )
    allrows = link.unionByName(rows.select(*link_columns(e)))
    flagged = allrows.join(pairs.withColumn("present", F.lit(True)), ["vacancy_external_id", ext], "left")
    closed = flagged.withColumn("date_to", F.when(F.col("present").isNull(), ts).otherwise(F.col("date_to")))
    return closed.select(*link_columns(e))


def day_conflicts(batch: DataFrame, hub_salary: DataFrame) -> DataFrame:
    """Keys the batch gives two or more versions: (table_name, external_id, versions)."""
    parts = []
    for e in UPSERTED:
        bk = f"bk_{e.name}"
        d = batch.where(F.col(bk).isNotNull()).select(F.col(bk).alias("external_id"), *incoming_attrs(e)).distinct()
        c = d.groupBy("external_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
        parts.append(c.select(F.lit(e.sat).alias("table_name"), "external_id", "versions"))
    d = batch.select(F.col("bk_salary").alias("external_id"), *incoming_attrs(SALARY)).distinct()
    c = d.groupBy("external_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    c = c.join(hub_salary.select("external_id"), "external_id", "left_anti")
    parts.append(c.select(F.lit(SALARY.sat).alias("table_name"), "external_id", "versions"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_day(state: dict[str, DataFrame], stage_batch: DataFrame, ts: Column, source: str = DEFAULT_SOURCE) -> dict[str, DataFrame]:
    """The fourteen tables after applying one batch (conflicts must be checked first)."""
    b = with_derived(stage_batch)
    nxt = {}
    for e in ENTITIES:
        nxt[e.hub] = hub_next(state[e.hub], b, e, ts, source)
    for e in ENTITIES:
        if e.upsert:
            sat = sat_upsert_next(state[e.sat], b, e, ts, source)
            if e is VACANCY:
                sat = expire_vacancies(sat, ts)
        else:
            sat = sat_insert_next(state[e.sat], b, e, ts, source)
        nxt[e.sat] = sat
    for e in LINKED:
        nxt[e.link] = link_next(state[e.link], b, e, ts, source)
    return nxt


def day_report(state: dict[str, DataFrame], ts: Column) -> DataFrame:
    """Per table after a day: rows, rows updated at ``ts`` and vacancies stamped deleted at ``ts``."""
    parts = []
    for e in ENTITIES:
        parts.append((e.hub, state[e.hub], None, None))
    for e in ENTITIES:
        parts.append((e.sat, state[e.sat], "updated_at" if e.upsert else None, "deleted_at" if e is VACANCY else None))
    for e in LINKED:
        parts.append((e.link, state[e.link], "date_to", None))
    rows = []
    for name, df, upd, dele in parts:
        rows.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
                (F.count_if(F.col(upd) == ts) if upd else F.lit(0)).cast("long").alias("updated_count"),
                (F.count_if(F.col(dele) == ts) if dele else F.lit(0)).cast("long").alias("deleted_count"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)
