"""The vault as a log of changes, from which the tables of any published day are rebuilt.

All fourteen tables share one log with a row for each change of a key: it
appeared, its attributes changed, a link went missing or came back. Two stamps
move every day without any change of the data: expired vacancies and missing
links carry the latest load day. They are not stored. They follow from the last
applied day up to the day asked for, so a day's load writes its changes only.

``load_day`` is the day of the change, ``first_day`` the key's first one and
``changed_day`` the day its attributes last changed. ``held_day`` is the stamp a
vacancy or link keeps from before. ``kind`` is ``row`` for a stored row,
``absent`` for a link that the batch lacks, and ``reset`` for a key whose
earlier log a correction replaces. ``conflict`` marks a key to which a day's
batch gives several versions; such a day is rejected and its rows never count.

A replay of many days writes them as one part of the log. ``replaced_day`` is the
day on which a later row of that part takes the row's place, so any day's state is
found there by a filter, without comparing the rows of a key with each other.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators.entities import ENTITIES, LINKED, SALARY, TABLES, UPSERTED, VACANCY, Entity, incoming_attrs, stored_attrs, table_columns
from jobvault.plans.history import History

NTZ = "timestamp_ntz"

ATTRIBUTES = {
    "vacancy_name": "string",
    "published_at": NTZ,
    "is_archive": "boolean",
    "is_open": "boolean",
    "type": "string",
    "grade": "string",
    "employer_name": "string",
    "is_accredited_it_employer": "boolean",
    "experience_name": "string",
    "area_name": "string",
    "salary_from": "decimal(18,2)",
    "salary_to": "decimal(18,2)",
    "salary_currency": "string",
    "is_gross": "boolean",
}
KEY = ["table_name", "external_id", "linked_external_id"]
CHANGE_COLUMNS = [*KEY, "load_day", "first_day", "changed_day", "held_day", "replaced_day", "kind", *ATTRIBUTES]
_TYPES = {c: "string" for c in (*KEY, "kind")} | {c: "date" for c in ("load_day", "first_day", "changed_day", "held_day", "replaced_day")} | ATTRIBUTES
CHANGE_SCHEMA = ", ".join(f"{c} {_TYPES[c]}" for c in CHANGE_COLUMNS)
SNAPSHOT_COLUMNS = [*KEY, "valid_from", "changed_at", "deleted_at", *ATTRIBUTES]

#: Day of the row that ends a key's log before a correction.
RESET_DAY = "1900-01-01"

_KINDS = {a: kind for e in UPSERTED for a, kind in e.attrs}


def _changes(df: DataFrame, table: str, **columns: Column | str) -> DataFrame:
    """Rows of one table in the log's layout; what is not given is null."""
    given = {c: F.col(v) if isinstance(v, str) else v for c, v in columns.items()} | {"table_name": F.lit(table)}
    given.setdefault("kind", F.lit("row"))
    return df.select(*(given.get(c, F.lit(None)).cast(_TYPES[c]).alias(c) for c in CHANGE_COLUMNS))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def history_changes(h: History) -> DataFrame:
    """The log of a whole replay: that of its days loaded one by one, with the day on which each row is replaced."""
    near = F.broadcast(h.cal.select("load_day", "prev_applied"))  # one row per calendar day
    parts = []
    for e in ENTITIES:
        if e is SALARY:
            first = h.sa.select("load_day", F.col("bk_salary").alias("external_id"), *stored_attrs(e)).groupBy("external_id")
            first = first.agg(F.min("load_day").alias("day"), F.min_by(F.struct(*e.attr_names), "load_day").alias("v"))
            parts.append(_changes(first, e.hub, external_id="external_id", load_day="day", first_day="day"))
            parts.append(_changes(first, e.sat, external_id="external_id", load_day="day", first_day="day", **{a: f"v.{a}" for a in e.attr_names}))
            continue
        versions = h._versions(e).where("is_first or changed")
        parts.append(_changes(versions.where("is_first"), e.hub, external_id="external_id", load_day="load_day", first_day="load_day"))
        order = Window.partitionBy("external_id").orderBy("load_day")
        stored = versions.withColumn("first_day", F.min("load_day").over(order)).withColumn("replaced_day", F.lead("load_day").over(order))
        held = {}
        if e is VACANCY:
            # The version before was stamped last on the applied day before this one, if it had expired by then.
            stored = stored.join(near, "load_day")
            stamped = F.when(rules.expired(F.lag("published_at").over(order), rules.day_ts(F.col("prev_applied"))), F.col("prev_applied"))
            stored = stored.withColumn("stamped", stamped).withColumn("held_day", F.max("stamped").over(order))
            held = {"held_day": "held_day"}
        changed = F.when(F.col("changed"), F.col("load_day"))
        parts.append(_changes(stored, e.sat, external_id="external_id", load_day="load_day", first_day="first_day", changed_day=changed, replaced_day="replaced_day", **held, **{a: a for a in e.attr_names}))
    following = F.broadcast(h.cal.where("applied").select((F.col("seq") - 1).alias("last_seq"), F.col("load_day").alias("next_day")))
    for e in LINKED:
        linked = f"{e.name}_external_id"
        order = Window.partitionBy("vacancy_external_id", linked).orderBy("seq")
        pairs = h._pairs(e).withColumn("next_seq", F.lead("seq").over(order)).withColumn("first_day", F.min("load_day").over(order))
        # Of a run of days with the pair, the first one brings it back and the one after its last misses it.
        pairs = pairs.withColumn("begins", F.expr("prev_seq is null or seq > prev_seq + 1")).withColumn("ends", F.expr("next_seq is null or next_seq > seq + 1"))
        runs = pairs.where("begins or ends").withColumn("last_seq", F.when(F.col("ends"), F.col("seq")).otherwise(F.lead("seq").over(order)))
        runs = runs.withColumn("back_day", F.lead("load_day").over(order)).join(following, "last_seq", "left")
        keys = {"external_id": "vacancy_external_id", "linked_external_id": linked, "first_day": "first_day"}
        back = runs.where("begins").join(near, "load_day")
        parts.append(_changes(back, e.link, **keys, load_day="load_day", replaced_day="next_day", held_day=F.when(F.col("prev_seq").isNotNull(), F.col("prev_applied"))))
        gone = runs.where("ends and next_day is not null")
        parts.append(_changes(gone, e.link, **keys, load_day="next_day", replaced_day="back_day", kind=F.lit("absent")))
    return _union(parts)


def latest(changes: DataFrame) -> DataFrame:
    """The last change of every key; a later ``version`` of the log goes before an earlier one."""
    rest = [c for c in CHANGE_COLUMNS if c not in KEY]
    last = changes.groupBy(*KEY).agg(F.max_by(F.struct(*rest), F.struct("version", "load_day")).alias("v"))
    return last.select(*KEY, *(f"v.{c}" for c in rest)).where("kind <> 'reset'")


def _stamp(last_applied: Column) -> Column:
    """The day a row is stamped with: the last applied one while it is expired or absent, else the one it keeps."""
    expired = (F.col("table_name") == VACANCY.sat) & rules.expired(F.col("published_at"), rules.day_ts(last_applied))
    return F.when(expired | (F.col("kind") == "absent"), last_applied).otherwise(F.col("held_day"))


def snapshot(rows: DataFrame, last_applied: Column) -> DataFrame:
    """Every row of all fourteen tables after ``last_applied``, from the :func:`latest` change of every key up to it."""
    rows = rows.withColumn("stamp", rules.day_ts(_stamp(last_applied)))
    is_link = F.col("linked_external_id").isNotNull()
    return rows.select(
        *KEY,
        rules.day_ts(F.col("first_day")).alias("valid_from"),
        F.when(is_link, F.col("stamp")).otherwise(rules.day_ts(F.col("changed_day"))).alias("changed_at"),
        F.when(~is_link, F.col("stamp")).alias("deleted_at"),
        *ATTRIBUTES,
    )


def vault_tables(rows: DataFrame, source: str) -> dict[str, DataFrame]:
    """The fourteen tables in their own layouts from the rows of a :func:`snapshot`."""
    own = rules.surrogate_key(source, F.col("external_id"))
    other = rules.surrogate_key(source, F.col("linked_external_id"))
    out = {}

    def table(name: str, columns: dict[str, Column]) -> None:
        held = columns | {"external_id": F.col("external_id"), "record_source": F.lit(source), "load_date": F.col("valid_from")}
        out[name] = rows.where(F.col("table_name") == name).select(*(held.get(c, F.col(c) if c in ATTRIBUTES else F.lit(None).cast(NTZ)).alias(c) for c in table_columns(name)))

    for e in ENTITIES:
        table(e.hub, {e.key_col: own})
        table(e.sat, {e.key_col: own, "created_at": F.col("valid_from"), "updated_at": F.col("changed_at"), "deleted_at": F.col("deleted_at")})
    for e in LINKED:
        names = {"link_id": rules.link_key(own, other), "vacancy_id": own, e.key_col: other, "date_from": F.col("valid_from"), "date_to": F.col("changed_at")}
        table(e.link, names | {"vacancy_external_id": F.col("external_id"), f"{e.name}_external_id": F.col("linked_external_id")})
    return {t: out[t] for t in TABLES}


@cache
def _incoming_rows() -> Column:
    """The log rows that one stage row of ``load_day`` makes, for all fourteen tables.

    Large and the same for every batch, so a load of many days builds it once.
    """
    parts, day = [], F.col("load_day")

    def add(table: str, e: Entity, **columns: Column) -> None:
        given = columns | {"table_name": F.lit(table), "load_day": day, "first_day": day, "kind": F.lit("row")}
        row = F.struct(*(given.get(c, F.lit(None)).cast(_TYPES[c]).alias(c) for c in CHANGE_COLUMNS))
        parts.append(F.when(F.col(f"bk_{e.name}").isNotNull(), row))

    for e in ENTITIES:
        key = F.col(f"bk_{e.name}")
        add(e.hub, e, external_id=key)
        add(e.sat, e, external_id=key, **dict(zip(e.attr_names, stored_attrs(e) if e is SALARY else incoming_attrs(e))))
    for e in LINKED:
        add(e.link, e, external_id=F.col("bk_vacancy"), linked_external_id=F.col(f"bk_{e.name}"))
    return F.explode(F.array_compact(F.array(*parts))).alias("r")


def _incoming(batch: DataFrame, day: Column) -> DataFrame:
    """What a batch says of every key of the fourteen tables, from one pass over its rows."""
    rows = batch.withColumn("load_day", day).select(_incoming_rows()).distinct()
    return rows.groupBy(*(F.col(f"r.{c}").alias(c) for c in KEY)).agg(F.min("r").alias("r"), F.count("*").alias("versions")).select("r.*", "versions")


def day_changes(before: DataFrame, batch: DataFrame, day: Column, last_applied: Column) -> DataFrame:
    """The changes that one day's batch makes to the keys' state ``before`` it (see :func:`latest`).

    ``batch`` holds stage rows with their business keys, ``last_applied`` is the
    applied day before ``day``. One join serves all tables. A salary key keeps its
    first version, so several of them are a conflict only where the key is new.
    """
    same, changes, columns = _day_rules()
    joined = before.alias("a").join(_incoming(batch, day).alias("b"), same, "full_outer")
    return joined.withColumns({"day": day, "last_applied": last_applied}).where(changes).select(*columns)


@cache
def _day_rules() -> tuple[Column, Column, list[Column]]:
    """How :func:`day_changes` joins the state ``a`` with the batch ``b``, which rows are changes, and their columns."""
    day, last_applied = F.col("day"), F.col("last_applied")
    same = reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in KEY])
    # The plain equality lets the join shuffle by the key; links also compare their other end.
    same = (F.col("a.table_name") == F.col("b.table_name")) & (F.col("a.external_id") == F.col("b.external_id")) & same
    known, present = F.col("a.table_name").isNotNull(), F.col("b.table_name").isNotNull()
    is_link = F.coalesce(F.col("a.table_name"), F.col("b.table_name")).startswith("link_")
    upserted = F.col("a.table_name").isin([e.sat for e in UPSERTED])
    differs = reduce(lambda x, y: x | y, [rules.differs(F.col(f"a.{c}"), F.col(f"b.{c}"), kind) for c, kind in _KINDS.items()])
    changed = known & present & upserted & differs
    back = known & present & is_link & (F.col("a.kind") == "absent")
    gone = known & ~present & is_link & (F.col("a.kind") == "row")
    conflict = (F.col("b.versions") > 1) & (~known | (F.col("b.table_name") != SALARY.sat))
    stamped = (F.col("a.table_name") == VACANCY.sat) & rules.expired(F.col("a.published_at"), rules.day_ts(last_applied))
    columns = {
        "load_day": day,
        "first_day": F.coalesce(F.col("a.first_day"), F.col("b.first_day")),
        "changed_day": F.when(changed, day),
        "held_day": F.when(stamped | back, last_applied).otherwise(F.col("a.held_day")),
        "replaced_day": F.lit(None),
        "kind": F.when(conflict, F.lit("conflict")).when(gone, F.lit("absent")).otherwise(F.lit("row")),
    }
    columns |= {c: F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}")) for c in KEY} | {c: F.col(f"b.{c}") for c in ATTRIBUTES}
    return same, ~known | changed | back | gone | conflict, [columns[c].cast(_TYPES[c]).alias(c) for c in CHANGE_COLUMNS]


def violations(rows: DataFrame) -> DataFrame:
    """Rows of a :func:`snapshot` that break a constraint: repeated keys, links without their ends, satellites without hub, missing values."""
    hubs = rows.where(F.col("table_name").startswith("hub_")).select("table_name", "external_id").distinct()
    ends = [F.struct(F.lit(VACANCY.hub).alias("table_name"), F.col("external_id").alias("external_id"))]
    of_link = F.create_map(*(F.lit(x) for e in LINKED for x in (e.link, e.hub)))
    ends.append(F.struct(of_link[F.col("table_name")].alias("table_name"), F.col("linked_external_id").alias("external_id")))
    links = rows.where(F.col("table_name").startswith("link_")).select(F.explode(F.array(*ends)).alias("r")).select("r.*")
    satellites = rows.where(F.col("table_name").startswith("sat_")).select(F.regexp_replace("table_name", "^sat_", "hub_").alias("table_name"), "external_id")
    dangling = links.unionByName(satellites).distinct().join(hubs, ["table_name", "external_id"], "left_anti")
    repeated = rows.groupBy(*KEY).count().where("count > 1").select("table_name", "external_id")
    missing = rows.where("external_id is null or valid_from is null").select("table_name", "external_id")
    return dangling.unionByName(repeated).unionByName(missing)


def day_counts(rows: DataFrame, day: Column) -> DataFrame:
    """Per table of a :func:`snapshot`: rows, rows updated on ``day`` and vacancies stamped deleted on it."""
    at = rules.day_ts(day)
    counted = rows.groupBy("table_name").agg(
        F.count("*").alias("row_count"), F.count_if(F.col("changed_at") == at).alias("updated_count"), F.count_if(F.col("deleted_at") == at).alias("deleted_count")
    )
    names = rows.sparkSession.createDataFrame([(t,) for t in TABLES], "table_name string")
    return names.join(counted, "table_name", "left").na.fill(0)


def _reset(keys: DataFrame) -> DataFrame:
    """Rows that end the earlier log of these keys."""
    given = {c: F.col(c) for c in KEY} | {"load_day": F.lit(RESET_DAY), "kind": F.lit("reset")}
    return keys.select(*(given.get(c, F.lit(None)).cast(_TYPES[c]).alias(c) for c in CHANGE_COLUMNS))


def corrected_changes(whole: History, touched: DataFrame) -> DataFrame:
    """The whole log of every key in the ``touched`` stage rows, as ``whole`` has it now, after a row that ends the earlier one.

    A vacancy's rows decide on its satellite and its links. Of the other
    entities' keys only their own columns matter.
    """
    touched = touched.withColumn("bk_vacancy", F.col("id").cast("string"))
    vacancies = touched.select("bk_vacancy").distinct()
    parts = []
    by_vacancy = whole.part(whole.s.join(vacancies, "bk_vacancy", "left_semi"))
    names = [VACANCY.hub, VACANCY.sat, *(e.link for e in LINKED)]
    parts.append(history_changes(by_vacancy).where(F.col("table_name").isin(names)))
    rows = whole.s
    for e in ENTITIES[1:]:
        key = f"bk_{e.name}"
        found = touched.where(F.col(key).isNotNull()).select(key).distinct().withColumn(f"is_{e.name}", F.lit(True))
        rows = rows.join(found, key, "left").withColumn(key, F.when(F.col(f"is_{e.name}"), F.col(key))).drop(f"is_{e.name}")
    rows = rows.where(F.coalesce(*(F.col(f"bk_{e.name}") for e in ENTITIES[1:])).isNotNull())
    others = [t for e in ENTITIES[1:] for t in (e.hub, e.sat)]
    parts.append(history_changes(whole.part(rows.select(*whole.s.columns))).where(F.col("table_name").isin(others) & F.col("external_id").isNotNull()))
    # Earlier keys of a touched vacancy's links may be gone, so every pair it ever had is ended.
    ended = [touched.where(F.col(f"bk_{e.name}").isNotNull()).select(F.lit(t).alias("table_name"), F.col(f"bk_{e.name}").alias("external_id"), F.lit(None).cast("string").alias("linked_external_id")) for e in ENTITIES for t in (e.hub, e.sat)]
    pairs = by_vacancy.s
    ended += [pairs.where(F.col(f"bk_{e.name}").isNotNull()).select(F.lit(e.link).alias("table_name"), F.col("bk_vacancy").alias("external_id"), F.col(f"bk_{e.name}").alias("linked_external_id")) for e in LINKED]
    return _union([*parts, _reset(_union(ended).distinct())])
