"""The five vault entities and the fourteen tables built from them.

An entity is a small spec: how its business key is computed from a stage row,
which attributes its satellite keeps and how NULLs compare, and whether the
satellite is upserted (type 1) or written once. The generic hub, satellite and
link transforms are driven entirely by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobvault.functions import rules

DEFAULT_SOURCE = "board"


@dataclass(frozen=True)
class Entity:
    name: str
    attrs: tuple[tuple[str, str], ...]  # (column, kind) with kind text / flag / time / money
    upsert: bool = True

    @property
    def key_col(self) -> str:
        return f"{self.name}_id"

    @property
    def hub(self) -> str:
        return f"hub_{self.name}"

    @property
    def sat(self) -> str:
        return f"sat_{self.name}"

    @property
    def link(self) -> str:
        return f"link_vacancy_{self.name}"

    @property
    def attr_names(self) -> list[str]:
        return [a for a, _ in self.attrs]


VACANCY = Entity(
    "vacancy",
    (
        ("vacancy_name", "text"),
        ("published_at", "time"),
        ("is_archive", "flag"),
        ("is_open", "flag"),
        ("type", "text"),
        ("grade", "text"),
    ),
)
EMPLOYER = Entity("employer", (("employer_name", "text"), ("is_accredited_it_employer", "flag")))
EXPERIENCE = Entity("experience", (("experience_name", "text"),))
AREA = Entity("area", (("area_name", "text"),))
SALARY = Entity(
    "salary",
    (("salary_from", "money"), ("salary_to", "money"), ("salary_currency", "text"), ("is_gross", "flag")),
    upsert=False,
)

ENTITIES = [VACANCY, EMPLOYER, EXPERIENCE, AREA, SALARY]
UPSERTED = [VACANCY, EMPLOYER, EXPERIENCE, AREA]
LINKED = [EMPLOYER, EXPERIENCE, AREA, SALARY]

HUB_TABLES = [e.hub for e in ENTITIES]
SAT_TABLES = [e.sat for e in ENTITIES]
LINK_TABLES = [e.link for e in LINKED]
TABLES = HUB_TABLES + SAT_TABLES + LINK_TABLES


def business_key(entity: Entity) -> Column:
    """Business key text of an entity, computed from a stage row (NULL when absent)."""
    if entity is VACANCY:
        return F.col("id").cast("string")
    if entity is EMPLOYER:
        return F.col("employer_id").cast("string")
    if entity is EXPERIENCE:
        return F.col("experience_id")
    if entity is AREA:
        return F.col("area_id").cast("string")
    return rules.salary_key(F.col("salary_from"), F.col("salary_to"), F.col("salary_currency"), F.col("is_gross"))


def with_derived(stage: DataFrame) -> DataFrame:
    """Stage rows plus role, grade and one business-key column per entity."""
    return stage.withColumns(_derived())


@cache
def _derived() -> dict[str, Column]:
    columns = {"type": rules.classify_type(F.col("vacancy_name")), "grade": rules.classify_grade(F.col("vacancy_name"))}
    return columns | {f"bk_{e.name}": business_key(e) for e in ENTITIES}


def incoming_attrs(entity: Entity) -> list[Column]:
    """Satellite attributes as they arrive in the stage (raw, for conflicts)."""
    return [F.col(a) for a in entity.attr_names]


def stored_attrs(entity: Entity) -> list[Column]:
    """Satellite attributes as stored: the salary satellite keeps missing bounds as 0."""
    if entity is SALARY:
        zero = F.lit(0).cast("decimal(18,2)")
        return [
            F.coalesce(F.col("salary_from"), zero).alias("salary_from"),
            F.coalesce(F.col("salary_to"), zero).alias("salary_to"),
            F.col("salary_currency"),
            F.col("is_gross"),
        ]
    return [F.col(a) for a in entity.attr_names]


def hub_columns(entity: Entity) -> list[str]:
    cols = [entity.key_col, "record_source", "load_date", "external_id"]
    if entity is AREA:
        cols += ["created_at", "updated_at", "deleted_at"]
    return cols


def sat_columns(entity: Entity) -> list[str]:
    return [entity.key_col, "external_id", "record_source", "load_date", *entity.attr_names, "created_at", "updated_at", "deleted_at"]


def link_columns(entity: Entity) -> list[str]:
    return [
        "link_id",
        "vacancy_id",
        entity.key_col,
        "vacancy_external_id",
        f"{entity.name}_external_id",
        "date_from",
        "date_to",
    ]


def table_columns(table: str) -> list[str]:
    for e in ENTITIES:
        if table == e.hub:
            return hub_columns(e)
        if table == e.sat:
            return sat_columns(e)
        if e in LINKED and table == e.link:
            return link_columns(e)
    raise KeyError(table)


NTZ = "timestamp_ntz"


def empty_vault(spark) -> dict[str, DataFrame]:
    """The fourteen tables with no rows, for the first load."""
    types = {
        "record_source": "string",
        "load_date": NTZ,
        "external_id": "string",
        "created_at": NTZ,
        "updated_at": NTZ,
        "deleted_at": NTZ,
        "link_id": "string",
        "vacancy_external_id": "string",
        "date_from": NTZ,
        "date_to": NTZ,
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
    out = {}
    for t in TABLES:
        cols = table_columns(t)
        ddl = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in cols)
        out[t] = spark.createDataFrame([], ddl)
    return out
