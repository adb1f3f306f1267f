"""The three 44-column demand and salary reports, and the rows behind them.

Report semantics (kept exactly, although some look surprising):

* the salary figure is ``from + to / 2`` over the stored bounds (missing = 0);
* a vacancy with *m* group links (area or employer), *e* experience links and
  *s* salary links enters the totals ``m * e * max(s, 1)`` times on the row side
  and is joined to its *s* salary figures again on vacancy alone, so it weighs
  ``m * e * s * s``; closed links and expired vacancies all count;
* ``cnt_salary`` counts rows whose stored lower bound is neither NULL nor 0;
* buckets count distinct vacancies, and in the ``intern`` and ``lead`` buckets
  the column named ``_max`` holds the minimum and ``_min`` the maximum;
* groups are names: namesakes merge, and a NULL name gets totals but zero
  buckets because buckets are matched by equality.

Instead of materialising that fan-out (quadratic in a vacancy's salary
history), each vacancy is reduced to one row per group with its multiplicities
and salary aggregates, and the weighted sums are taken from those rows. The
results are identical, and the joins stay linear in the number of links.

The aggregation is written once, as SQL generated from the bucket table, and
serves both the DataFrame functions and the SQL table functions
``mart_by_role()``, ``mart_by_region(types)`` and ``mart_by_employer(types)``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.schemas import MART_BUCKETS

GROUPS = {"role": "vacancy_type", "region": "area_name", "employer": "employer_name"}

MART_MEASURES = ["cnt_open", "cnt_salary", "avg_salary", "min_salary", "max_salary", "ratio"]


def mart_columns(group_name: str) -> list[str]:
    cols = ["id", group_name, *MART_MEASURES]
    for prefix, _, _, order in MART_BUCKETS:
        cols += [f"{prefix}_cnt", f"{prefix}_avg", f"{prefix}_{order[0]}", f"{prefix}_{order[1]}"]
    return cols


# --------------------------------------------------------------------------- rows
def vacancy_salary_values(vault: dict[str, DataFrame]) -> DataFrame:
    """One row per salary link of a stored vacancy with its exact figure (``value_dec``)."""
    sv = vault["sat_vacancy"].select("vacancy_id")
    link = vault["link_vacancy_salary"].select("vacancy_id", "salary_id", "vacancy_external_id", "salary_external_id")
    sal = vault["sat_salary"].select("salary_id", "salary_from", "salary_to")
    v = link.join(sv, "vacancy_id", "left_semi").join(sal, "salary_id", "inner")
    return v.select(
        "vacancy_id",
        "salary_id",
        "vacancy_external_id",
        "salary_external_id",
        "salary_from",
        rules.salary_value(F.col("salary_from"), F.col("salary_to")).alias("value_dec"),
    )


def vacancy_rows(vault: dict[str, DataFrame], entity: str) -> DataFrame:
    """The joined rows a report aggregates, every stored link kept (``entity`` = area or employer)."""
    name = f"{entity}_name"
    sv = vault["sat_vacancy"].select(
        "vacancy_id", F.col("external_id").alias("vacancy_external_id"), "vacancy_name", "is_open", "type", "grade"
    )
    # All links meet on the vacancy first, by which they are stored; names and bounds follow.
    r = sv.join(vault[f"link_vacancy_{entity}"].select("vacancy_id", f"{entity}_id"), "vacancy_id")
    r = r.join(vault["link_vacancy_experience"].select("vacancy_id", "experience_id"), "vacancy_id")
    r = r.join(vault["link_vacancy_salary"].select("vacancy_id", "salary_id"), "vacancy_id", "left")
    r = r.join(vault[f"sat_{entity}"].select(f"{entity}_id", name), f"{entity}_id")
    r = r.join(vault["sat_experience"].select("experience_id", "experience_name"), "experience_id")
    r = r.join(vault["sat_salary"].select("salary_id", "salary_from", "salary_to"), "salary_id", "left")
    return r.select(
        "vacancy_external_id", "vacancy_name", "is_open", "type", "grade", name, "experience_name", "salary_from", "salary_to"
    )


# ------------------------------------------------------------------ weighted bases
def _salary_per_vacancy(vault: dict[str, DataFrame]) -> DataFrame:
    v = vacancy_salary_values(vault)
    zero = F.lit(0).cast("decimal(18,2)")
    return v.groupBy("vacancy_id").agg(
        F.count(F.lit(1)).alias("s"),
        F.count_if(F.coalesce(F.col("salary_from"), zero) != zero).alias("nz"),
        F.sum("value_dec").cast("decimal(30,3)").alias("sum_v"),
        F.min("value_dec").alias("min_v"),
        F.max("value_dec").alias("max_v"),
    )


def _experience_per_vacancy(vault: dict[str, DataFrame]) -> DataFrame:
    x = vault["link_vacancy_experience"].select("vacancy_id", "experience_id").join(
        vault["sat_experience"].select("experience_id", "experience_name"), "experience_id"
    )
    return x.groupBy("vacancy_id", "experience_name").agg(F.count(F.lit(1)).alias("e_x"))


def _group_per_vacancy(vault: dict[str, DataFrame], group: str) -> DataFrame:
    """(vacancy_id, g, m): the group a vacancy reports under, with link multiplicity."""
    if group == "employer":
        links = vault["link_vacancy_employer"].select("vacancy_id", "employer_id").join(
            vault["sat_employer"].select("employer_id", F.col("employer_name").alias("g")), "employer_id"
        )
        return links.groupBy("vacancy_id", "g").agg(F.count(F.lit(1)).alias("m"))
    links = vault["link_vacancy_area"].select("vacancy_id", "area_id").join(
        vault["sat_area"].select("area_id", F.col("area_name").alias("g")), "area_id"
    )
    if group == "region":
        return links.groupBy("vacancy_id", "g").agg(F.count(F.lit(1)).alias("m"))
    # Per role: the area links are still required and still multiply.
    m = links.groupBy("vacancy_id").agg(F.count(F.lit(1)).alias("m"))
    t = vault["sat_vacancy"].select("vacancy_id", F.col("type").alias("g"))
    return m.join(t, "vacancy_id").select("vacancy_id", "g", "m")


def weighted_bases(vault: dict[str, DataFrame], group: str) -> tuple[DataFrame, DataFrame]:
    """Per-vacancy rows for the totals and grade buckets, and for the experience buckets."""
    vac = vault["sat_vacancy"].select("vacancy_id", "type", "grade", "is_open")
    gm = _group_per_vacancy(vault, group)
    ex = _experience_per_vacancy(vault)
    e_tot = ex.groupBy("vacancy_id").agg(F.sum("e_x").alias("e"))
    sal = _salary_per_vacancy(vault)
    core = gm.join(vac, "vacancy_id").join(sal, "vacancy_id", "left")
    base = core.join(e_tot, "vacancy_id").select(
        "vacancy_id",
        "g",
        "type",
        "grade",
        "is_open",
        (F.col("m") * F.col("e")).alias("w"),
        F.coalesce(F.col("s"), F.lit(0)).alias("s"),
        F.coalesce(F.col("nz"), F.lit(0)).alias("nz"),
        "sum_v",
        "min_v",
        "max_v",
    )
    base_x = core.where(F.col("s") >= 1).join(ex, "vacancy_id").select(
        "vacancy_id",
        "g",
        "type",
        "experience_name",
        (F.col("m") * F.col("e_x")).alias("w"),
        "s",
        "sum_v",
        "min_v",
        "max_v",
    )
    return base, base_x


# --------------------------------------------------------------------- SQL body
def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Ranges in which the groups of a long report are numbered.
NUMBERED_RANGES = 256


def numbering_sql(groups: str, ranges: int = NUMBERED_RANGES) -> str:
    """SQL of ``numbered``: each name ``g`` in ``groups`` once, with its place ``id`` among all names, from 1.

    A window over all names would sort them in one task. The names with the
    smallest hashes, a chance choice that every run makes alike, cut them into
    ranges instead; only one row per range is summed up in order. A missing
    name comes last.
    """
    return f"""
names AS (SELECT DISTINCT g FROM {groups}),
cuts AS (
  SELECT sort_array(collect_list(g)) AS cuts
  FROM (SELECT g FROM names WHERE g IS NOT NULL ORDER BY xxhash64(g), g LIMIT {ranges - 1})
),
placed AS (
  SELECT g, CASE WHEN g IS NULL THEN {ranges} ELSE size(filter(cuts, x -> x <= g)) END AS part
  FROM (SELECT g, (SELECT cuts FROM cuts) AS cuts FROM names)
),
ranges AS (SELECT part, sum(n) OVER (ORDER BY part) - n AS ahead FROM (SELECT part, count(*) AS n FROM placed GROUP BY part)),
numbered AS (SELECT g, ahead + row_number() OVER (PARTITION BY part ORDER BY g) AS id FROM placed JOIN ranges USING (part))"""


def mart_sql(base_view: str, base_x_view: str, group_name: str, type_filter: str) -> str:
    """The aggregation, bucket spread and numbering of one report, as SQL."""
    wide = []
    for prefix, kind, label, order in MART_BUCKETS:
        cond = f"kind = {_lit(kind)} AND label = {_lit(label)}"
        wide.append(f"max(CASE WHEN {cond} THEN cnt END) AS {prefix}_cnt")
        wide.append(f"max(CASE WHEN {cond} THEN CAST(sm AS DOUBLE) / n END) AS {prefix}_avg")
        wide.append(f"max(CASE WHEN {cond} THEN CAST(mn AS DOUBLE) END) AS {prefix}_mn")
        wide.append(f"max(CASE WHEN {cond} THEN CAST(mx AS DOUBLE) END) AS {prefix}_mx")
    sel = []
    for prefix, _, _, order in MART_BUCKETS:
        sel.append(f"CAST(coalesce(w.{prefix}_cnt, 0) AS BIGINT) AS {prefix}_cnt")
        sel.append(f"coalesce(w.{prefix}_avg, 0D) AS {prefix}_avg")
        # The first two measures after _avg are named by ``order`` but hold min, then max.
        sel.append(f"coalesce(w.{prefix}_mn, 0D) AS {prefix}_{order[0]}")
        sel.append(f"coalesce(w.{prefix}_mx, 0D) AS {prefix}_{order[1]}")
    # Roles and areas are few; employer names grow with the data.
    numbering, place, source = "", "row_number() OVER (ORDER BY t.g ASC NULLS LAST)", "t"
    if group_name == GROUPS["employer"]:
        numbering = f",{numbering_sql('b')}"
        place, source = "n.id", "t JOIN numbered n ON t.g <=> n.g"
    weighted = "CAST(CAST(w * s AS DECIMAL(18,0)) * sum_v AS DECIMAL(38,3))"
    return f"""
WITH b AS (SELECT * FROM {base_view} WHERE {type_filter}),
bx AS (SELECT * FROM {base_x_view} WHERE {type_filter}),
tot AS (
  SELECT g,
    CAST(sum(CASE WHEN is_open THEN w * greatest(s, 1) * greatest(s, 1) ELSE 0 END) AS BIGINT) AS cnt_open,
    CAST(sum(w * nz * s) AS BIGINT) AS cnt_salary,
    sum({weighted}) AS sm,
    sum(w * s * s) AS n,
    min(min_v) AS mn,
    max(max_v) AS mx
  FROM b GROUP BY g
),
lg AS (
  SELECT g, 'grade' AS kind, grade AS label, count(*) AS cnt, sum({weighted}) AS sm,
         sum(w * s * s) AS n, min(min_v) AS mn, max(max_v) AS mx
  FROM b WHERE s >= 1 GROUP BY g, grade
  UNION ALL
  SELECT g, 'experience_name' AS kind, experience_name AS label, count(*) AS cnt, sum({weighted}) AS sm,
         sum(w * s * s) AS n, min(min_v) AS mn, max(max_v) AS mx
  FROM bx GROUP BY g, experience_name
),
wide AS (SELECT g, {", ".join(wide)} FROM lg GROUP BY g),
t AS (
  SELECT g, cnt_open, cnt_salary,
    coalesce(CAST(sm AS DOUBLE) / n, 0D) AS avg_salary,
    coalesce(CAST(mn AS DOUBLE), 0D) AS min_salary,
    coalesce(CAST(mx AS DOUBLE), 0D) AS max_salary
  FROM tot
){numbering}
SELECT CAST({place} AS INT) AS id,
  t.g AS {group_name}, t.cnt_open, t.cnt_salary, t.avg_salary, t.min_salary, t.max_salary,
  t.avg_salary / CASE WHEN t.max_salary = 0 THEN 1D ELSE t.max_salary END AS ratio,
  {", ".join(sel)}
FROM {source} LEFT JOIN wide w ON t.g = w.g
ORDER BY id
"""


def _return_ddl(group_name: str) -> str:
    types = {"id": "INT", group_name: "STRING", "cnt_open": "BIGINT", "cnt_salary": "BIGINT"}
    cols = []
    for c in mart_columns(group_name):
        cols.append(f"{c} {types.get(c, 'BIGINT' if c.endswith('_cnt') else 'DOUBLE')}")
    return ", ".join(cols)


class Marts:
    """Reports over one vault; also registers them as SQL table functions.

    The functions are called ``jv_mart_by_role`` and so on. Give each vault a
    prefix of its own to report on several in one session.
    """

    def __init__(self, spark: SparkSession, vault: dict[str, DataFrame], prefix: str = "jv_"):
        self.spark = spark
        self.vault = vault
        self.prefix = prefix
        self._registered = False

    def register(self) -> "Marts":
        """Create the views and the functions ``<prefix>mart_by_role`` etc."""
        if self._registered:
            return self
        p = self.prefix
        for group in GROUPS:
            base, base_x = weighted_bases(self.vault, group)
            base.createOrReplaceTempView(f"{p}{group}_base")
            base_x.createOrReplaceTempView(f"{p}{group}_base_x")
        role_body = mart_sql(f"{p}role_base", f"{p}role_base_x", GROUPS["role"], "type IS NOT NULL")
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {p}mart_by_role() RETURNS TABLE ({_return_ddl(GROUPS['role'])}) RETURN {role_body}"
        )
        for group in ("region", "employer"):
            body = mart_sql(f"{p}{group}_base", f"{p}{group}_base_x", GROUPS[group], "coalesce(array_contains(types, type), false)")
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {p}mart_by_{group}(types ARRAY<STRING>) "
                f"RETURNS TABLE ({_return_ddl(GROUPS[group])}) RETURN {body}"
            )
        self._registered = True
        return self

    def by_role(self) -> DataFrame:
        self.register()
        return self.spark.sql(f"SELECT * FROM {self.prefix}mart_by_role()")

    def _by(self, group: str, types: list[str]) -> DataFrame:
        self.register()
        arr = f"CAST(array({', '.join(_lit(t) for t in types)}) AS ARRAY<STRING>)"
        return self.spark.sql(f"SELECT * FROM {self.prefix}mart_by_{group}({arr})")

    def by_region(self, types: list[str]) -> DataFrame:
        return self._by("region", types)

    def by_employer(self, types: list[str]) -> DataFrame:
        return self._by("employer", types)


def publish_functions(spark: SparkSession, vault: dict[str, DataFrame], folder: str) -> None:
    """Create ``mart.get_vacancies()``, ``mart.get_vacancies_by_region(roles)`` and ``mart.get_vacancies_by_employer(roles)``.

    They are functions of the catalog, not of a session, and read tables written
    to ``folder``. Publishing another vault points the same names at its tables.
    Spark takes no database before the name of a table function, so callers say
    ``USE mart`` first and then ``SELECT * FROM get_vacancies()``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mart LOCATION '{folder}/mart'")
    names = {"role": "get_vacancies", "region": "get_vacancies_by_region", "employer": "get_vacancies_by_employer"}
    for group, name in names.items():
        for table, rows in zip((f"{group}_base", f"{group}_base_x"), weighted_bases(vault, group)):
            rows.write.parquet(f"{folder}/{table}")
            spark.sql(f"CREATE OR REPLACE VIEW mart.{table} AS SELECT * FROM parquet.`{folder}/{table}`")
        chosen = "type IS NOT NULL" if group == "role" else "coalesce(array_contains(roles, type), false)"
        body = mart_sql(f"mart.{group}_base", f"mart.{group}_base_x", GROUPS[group], chosen)
        arguments = "" if group == "role" else "roles ARRAY<STRING>"
        spark.sql(f"CREATE OR REPLACE FUNCTION mart.{name}({arguments}) RETURNS TABLE ({_return_ddl(GROUPS[group])}) RETURN {body}")


def _report_calls() -> str:
    """All roles at once, then each role by region and by employer, in one result; the current database must be ``mart``."""
    rest = ", ".join(mart_columns("group_name")[2:])
    calls = [f"SELECT 'get_vacancies' AS report, CAST(NULL AS STRING) AS role, id, vacancy_type AS group_name, {rest} FROM get_vacancies()"]
    for group in ("region", "employer"):
        for role, _ in rules.ROLE_RULES:
            name = f"get_vacancies_by_{group}"
            calls.append(f"SELECT '{name}', '{role}', id, {GROUPS[group]}, {rest} FROM {name}(array('{role}'))")
    return "\nUNION ALL\n".join(calls)


REPORT_CALLS = _report_calls()


def salary_stats(vault: dict[str, DataFrame], by: str) -> DataFrame:
    """Long-form figures behind the buckets, per (type, grade) or (type, experience_name).

    Same weighting as the reports, but honest minimum and maximum, and every
    label, listed or not, NULL included, forms its own group.
    """
    base, base_x = weighted_bases(vault, "role")
    if by == "grade":
        b = base.where(F.col("type").isNotNull() & (F.col("s") >= 1)).withColumn("label", F.col("grade"))
    else:
        b = base_x.where(F.col("type").isNotNull()).withColumn("label", F.col("experience_name"))
    weighted = (F.col("w") * F.col("s")).cast("decimal(18,0)") * F.col("sum_v")
    out = b.groupBy("type", "label").agg(
        F.countDistinct("vacancy_id").alias("vacancies"),
        F.sum(weighted.cast("decimal(38,3)")).alias("sm"),
        F.sum(F.col("w") * F.col("s") * F.col("s")).alias("n"),
        F.min("min_v").cast("double").alias("min_value"),
        F.max("max_v").cast("double").alias("max_value"),
    )
    return out.select(
        "type",
        F.col("label").alias(by),
        "vacancies",
        (F.col("sm").cast("double") / F.col("n")).alias("avg_value"),
        "min_value",
        "max_value",
    )
