"""The role report's totals as they stood after every load day, without replaying the days.

A vacancy's contribution to the role totals depends only on its stored role
and open flag and on how many area, experience and salary links it has, with
their salary figures. All of these change only on days the vacancy appears. So
each vacancy becomes a few segments of constant contribution, from one of its
appearance days to the next. Counts and sums per day are running sums of the
segments' starts and ends. Minimum and maximum cannot be un-added, so segments
are first reduced per (role, start, end); there are at most days² such
intervals per role, whatever the data size, and only those are spread over
their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators.entities import AREA, EXPERIENCE, SALARY, VACANCY
from jobvault.plans.history import History


def _link_events(h: History, e, **deltas) -> DataFrame:
    p = h._pairs(e).where(F.col("seq") == F.col("first_seq"))
    cols = [F.col("vacancy_external_id").alias("vx"), "load_day"]
    return p.select(*cols, *[F.lit(v).cast("long").alias(k) for k, v in deltas.items()], f"{e.name}_external_id")


def role_totals_by_day(h: History) -> DataFrame:
    """Per calendar day and role: the role report's totals after that day."""
    zero = F.lit(0).cast("long")
    none_dec = F.lit(None).cast("decimal(21,3)")
    base = ["vx", "load_day", "da", "de", "ds", "dnz", "dsum", "dmin", "dmax", "attr"]

    area = _link_events(h, AREA, da=1).select(
        "vx", "load_day", "da", zero.alias("de"), zero.alias("ds"), zero.alias("dnz"),
        none_dec.alias("dsum"), none_dec.alias("dmin"), none_dec.alias("dmax"), F.lit(None).alias("attr"),
    )
    exp = _link_events(h, EXPERIENCE, de=1).select(
        "vx", "load_day", zero.alias("da"), "de", zero.alias("ds"), zero.alias("dnz"),
        none_dec.alias("dsum"), none_dec.alias("dmin"), none_dec.alias("dmax"), F.lit(None).alias("attr"),
    )
    sal_sat = h.vault[SALARY.sat].select(
        F.col("external_id").alias("salary_external_id"), "salary_from", "salary_to"
    )
    sal = _link_events(h, SALARY, ds=1).join(sal_sat, "salary_external_id")
    value = rules.salary_value(F.col("salary_from"), F.col("salary_to")).cast("decimal(21,3)")
    sal = sal.select(
        "vx", "load_day", zero.alias("da"), zero.alias("de"), "ds",
        (F.col("salary_from") != F.lit(0).cast("decimal(18,2)")).cast("long").alias("dnz"),
        value.alias("dsum"), value.alias("dmin"), value.alias("dmax"), F.lit(None).alias("attr"),
    )
    v = h._versions(VACANCY).where(F.col("is_first") | F.col("changed"))
    attrs = v.select(
        F.col("external_id").alias("vx"), "load_day", zero.alias("da"), zero.alias("de"), zero.alias("ds"),
        zero.alias("dnz"), none_dec.alias("dsum"), none_dec.alias("dmin"), none_dec.alias("dmax"),
        F.struct("type", "is_open").alias("attr"),
    )
    attr_type = attrs.schema["attr"].dataType
    parts = [df.select(*base[:-1], F.col("attr").cast(attr_type).alias("attr")) for df in (area, exp, sal)] + [attrs]
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    day = ev.groupBy("vx", "load_day").agg(
        F.sum("da").alias("da"), F.sum("de").alias("de"), F.sum("ds").alias("ds"), F.sum("dnz").alias("dnz"),
        F.sum("dsum").alias("dsum"), F.min("dmin").alias("dmin"), F.max("dmax").alias("dmax"),
        F.max("attr").alias("attr"),
    )
    w = Window.partitionBy("vx").orderBy("load_day")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    st = day.select(
        "load_day",
        F.lead("load_day").over(w).alias("end_day"),
        F.sum("da").over(run).alias("a"),
        F.sum("de").over(run).alias("e"),
        F.sum("ds").over(run).alias("s"),
        F.sum("dnz").over(run).alias("nz"),
        F.sum("dsum").over(run).alias("sum_v"),
        F.min("dmin").over(run).alias("min_v"),
        F.max("dmax").over(run).alias("max_v"),
        F.last("attr", ignorenulls=True).over(run).alias("attr"),
    )
    st = st.where((F.col("a") >= 1) & (F.col("e") >= 1) & F.col("attr.type").isNotNull())
    w_ = F.col("a") * F.col("e")
    s1 = F.greatest(F.col("s"), F.lit(1))
    st = st.select(
        F.col("attr.type").alias("vacancy_type"),
        "load_day",
        "end_day",
        F.lit(1).cast("long").alias("vac"),
        F.when(F.col("attr.is_open"), w_ * s1 * s1).otherwise(0).cast("long").alias("open"),
        (w_ * F.col("nz") * F.col("s")).cast("long").alias("cs"),
        F.coalesce((w_ * F.col("s")).cast("decimal(18,0)") * F.col("sum_v"), F.lit(0)).cast("decimal(38,3)").alias("sm"),
        (w_ * F.col("s") * F.col("s")).cast("long").alias("n"),
        "min_v",
        "max_v",
    ).cache()

    measures = ["vac", "open", "cs", "sm", "n"]
    starts = st.select("vacancy_type", "load_day", *measures)
    ends = st.where(F.col("end_day").isNotNull()).select(
        "vacancy_type", F.col("end_day").alias("load_day"), *[(-F.col(m)).alias(m) for m in measures]
    )
    deltas = starts.unionByName(ends).groupBy("vacancy_type", "load_day").agg(*[F.sum(m).alias(m) for m in measures])

    # One row per (role, day): the fixed role labels spread over the calendar.
    labels = F.array(*[F.lit(label) for label, _ in rules.ROLE_RULES])
    grid = h.cal.select("load_day", F.explode(labels).alias("vacancy_type"))
    g = grid.join(deltas, ["vacancy_type", "load_day"], "left")
    wr = Window.partitionBy("vacancy_type").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    for m in measures:
        g = g.withColumn(m, F.sum(F.coalesce(F.col(m), F.lit(0))).over(wr))

    last_day = h.cal.agg(F.max("load_day")).scalar()
    mm = st.where(F.col("min_v").isNotNull()).groupBy("vacancy_type", "load_day", "end_day").agg(
        F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v")
    )
    stop = F.coalesce(F.date_sub(F.col("end_day"), 1), last_day)
    mm = mm.select("vacancy_type", "min_v", "max_v", F.explode(F.sequence("load_day", stop)).alias("load_day"))
    mm = mm.groupBy("vacancy_type", "load_day").agg(F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v"))

    out = g.where(F.col("vac") > 0).join(mm, ["vacancy_type", "load_day"], "left")
    avg = F.coalesce(F.col("sm").cast("double") / F.when(F.col("n") > 0, F.col("n")), F.lit(0.0))
    mx = F.coalesce(F.col("max_v").cast("double"), F.lit(0.0))
    return out.select(
        "load_day",
        "vacancy_type",
        F.col("open").alias("cnt_open"),
        F.col("cs").alias("cnt_salary"),
        avg.alias("avg_salary"),
        F.coalesce(F.col("min_v").cast("double"), F.lit(0.0)).alias("min_salary"),
        mx.alias("max_salary"),
        (avg / F.when(mx == 0, F.lit(1.0)).otherwise(mx)).alias("ratio"),
    )
