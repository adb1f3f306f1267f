"""The vault's whole history computed in one pass over every load day.

Applying daily batches one after another is inherently sequential: day D's
result depends on the state left by day D-1. But every rule of the load can be
restated over the *sequence of days a key appears in*, which a window function
sees at once:

* a hub row's load date is the first applied day holding the key;
* a type-1 satellite row changes on an applied day exactly when the incoming
  attributes differ (NULLs replaced) from those of the key's previous applied
  appearance, because after every merge the stored values equal the last
  incoming ones up to NULL replacement; the stored values are those of the last
  day that changed them;
* a vacancy is stamped deleted on every applied day at least 31 whole days after
  the publication time stored at that day, so per stored version the stamps form
  a contiguous run of applied days;
* a link's ``date_to`` is the latest applied day after its first one on which
  the pair was absent, i.e. the last applied day if it is absent then, else the
  day before its last run of consecutive appearances.

Days are rejected when their batch gives one satellite key two versions. For
four satellites that is a property of the batch alone; for the salary
satellite it also needs the key to be new, which depends on earlier rejections.
That is solved as a fixed point over the (tiny) set of candidate days: rejecting
a day can only make later keys newer, so the iteration only grows and stops
after a few rounds.

The result is the same as replaying the days with the incremental loader in
:mod:`jobvault.operators.vault`, which the tests check, at the cost of a few
shuffles on the entity keys instead of one job per day and table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobvault.functions import rules
from jobvault.operators.entities import (
    AREA,
    DEFAULT_SOURCE,
    ENTITIES,
    LINKED,
    SALARY,
    TABLES,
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


def calendar(pages: DataFrame) -> DataFrame:
    """Every date from the first to the last load day of the landed pages."""
    bounds = pages.agg(F.min("load_day").alias("lo"), F.max("load_day").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("load_day"))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _ts(c: Column | str) -> Column:
    return rules.day_ts(F.col(c) if isinstance(c, str) else c)


def _ceil_day(t: Column) -> Column:
    """The first date whose midnight is at or after ``t``."""
    d = F.to_date(t)
    return F.when(rules.day_ts(d) == t, d).otherwise(F.date_add(d, 1))


@dataclass
class History:
    """Final vault, per-day report and audit trails for a replay of all load days.

    ``stage`` holds ``load_day`` plus the sixteen stage columns for every day;
    ``days`` lists every calendar day to apply, including days without rows.
    """

    stage: DataFrame
    days: DataFrame
    source: str = DEFAULT_SOURCE
    materialize: bool = True
    _cache: dict = field(default_factory=dict)

    def part(self, rows: DataFrame) -> History:
        """The history of some of the derived stage rows (see ``s``), with the days and rejections of the whole one."""
        h = History(rows, self.days, self.source, self.materialize)
        h.__dict__ |= {"s": self._keep(rows), "cal": self.cal, "_rejection": self._rejection}
        return h

    # ------------------------------------------------------------------ inputs
    @cached_property
    def s(self) -> DataFrame:
        d = with_derived(self.stage)
        if self.materialize:
            from jobvault.session import shared_dir

            shared_dir(d.sparkSession)
            d = d.checkpoint(eager=True)
        return d

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate that several outputs read (reliable checkpoint)."""
        return df.checkpoint(eager=True) if self.materialize else df

    # -------------------------------------------------------------- rejections
    @cached_property
    def local_conflicts(self) -> DataFrame:
        """Keys given two or more attribute sets within one day's batch (four satellites)."""
        parts = []
        for e in UPSERTED:
            bk = f"bk_{e.name}"
            d = self.s.where(F.col(bk).isNotNull()).select("load_day", F.col(bk).alias("external_id"), *incoming_attrs(e))
            c = (
                d.distinct()
                .groupBy("load_day", "external_id")
                .agg(F.count(F.lit(1)).alias("versions"))
                .where(F.col("versions") >= 2)
            )
            parts.append(c.select("load_day", F.lit(e.sat).alias("table_name"), "external_id", "versions"))
        return _union_all(parts)

    @cached_property
    def salary_candidates(self) -> DataFrame:
        """Salary keys shared by two or more distinct offers within one day's batch."""
        d = self.s.select("load_day", F.col("bk_salary").alias("external_id"), *incoming_attrs(SALARY)).distinct()
        return (
            d.groupBy("load_day", "external_id")
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
        )

    @cached_property
    def _rejection(self) -> tuple[DataFrame, DataFrame]:
        local_days = self.local_conflicts.select("load_day").distinct()
        cand = self.salary_candidates.cache()
        if cand.isEmpty():
            empty = cand.select("load_day", "external_id", "versions").limit(0)
            return local_days.cache(), empty
        appearances = (
            self.s.select("load_day", F.col("bk_salary").alias("external_id"))
            .distinct()
            .join(cand.select("external_id").distinct(), "external_id", "left_semi")
            .cache()
        )
        rejected = local_days.cache()
        n = rejected.count()
        while True:
            first = (
                appearances.join(F.broadcast(rejected), "load_day", "left_anti")
                .groupBy("external_id")
                .agg(F.min("load_day").alias("first_applied"))
            )
            hits = cand.join(first, "external_id", "left").where(
                F.col("first_applied").isNull() | (F.col("first_applied") >= F.col("load_day"))
            )
            grown = local_days.unionByName(hits.select("load_day")).distinct().cache()
            m = grown.count()
            if m == n:
                return grown, hits.select("load_day", "external_id", "versions").cache()
            rejected, n = grown, m

    @property
    def rejected_days(self) -> DataFrame:
        return self._rejection[0]

    @cached_property
    def conflicts(self) -> DataFrame:
        """Conflicting (load_day, table_name, external_id, versions) of every day."""
        sal = self._rejection[1].select("load_day", F.lit(SALARY.sat).alias("table_name"), "external_id", "versions")
        return self.local_conflicts.unionByName(sal)

    # ---------------------------------------------------------------- calendar
    @cached_property
    def cal(self) -> DataFrame:
        """One row per calendar day: rejected flag, applied sequence number and neighbours.

        One row per day, so the unpartitioned windows below run over a table
        bounded by the number of days, never by the data.
        """
        rej = self.rejected_days.withColumn("rejected", F.lit(True))
        c = self.days.join(F.broadcast(rej), "load_day", "left").withColumn(
            "rejected", F.coalesce(F.col("rejected"), F.lit(False))
        )
        w = Window.orderBy("load_day")
        applied_day = F.when(~F.col("rejected"), F.col("load_day"))
        c = (
            c.withColumn("applied", ~F.col("rejected"))
            .withColumn("seq", F.sum(F.col("applied").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("next_applied", F.min(applied_day).over(w.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("prev_applied", F.max(applied_day).over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("last_applied", F.max(applied_day).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("n_applied", F.max("seq").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        )
        return c.cache()

    @cached_property
    def applied(self) -> DataFrame:
        return F.broadcast(self.cal.where(F.col("applied")).select("load_day", "seq"))

    @cached_property
    def sa(self) -> DataFrame:
        """Stage rows of applied days, with the day's applied sequence number."""
        return self.s.join(self.applied, "load_day", "inner")

    # ------------------------------------------------------------- satellites
    def _versions(self, e: Entity) -> DataFrame:
        """One row per (key, applied day) with change flags against the previous appearance."""
        key = f"versions_{e.name}"
        if key in self._cache:
            return self._cache[key]
        bk = f"bk_{e.name}"
        rows = self.sa.where(F.col(bk).isNotNull()).select(
            "load_day", "seq", F.col(bk).alias("external_id"), *incoming_attrs(e)
        ).distinct()
        w = Window.partitionBy("external_id").orderBy("load_day")
        is_first = F.lag("load_day").over(w).isNull()
        rows = rows.withColumn("is_first", is_first)
        for a, kind in e.attrs:
            rows = rows.withColumn(f"d_{a}", ~F.col("is_first") & rules.differs(F.col(a), F.lag(a).over(w), kind))
        changed = reduce(lambda x, y: x | y, [F.col(f"d_{a}") for a in e.attr_names])
        names = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"d_{a}"), F.lit(a)) for a in e.attr_names])))
        rows = rows.withColumn("changed", changed).withColumn("changed_cols", names)
        rows = self._keep(rows)
        self._cache[key] = rows
        return rows

    def _upsert_state(self, e: Entity) -> DataFrame:
        v = self._versions(e)
        start = F.col("is_first") | F.col("changed")
        return v.groupBy("external_id").agg(
            F.min("load_day").alias("first_day"),
            F.max(F.when(F.col("changed"), F.col("load_day"))).alias("last_change_day"),
            F.max_by(F.struct(*e.attr_names), F.when(start, F.col("load_day"))).alias("cur"),
        )

    @cached_property
    def _expiry_segments(self) -> DataFrame:
        """Per stored version of a vacancy: first and last applied day it is stamped deleted."""
        v = self._versions(VACANCY).where(F.col("is_first") | F.col("changed"))
        v = v.select("external_id", F.col("load_day").alias("c"), "published_at")
        v = v.withColumn("c_next", F.lead("c").over(Window.partitionBy("external_id").orderBy("c")))
        cal = self.cal.select("load_day", "next_applied", "prev_applied", "last_applied", "seq")
        x = F.greatest(F.col("c"), _ceil_day(F.col("published_at") + F.expr("INTERVAL 31 DAYS")))
        v = v.withColumn("x", x)
        start = F.broadcast(cal.select(F.col("load_day").alias("x"), F.col("next_applied").alias("e_day")))
        nxt = F.broadcast(cal.select(F.col("load_day").alias("c_next"), F.col("prev_applied").alias("end_before_next")))
        last = self.cal.agg(F.max("last_applied")).scalar()
        v = v.join(start, "x", "left").join(nxt, "c_next", "left")
        seg_end = F.when(F.col("c_next").isNull(), last).otherwise(F.col("end_before_next"))
        v = v.withColumn("seg_end", seg_end)
        return v.where(F.col("e_day").isNotNull() & (F.col("e_day") <= F.col("seg_end"))).select(
            "external_id", "e_day", "seg_end"
        )

    def _expiry_state(self) -> DataFrame:
        return self._expiry_segments.groupBy("external_id").agg(
            F.max("seg_end").alias("deleted_day"), F.min("e_day").alias("first_expired_day")
        )

    # -------------------------------------------------------------------- vault
    def _hub(self, e: Entity) -> DataFrame:
        if e is SALARY:
            first = self.sa.groupBy(F.col("bk_salary").alias("external_id")).agg(F.min("load_day").alias("first_day"))
        else:
            first = self._versions(e).groupBy("external_id").agg(F.min("load_day").alias("first_day"))
        h = first.select(
            rules.surrogate_key(self.source, F.col("external_id")).alias(e.key_col),
            F.lit(self.source).alias("record_source"),
            _ts("first_day").alias("load_date"),
            "external_id",
        )
        if e is AREA:
            h = h.select("*", *[F.lit(None).cast(NTZ).alias(c) for c in ("created_at", "updated_at", "deleted_at")])
        return h.select(*hub_columns(e))

    def _sat(self, e: Entity) -> DataFrame:
        sk = rules.surrogate_key(self.source, F.col("external_id")).alias(e.key_col)
        if e is SALARY:
            st = self.sa.select("load_day", F.col("bk_salary").alias("external_id"), *stored_attrs(e))
            st = st.groupBy("external_id").agg(
                F.min("load_day").alias("first_day"), F.min_by(F.struct(*e.attr_names), F.col("load_day")).alias("cur")
            )
            out = st.select(
                sk,
                "external_id",
                F.lit(self.source).alias("record_source"),
                _ts("first_day").alias("load_date"),
                *[F.col(f"cur.{a}").alias(a) for a in e.attr_names],
                _ts("first_day").alias("created_at"),
                F.lit(None).cast(NTZ).alias("updated_at"),
                F.lit(None).cast(NTZ).alias("deleted_at"),
            )
            return out.select(*sat_columns(e))
        st = self._upsert_state(e)
        deleted = F.lit(None).cast(NTZ)
        if e is VACANCY:
            st = st.join(self._expiry_state(), "external_id", "left")
            deleted = _ts("deleted_day")
        out = st.select(
            sk,
            "external_id",
            F.lit(self.source).alias("record_source"),
            _ts("first_day").alias("load_date"),
            *[F.col(f"cur.{a}").alias(a) for a in e.attr_names],
            _ts("first_day").alias("created_at"),
            _ts("last_change_day").alias("updated_at"),
            deleted.alias("deleted_at"),
        )
        return out.select(*sat_columns(e))

    def _pairs(self, e: Entity) -> DataFrame:
        key = f"pairs_{e.name}"
        if key in self._cache:
            return self._cache[key]
        bk = f"bk_{e.name}"
        ext = f"{e.name}_external_id"
        p = self.sa.where(F.col(bk).isNotNull()).select(
            "load_day", "seq", F.col("bk_vacancy").alias("vacancy_external_id"), F.col(bk).alias(ext)
        ).distinct()
        w = Window.partitionBy("vacancy_external_id", ext).orderBy("seq")
        wa = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        p = p.withColumn("prev_seq", F.lag("seq").over(w)).withColumn("first_seq", F.min("seq").over(wa))
        p = self._keep(p)
        self._cache[key] = p
        return p

    def _link(self, e: Entity) -> DataFrame:
        ext = f"{e.name}_external_id"
        p = self._pairs(e)
        gap = F.col("prev_seq").isNotNull() & (F.col("seq") - F.col("prev_seq") > 1)
        agg = p.groupBy("vacancy_external_id", ext).agg(
            F.min("load_day").alias("first_day"),
            F.max("seq").alias("max_seq"),
            F.max(F.when(gap, F.col("seq") - 1)).alias("last_gap_seq"),
        )
        n = self.cal.agg(F.max("n_applied")).scalar()
        agg = agg.withColumn("to_seq", F.when(F.col("max_seq") < n, n).otherwise(F.col("last_gap_seq")))
        seq_day = F.broadcast(self.cal.where(F.col("applied")).select(F.col("seq").alias("to_seq"), F.col("load_day").alias("to_day")))
        agg = agg.join(seq_day, "to_seq", "left")
        vsk = rules.surrogate_key(self.source, F.col("vacancy_external_id"))
        esk = rules.surrogate_key(self.source, F.col(ext))
        out = agg.select(
            rules.link_key(vsk, esk).alias("link_id"),
            vsk.alias("vacancy_id"),
            esk.alias(e.key_col),
            "vacancy_external_id",
            ext,
            _ts("first_day").alias("date_from"),
            _ts("to_day").alias("date_to"),
        )
        return out.select(*link_columns(e))

    @cached_property
    def vault(self) -> dict[str, DataFrame]:
        """The fourteen tables after the last day; checkpointed, as a published vault would be."""
        out = {}
        for e in ENTITIES:
            out[e.hub] = self._hub(e)
        for e in ENTITIES:
            out[e.sat] = self._sat(e)
        for e in LINKED:
            out[e.link] = self._link(e)
        if self.materialize:
            out = {t: df.checkpoint(eager=True) for t, df in out.items()}
        return out

    # ------------------------------------------------------------ day reports
    @cached_property
    def changes(self) -> DataFrame:
        """Per applied day: stored satellite rows whose incoming attributes changed."""
        parts = [
            self._versions(e)
            .where(F.col("changed"))
            .select("load_day", F.lit(e.sat).alias("table_name"), "external_id", F.col("changed_cols").alias("changed"))
            for e in UPSERTED
        ]
        return _union_all(parts)

    def _new_per_day(self, e: Entity) -> DataFrame:
        if e is SALARY:
            first = self.sa.groupBy(F.col("bk_salary").alias("external_id")).agg(F.min("load_day").alias("load_day"))
        else:
            first = self._versions(e).groupBy("external_id").agg(F.min("load_day").alias("load_day"))
        return first.groupBy("load_day").agg(F.count(F.lit(1)).alias("new"))

    @cached_property
    def _expired_per_day(self) -> DataFrame:
        seg = self._expiry_segments
        cal = self.cal.where(F.col("applied")).select("load_day", "seq")
        def seq_of(c: str) -> DataFrame:
            return F.broadcast(cal.select(F.col("load_day").alias(c), F.col("seq").alias(f"{c}_seq")))

        seg = seg.join(seq_of("e_day"), "e_day").join(seq_of("seg_end"), "seg_end")
        ev = seg.select(F.col("e_day_seq").alias("seq"), F.lit(1).alias("delta")).unionByName(
            seg.select((F.col("seg_end_seq") + 1).alias("seq"), F.lit(-1).alias("delta"))
        )
        ev = ev.groupBy("seq").agg(F.sum("delta").alias("delta"))
        first = self._expiry_state().groupBy(F.col("first_expired_day").alias("load_day")).agg(
            F.count(F.lit(1)).alias("first_time")
        )
        w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        per = cal.join(ev, "seq", "left").withColumn("expired", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w))
        return per.join(first, "load_day", "left").select(
            "load_day", "seq", F.col("expired").cast("long"), F.coalesce(F.col("first_time"), F.lit(0)).cast("long").alias("first_time")
        )

    @cached_property
    def report(self) -> DataFrame:
        """Per calendar day and table: rows after the day, rows updated and stamped deleted on it."""
        parts = []
        for e in ENTITIES:
            new = self._new_per_day(e)
            parts.append(new.select("load_day", F.lit(e.hub).alias("table_name"), "new", F.lit(0).cast("long").alias("updated"), F.lit(0).cast("long").alias("deleted")))
            if e.upsert:
                upd = self._versions(e).where(F.col("changed")).groupBy("load_day").agg(F.count(F.lit(1)).alias("updated"))
            else:
                upd = new.select("load_day", F.lit(0).cast("long").alias("updated")).limit(0)
            sat = new.join(upd, "load_day", "full_outer").select(
                "load_day",
                F.lit(e.sat).alias("table_name"),
                F.coalesce(F.col("new"), F.lit(0)).alias("new"),
                F.coalesce(F.col("updated"), F.lit(0)).alias("updated"),
                F.lit(0).cast("long").alias("deleted"),
            )
            if e is VACANCY:
                ex = self._expired_per_day.select("load_day", F.col("expired").alias("deleted_x"))
                sat = sat.join(ex, "load_day", "full_outer").select(
                    "load_day",
                    "table_name",
                    F.coalesce(F.col("new"), F.lit(0)).alias("new"),
                    F.coalesce(F.col("updated"), F.lit(0)).alias("updated"),
                    F.coalesce(F.col("deleted_x"), F.lit(0)).alias("deleted"),
                ).withColumn("table_name", F.lit(e.sat))
            parts.append(sat)
        for e in LINKED:
            p = self._pairs(e)
            new = p.where(F.col("seq") == F.col("first_seq")).groupBy("load_day").agg(F.count(F.lit(1)).alias("new"))
            old = p.where(F.col("seq") > F.col("first_seq")).groupBy("load_day").agg(F.count(F.lit(1)).alias("present_old"))
            cal = self.cal.where(F.col("applied")).select("load_day", "seq")
            w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
            per = (
                cal.join(new, "load_day", "left")
                .join(old, "load_day", "left")
                .withColumn("new", F.coalesce(F.col("new"), F.lit(0)))
                .withColumn("before", F.coalesce(F.sum("new").over(w), F.lit(0)))
            )
            parts.append(
                per.select(
                    "load_day",
                    F.lit(e.link).alias("table_name"),
                    "new",
                    (F.col("before") - F.coalesce(F.col("present_old"), F.lit(0))).alias("updated"),
                    F.lit(0).cast("long").alias("deleted"),
                )
            )
        metrics = _union_all(
            [p.select("load_day", "table_name", F.col("new").cast("long"), F.col("updated").cast("long"), F.col("deleted").cast("long")) for p in parts]
        )
        grid = self.cal.select("load_day", "rejected").withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in TABLES])))
        g = grid.join(metrics, ["load_day", "table_name"], "left")
        w = Window.partitionBy("table_name").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
        applied = ~F.col("rejected")
        g = g.withColumn("row_count", F.sum(F.when(applied, F.coalesce(F.col("new"), F.lit(0))).otherwise(0)).over(w))
        return g.select(
            "load_day",
            "table_name",
            F.col("row_count").cast("long"),
            F.when(applied, F.coalesce(F.col("updated"), F.lit(0))).otherwise(0).cast("long").alias("updated_count"),
            F.when(applied, F.coalesce(F.col("deleted"), F.lit(0))).otherwise(0).cast("long").alias("deleted_count"),
            F.col("rejected"),
        )

    @cached_property
    def expiry(self) -> DataFrame:
        """Per applied day: vacancies stamped deleted, first stamps, and satellite size."""
        rows = self.report.where(F.col("table_name") == VACANCY.sat).select("load_day", F.col("row_count").alias("vacancies"))
        e = self._expired_per_day
        return e.join(rows, "load_day").select("load_day", "expired", "first_time", "vacancies")
