"""Loader settings and the load calendar: look-back period, first-load flag, days to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INIT_NAME = "is_init"
FIRST_WINDOW_DAYS = 30
LATER_WINDOW_DAYS = 1


def has_init(settings: DataFrame) -> DataFrame:
    """One row: whether a setting is named exactly ``is_init`` (case and white space count)."""
    return settings.agg(F.count_if(F.col("name") == F.lit(INIT_NAME)).alias("n")).select((F.col("n") > 0).alias("initialised"))


def period_days(settings: DataFrame) -> DataFrame:
    """One row ``period_days``: 30 before the first load, 1 afterwards. The value is never read."""
    return has_init(settings).select(
        F.when(F.col("initialised"), F.lit(LATER_WINDOW_DAYS)).otherwise(F.lit(FIRST_WINDOW_DAYS)).cast("int").alias("period_days")
    )


def record_first_load(settings: DataFrame) -> DataFrame:
    """Settings with ``(1, 'is_init', 'False')`` appended; fails if id 1 is already taken."""
    taken = settings.where(F.col("id") == 1).limit(1).count() > 0
    if taken:
        raise ValueError("setting id 1 already exists; refusing to overwrite it")
    row = settings.sparkSession.createDataFrame([(1, INIT_NAME, "False")], "id int, name string, value string")
    return settings.select("id", "name", "value").unionByName(row)


def load_period(settings: DataFrame) -> tuple[int, DataFrame]:
    """The period of the next load and the settings to publish with it.

    Reading one boolean from a one-row aggregate is the load's control decision,
    like choosing which partition to read; no data passes through the driver.
    """
    initialised = has_init(settings).first()["initialised"]
    if initialised:
        return LATER_WINDOW_DAYS, settings
    return FIRST_WINDOW_DAYS, record_first_load(settings)


def runs_to_resume(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Load days still to run after the scheduler stopped: from the first day not done, in order."""
    bounds = pages.agg(F.min("load_day").alias("lo"), F.max("load_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("load_day"))
    r = runs.select("run_id", "load_day", F.lower(F.trim(F.col("state"))).alias("state"))
    per = r.groupBy("load_day").agg(
        F.countDistinct("run_id").alias("attempts"), F.max((F.col("state") == "success").cast("int")).alias("done")
    )
    d = days.join(per, "load_day", "left").select(
        "load_day", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"), F.coalesce(F.col("done"), F.lit(0)).alias("done")
    )
    first_open = d.where(F.col("done") == 0).agg(F.min("load_day")).scalar()
    todo = d.where(F.col("load_day") >= first_open)
    # One row per calendar day: the single-partition window is bounded by the calendar.
    w = Window.orderBy("load_day")
    return todo.select(F.row_number().over(w).cast("int").alias("seq"), "load_day", "attempts")
