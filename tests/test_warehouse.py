"""Published days stay readable, corrections equal a replay, and a daily load goes on where it stopped.

The rows and pages are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from jobvault.operators.marts import Marts
from jobvault.plans import changelog
from jobvault.plans.history import History
from jobvault.plans.warehouse import Warehouse
from tests import scenario as sc

SETTINGS = "id int, name string, value string"


def rows(df):
    return sorted(map(repr, df.collect()))


def upto(spark, day, stage=None):
    stage = sc.stage(spark) if stage is None else stage
    return History(stage.where(F.col("load_day") <= F.lit(day)), sc.days(spark).where(F.col("load_day") <= F.lit(day)))


def test_every_day_reads_back_alike_from_a_backfill_and_from_daily_loads(spark, work_dir):
    whole, daily = Warehouse(spark, os.path.join(work_dir, "a")), Warehouse(spark, os.path.join(work_dir, "b"))
    whole.publish_history(upto(spark, sc.D3))
    daily.replay(sc.stage(spark), [sc.D1, sc.D2, sc.D3], spark.createDataFrame([], SETTINGS))
    assert whole.snapshot(sc.D1 - dt.timedelta(days=1)).count() == 0
    for day in (sc.D1, sc.D2, sc.D3):
        alone = Warehouse(spark, os.path.join(work_dir, str(day)))
        alone.publish_history(upto(spark, day))
        assert rows(whole.snapshot(day)) == rows(daily.snapshot(day)) == rows(alone.snapshot())


def test_a_replayed_day_is_read_without_sorting_or_shuffling_its_log(spark, work_dir):
    # Vacancy 50 leaves on the second day and comes back on the third.
    wh = Warehouse(spark, work_dir)
    again = sc.row(sc.D3, 50, "Data Analyst", "2024-01-31 09:00:00", True, (77, "Elm"), sc.LOW, sc.SOUTH, ("5", None, "RUR", False))
    once = sc.row(sc.D1, 50, "Data Engineer", "2024-01-31 09:00:00", True, (77, "Elm"), sc.LOW, sc.SOUTH, ("5", None, "RUR", False))
    wh.publish_history(upto(spark, sc.D3, sc.stage(spark, [*sc.ROWS, once, again])))
    log = spark.read.schema(f"{changelog.CHANGE_SCHEMA}, version int").parquet(os.path.join(work_dir, "changes", wh.source))
    for day in (sc.D1, sc.D2, sc.D3):
        found = wh._latest(wh._markers(day))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Sort" not in plan
        assert rows(found) == rows(changelog.latest(log.where(F.col("load_day") <= F.lit(day)))), day


def test_a_correction_equals_a_replay_even_where_it_rejects_a_day(spark, work_dir):
    # The late row gives vacancy 2 a second version on the second day, which rejects the day.
    second = sc.row(sc.D2, 2, "Senior Data Engineer II", "2024-01-20 09:00:00", True, (10, "Acme Ltd"), sc.MID, sc.NORTH, ("300", None, "RUR", False))
    other = sc.row(sc.D1, 9, "Data Analyst", "2024-01-31 09:00:00", True, (77, "Elm"), sc.LOW, sc.SOUTH, ("5", None, "RUR", False))
    for late in ([other], [second, other]):
        all_rows = sc.stage(spark, [*sc.ROWS, *late])
        wh, replay = Warehouse(spark, os.path.join(work_dir, f"a{len(late)}")), Warehouse(spark, os.path.join(work_dir, f"b{len(late)}"))
        wh.publish_history(upto(spark, sc.D3))
        replay.publish_history(upto(spark, sc.D3, all_rows))
        assert wh.correct(all_rows, sc.stage(spark, late))
        for day in (sc.D1, sc.D2, sc.D3):
            assert rows(wh.snapshot(day)) == rows(replay.snapshot(day)), day
        assert wh.correct(all_rows, sc.stage(spark, [])) is False and wh.version() == 1


def test_a_day_takes_its_new_state_from_the_log_once(spark, work_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(Warehouse, "_check", lambda self, rows, what: plans.append(rows._jdf.queryExecution().toString()))
    Warehouse(spark, work_dir).apply_day(sc.D1, sc.stage(spark).where(F.col("load_day") == F.lit(sc.D1)))
    assert len(plans) == 1 and "InMemoryRelation" in plans[0]


def test_reports_of_two_vaults_stay_apart(spark):
    one, two = Marts(spark, upto(spark, sc.D1).vault, "one_"), Marts(spark, upto(spark, sc.D3).vault, "two_")
    first = rows(one.by_role())
    assert rows(two.by_role()) != first and rows(one.by_role()) == first
