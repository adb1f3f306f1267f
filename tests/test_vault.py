"""The vault after each of three days, by the one-pass history and by the day-by-day warehouse."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobvault.operators.entities import TABLES, table_columns
from jobvault.operators.marts import Marts
from jobvault.operators.reports import integrity_check
from jobvault.plans.history import History
from jobvault.plans.warehouse import Warehouse
from tests import scenario as sc

SETTINGS = "id int, name string, value string"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _history(spark, upto):
    st = sc.stage(spark).where(F.col("load_day") <= F.lit(upto))
    ds = sc.days(spark).where(F.col("load_day") <= F.lit(upto))
    return History(st, ds)


@pytest.fixture(scope="module")
def histories(spark):
    return {d: _history(spark, d) for d in (sc.D1, sc.D2, sc.D3)}


@pytest.fixture(scope="module")
def daily(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    wh = Warehouse(spark, root)
    wh.replay(sc.stage(spark), [sc.D1, sc.D2, sc.D3], spark.createDataFrame([], SETTINGS))
    return wh


def test_first_day_salary_keys_and_links(histories):
    v = histories[sc.D1].vault
    keys = sorted(r.external_id for r in v["hub_salary"].collect())
    assert keys == sorted(["100200RURt", "3000.0RURf", "0.080RURf", "0.00.0f", "10002000USDf"])
    assert v["link_vacancy_salary"].count() == 7
    for t in ("link_vacancy_employer", "link_vacancy_experience", "link_vacancy_area"):
        assert v[t].count() == 6
    deleted = {r.external_id for r in v["sat_vacancy"].where(F.col("deleted_at").isNotNull()).collect()}
    assert deleted == {"3"}


def test_second_day_updates_and_closes(histories):
    v = histories[sc.D2].vault
    ts2 = dt.datetime(2024, 2, 2)
    upd = {r.external_id for r in v["sat_vacancy"].where(F.col("updated_at") == ts2).collect()}
    assert upd == {"1"}
    upd = {r.external_id for r in v["sat_employer"].where(F.col("updated_at") == ts2).collect()}
    assert upd == {"10"}
    sal = v["link_vacancy_salary"]
    assert sal.count() == 8 and sal.where(F.col("date_to").isNotNull()).count() == 6
    for t in ("link_vacancy_employer", "link_vacancy_experience", "link_vacancy_area"):
        assert v[t].where(F.col("date_to").isNotNull()).count() == 4
    deleted = {r.external_id: r.deleted_at for r in v["sat_vacancy"].where(F.col("deleted_at").isNotNull()).collect()}
    assert deleted == {"3": ts2, "4": ts2}


def test_third_day_returning_vacancy_keeps_its_stamps(histories):
    v = histories[sc.D3].vault
    ts2, ts3 = dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3)
    for t in ("link_vacancy_employer", "link_vacancy_experience", "link_vacancy_area", "link_vacancy_salary"):
        for r in v[t].collect():
            assert r.date_to == (ts2 if r.vacancy_external_id == "3" else ts3), (t, r)
    sv = {r.external_id: r.deleted_at for r in v["sat_vacancy"].collect()}
    assert sv["3"] == ts2 and sv["4"] == ts3


def test_daily_warehouse_equals_history(spark, histories, daily):
    h = histories[sc.D3]
    state = daily.state()
    for t in TABLES:
        cols = table_columns(t)
        assert _rows(state[t], cols) == _rows(h.vault[t], cols), t
    rep_cols = ["load_day", "table_name", "row_count", "updated_count", "deleted_count", "rejected"]
    assert _rows(daily.report(), rep_cols) == _rows(h.report, rep_cols)


def test_integrity_is_clean(histories):
    bad = integrity_check(histories[sc.D3].vault).where(
        (F.col("duplicate_keys") + F.col("orphan_refs") + F.col("null_required")) > 0
    )
    assert bad.count() == 0


def test_replaying_a_published_day_is_refused(spark, daily):
    with pytest.raises(ValueError):
        daily.write_day(sc.D2, sc.stage(spark).where(F.col("load_day") == F.lit(sc.D2)), spark.createDataFrame([], SETTINGS))


def _mart(spark, h, group, types=None):
    m = Marts(spark, h.vault)
    if group == "role":
        return {r.vacancy_type: r for r in m.by_role().collect()}
    if group == "region":
        return {r.area_name: r for r in m.by_region(types).collect()}
    return {r.employer_name: r for r in m.by_employer(types).collect()}


def test_role_report_first_day(spark, histories):
    m = _mart(spark, histories[sc.D1], "role")
    de = m["Data Engineer"]
    assert (de.cnt_open, de.cnt_salary, de.avg_salary, de.min_salary, de.max_salary) == (3, 2, 135.0, 0.0, 300.0)
    assert de.ratio == pytest.approx(0.45)
    # intern_max holds the minimum and intern_min the maximum.
    assert (de.intern_cnt, de.intern_avg, de.intern_min, de.intern_max) == (2, 20.0, 40.0, 0.0)
    assert (de.no_exp_cnt, de.no_exp_avg, de.no_exp_min, de.no_exp_max) == (2, 20.0, 0.0, 40.0)
    assert (de.junior_cnt, de.junior_avg, de.junior_min, de.junior_max) == (1, 200.0, 200.0, 200.0)
    assert (de.senior_cnt, de.senior_avg) == (1, 300.0)
    da = m["Data Analyst"]
    assert (da.cnt_open, da.cnt_salary, da.avg_salary, da.ratio) == (1, 1, 2000.0, 1.0)
    assert (da.middle_cnt, da.high_exp_cnt, da.high_exp_avg) == (1, 1, 2000.0)
    assert set(m) == {"Data Engineer", "Data Analyst"}


def test_role_report_after_repeat_salary(spark, histories):
    de = _mart(spark, histories[sc.D2], "role")["Data Engineer"]
    assert (de.cnt_open, de.cnt_salary, de.avg_salary, de.min_salary, de.max_salary) == (6, 5, 220.0, 0.0, 400.0)
    assert de.ratio == pytest.approx(0.55)
    assert (de.junior_cnt, de.junior_avg, de.junior_min, de.junior_max) == (1, 300.0, 200.0, 400.0)


def test_region_and_employer_reports(spark, histories):
    r1 = _mart(spark, histories[sc.D1], "region", ["Data Engineer"])
    assert (r1["North"].cnt_open, r1["North"].cnt_salary, r1["North"].avg_salary) == (2, 2, 250.0)
    assert r1["North"].ratio == pytest.approx(5 / 6)
    assert (r1["South"].cnt_open, r1["South"].cnt_salary, r1["South"].avg_salary, r1["South"].max_salary) == (1, 0, 20.0, 40.0)
    e2 = _mart(spark, histories[sc.D3], "employer", ["Data Engineer"])
    assert (e2["Acme Ltd"].cnt_open, e2["Acme Ltd"].avg_salary, e2["Acme Ltd"].ratio) == (5, 300.0, 0.75)
    assert _mart(spark, histories[sc.D1], "region", []) == {}


def test_report_columns_and_numbering(spark, histories):
    df = Marts(spark, histories[sc.D1].vault).by_region(["Data Engineer", "Data Analyst"])
    assert len(df.columns) == 44 and df.columns[:2] == ["id", "area_name"]
    assert df.columns[8:12] == ["intern_cnt", "intern_avg", "intern_max", "intern_min"]
    rows = df.collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))


def test_conflicting_batch_is_rejected(spark, tmp_path):
    extra = sc.row(sc.D2, 2, "Senior Data Engineer II", "2024-01-20 09:00:00", True, (10, "Acme Ltd"), sc.MID, sc.NORTH, ("300", None, "RUR", False))
    rows = sc.ROWS + [extra]
    h = History(sc.stage(spark, rows), sc.days(spark))
    rep = {(r.load_day, r.table_name): r for r in h.report.collect()}
    assert rep[(sc.D2, "sat_vacancy")].rejected
    assert rep[(sc.D2, "hub_vacancy")].row_count == rep[(sc.D1, "hub_vacancy")].row_count
    conf = h.conflicts.collect()
    assert [(c.load_day, c.table_name, c.external_id, c.versions) for c in conf] == [(sc.D2, "sat_vacancy", "2", 2)]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replay(sc.stage(spark, rows), [sc.D1, sc.D2, sc.D3], spark.createDataFrame([], SETTINGS))
    cols = ["load_day", "table_name", "row_count", "updated_count", "deleted_count", "rejected"]
    assert _rows(wh.report(), cols) == _rows(h.report, cols)


def test_colliding_salary_keys_reject_only_when_new(spark):
    a = sc.row(sc.D1, 8, "Data Analyst", "2024-01-31 00:00:00", True, (30, "Cedar"), sc.LOW, sc.NORTH, ("1000", "150000", "RUR", False))
    b = sc.row(sc.D2, 9, "Data Analyst", "2024-02-01 00:00:00", True, (30, "Cedar"), sc.LOW, sc.NORTH, ("10001", "50000", "RUR", False))
    b2 = sc.row(sc.D2, 8, "Data Analyst", "2024-01-31 00:00:00", True, (30, "Cedar"), sc.LOW, sc.NORTH, ("1000", "150000", "RUR", False))
    h = History(sc.stage(spark, [a, b, b2]), sc.days(spark, (sc.D1, sc.D2)))
    assert h.rejected_days.count() == 0
    sal = h.vault["sat_salary"].collect()
    assert [(r.external_id, r.salary_from, r.salary_to) for r in sal] == [("1000150000RURf", Decimal("1000.00"), Decimal("150000.00"))]
    h2 = History(sc.stage(spark, [a.__class__((sc.D1,) + a[1:]), b.__class__((sc.D1,) + b[1:])]), sc.days(spark, (sc.D1,)))
    assert [r.load_day for r in h2.rejected_days.collect()] == [sc.D1]


def test_role_totals_by_day_equal_the_report_after_each_day(spark, histories):
    from jobvault.plans.trends import role_totals_by_day

    cols = ["cnt_open", "cnt_salary", "avg_salary", "min_salary", "max_salary", "ratio"]
    daily = role_totals_by_day(histories[sc.D3]).collect()
    for d in (sc.D1, sc.D2, sc.D3):
        want = {r.vacancy_type: tuple(r[c] for c in cols) for r in Marts(spark, histories[d].vault).by_role().collect()}
        got = {r.vacancy_type: tuple(r[c] for c in cols) for r in daily if r.load_day == d}
        assert got.keys() == want.keys(), d
        for k in want:
            assert got[k] == pytest.approx(want[k]), (d, k)
