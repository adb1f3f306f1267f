"""Flattening and filtering of built result pages against a plain-Python reading of the rules.

All page bodies below are made up for the tests, including the cut-off and failed responses.
"""

import datetime as dt
import json
from decimal import Decimal

from jobvault.operators import ingest
from jobvault.schemas import RESULT_PAGES_SCHEMA
from jobvault.sources import landing

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def item(i, name, published="2026-03-01T10:00:00+0300", **kw):
    it = {
        "id": str(i),
        "name": name,
        "published_at": published,
        "archived": False,
        "type": {"id": "open", "name": "Open"},
        "employer": {"id": "10", "name": "Acme", "accredited_it_employer": True},
        "experience": {"id": "between1And3", "name": "От 1 года до 3 лет"},
        "area": {"id": "1", "name": "Столичный"},
        "salary": {"from": 100, "to": 200, "currency": "RUR", "gross": True},
        "snippet": {"requirement": "x" * 50, "responsibility": None},
    }
    it.update(kw)
    return it


def page(uid, day, page_no, items, pages=1, status=200, search=1000001, raw=None):
    body = raw if raw is not None else json.dumps({"found": len(items or []), "pages": pages, "page": page_no, "items": items})
    return (uid, search, 1, day, page_no, dt.datetime(2026, 3, 1, 21, 0, 0), status, body)


def build(spark):
    a = item(1, "Junior Data Engineer", archived="true")
    b = item(2, "DATA ANALYST", archived=True, experience={}, salary=None, type=None)
    c = item(3, "Бухгалтер")
    d = item(4, "Data Scientist", employer={"name": "Hidden"}, published="2026-01-01T10:00:00+0500")
    e = item("x9", "Data Engineer")
    f = item(5, "Data Engineer", published="2026-03-02T00:00:00+0000", salary={"from": 150000.5, "to": None, "currency": None})
    g = item(6, "Аналитик данных", experience={"id": "noExperience"})
    rows = [
        page(1, D1, 0, [a, b, c, d, e]),
        page(1, D1, 0, [a, b, c, d, e]),
        page(2, D1, 1, [f], pages=40),
        page(3, D1, 30, [f], pages=40),
        page(4, D1, 0, None, raw='{"found": 0, "pages": 0, "items": null}'),
        page(5, D2, 0, [], status=429, raw='{"error": "too many"}'),
        page(6, D2, 0, [], raw='{"pages": 1, "items": [{"id": "7"'),
        page(7, D2, 0, [g, f]),
        page(8, D2, 1, [g]),
    ]
    return spark.createDataFrame(rows, RESULT_PAGES_SCHEMA)


def test_landing_scan_and_quarantine(spark):
    pages = build(spark)
    scan = {r.page_uid: (r.page_no, r.pages, r.n_items) for r in landing.landing_scan(pages).collect()}
    assert scan == {1: (0, 1, 5), 2: (1, 40, 1), 3: (30, 40, 1), 4: (0, 0, 0), 7: (0, 1, 2), 8: (1, 1, 1)}
    q = {r.page_uid: r.reason for r in landing.quarantine(pages).collect()}
    assert q == {5: "http_status", 6: "not_json_object"}


def test_page_cap(spark):
    kept = {r.page_uid: r.kept for r in ingest.page_cap(build(spark)).collect()}
    assert kept == {1: True, 2: True, 3: False, 4: True, 7: True, 8: False}


def test_flatten_rules(spark):
    flat = {(r.page_uid, r.item_pos): r for r in ingest.flatten_items(build(spark)).collect()}
    assert len(flat) == 5 + 1 + 2
    a, b, c, d, e = (flat[(1, i)] for i in range(5))
    assert a.is_archive is True and b.is_archive is False
    assert a.published_at == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert (b.area_id, b.area_name, b.experience_id, b.salary_from, b.is_gross, b.is_open) == (None, None, None, None, False, False)
    assert (d.employer_id, d.employer_name, d.is_accredited_it_employer) == (None, "Hidden", False)
    assert e.id is None
    g = flat[(7, 0)]
    assert (g.area_id, g.area_name) == (1, None)
    f = flat[(7, 1)]
    assert (f.salary_from, f.salary_to, f.salary_currency, f.is_gross) == (Decimal("150000.50"), None, None, False)


def test_stage_batches(spark):
    pages = build(spark)
    st = ingest.stage_all_days(pages).collect()
    got = sorted((r.load_day, r.id) for r in st)
    # Day 1 looks back 30 days (item 4 is older); day 2 one day, so item 6 from
    # 1 March is outside; copies collapse; the bad id is dropped.
    assert got == [(D1, 1), (D1, 2), (D1, 5), (D2, 5)]
    q = ingest.stage_quarantine(pages).collect()
    assert [(r.page_uid, r.raw_id) for r in q] == [(1, "x9")]
    day2 = ingest.day_stage(pages, D2, 1).collect()
    assert sorted(r.id for r in day2) == [5]
