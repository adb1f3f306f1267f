"""Reports over the stage history of the three-day scenario, against results worked out by hand."""

from decimal import Decimal

import pytest

from jobvault.operators import reports
from tests import scenario as sc

D1, D2, D3 = sc.D1, sc.D2, sc.D3


@pytest.fixture(scope="module")
def stage(spark):
    return sc.stage(spark).cache()


def _rows(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_salary_changes(stage):
    got = _rows(reports.salary_changes(stage), "id", "load_day", "prev_day", "salary_from", "salary_to", "prev_from", "prev_to")
    assert got == {(1, D2, D1, Decimal(200), Decimal(400), Decimal(100), Decimal(200))}


def test_employer_renames(stage):
    got = _rows(reports.employer_renames(stage), "employer_id", "load_day", "prev_day", "old_name", "new_name")
    assert got == {(10, D2, D1, "Acme", "Acme Ltd")}


def test_vacancy_lifetimes(stage):
    cols = ["id", "first_day", "last_day", "days_seen", "versions", "publications", "span_days"]
    got = _rows(reports.vacancy_lifetimes(stage), *cols)
    changed = {(1, D1, D2, 2, 2, 2, 1), (2, D1, D2, 2, 2, 1, 0), (3, D1, D3, 2, 2, 2, 32)}
    assert got == changed | {(i, D1, D1, 1, 1, 1, 0) for i in (4, 5, 6, 7)}


def test_unclassified_titles(stage):
    assert _rows(reports.unclassified_titles(stage), "vacancy_name", "vacancies", "first_day") == {("data engineer", 1, D1)}


def test_hidden_employer_share(stage):
    got = _rows(reports.hidden_employer_share(stage), "load_day", "type", "vacancies", "hidden", "share")
    assert got == {
        (D1, "Data Engineer", 4, 0, 0.0),
        (D1, "Data Analyst", 1, 1, 1.0),
        (D1, "Data Scientist", 1, 0, 0.0),
        (D2, "Data Engineer", 2, 0, 0.0),
        (D3, "Data Engineer", 1, 0, 0.0),
    }


def test_salary_by_currency(stage):
    cols = ["salary_currency", "offers", "vacancies", "avg_from", "avg_to", "min_from", "max_to", "gross_share"]
    assert _rows(reports.salary_by_currency(stage), *cols) == {
        ("RUR", 5, 4, 175.0, 220.0, Decimal(100), Decimal(400), 0.6),
        ("USD", 1, 1, 1000.0, 2000.0, Decimal(1000), Decimal(2000), 0.0),
    }
