"""Reference SQL (DuckDB) for queries whose result plain SQL can state, one file per query."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

FILES = {
    "landing_scan": os.path.join(_HERE, "sources", "landing_scan.sql"),
    "page_cap": os.path.join(_HERE, "operators", "page_cap.sql"),
    "fetch_health": os.path.join(_HERE, "operators", "fetch_health.sql"),
    "requirement_terms_by_role": os.path.join(_HERE, "operators", "requirement_terms_by_role.sql"),
    "skill_pay_by_role": os.path.join(_HERE, "operators", "skill_pay_by_role.sql"),
    "runs_to_resume": os.path.join(_HERE, "operators", "runs_to_resume.sql"),
    "load_period": os.path.join(_HERE, "operators", "load_period.sql"),
}


def sql(name: str) -> str:
    with open(FILES[name], encoding="utf-8") as f:
        return f.read()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in FILES}
