"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pytest

from jobvault import jobs, reference_sql

TABLES = ["result_pages", "saved_searches", "area_catalog", "load_settings", "load_runs"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder, text):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(text)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.FILES))
def test_job_equals_reference_sql(spark, data_dir, sf, name):
    folder = os.path.join(data_dir, sf)
    cols, want = _duck(folder, reference_sql.sql(name))
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == want
