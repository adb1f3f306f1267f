"""Jobs over the smallest landing folder: streams equal their batch forms, restarts equal replays."""

import collections
import datetime as dt
import json
import os

import pytest

from jobvault import jobs


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_stage_equals_batch_stage(spark, folder):
    batch = jobs.stage_all_days(spark, folder)
    stream = jobs.stream_stage_ingest(spark, folder)
    assert _rows(stream, batch.columns) == _rows(batch)


def test_stream_demand_equals_batch_demand(spark, folder):
    batch = jobs.daily_demand_by_role(spark, folder)
    stream = jobs.stream_daily_demand(spark, folder)
    assert _rows(stream, batch.columns) == _rows(batch)


def test_restart_and_stream_feed_equal_replay(spark, folder):
    cols = ["load_day", "table_name", "row_count", "updated_count", "deleted_count", "rejected"]
    replay = _rows(jobs.vault_replay(spark, folder), cols)
    assert _rows(jobs.vault_restart_after_stop(spark, folder), cols) == replay
    assert _rows(jobs.stream_vault_load(spark, folder), cols) == replay


def test_fetch_monitor_counts_each_file_once(spark, folder):
    got = {(r.window_start, r.http_status): (r.files, r.bytes) for r in jobs.stream_fetch_monitor(spark, folder).collect()}
    seen = {}
    for r in spark.read.parquet(os.path.join(folder, "result_pages.parquet")).collect():
        seen[r.page_uid] = r
    want = collections.defaultdict(lambda: [0, 0])
    for r in seen.values():
        hour = r.fetched_at.replace(minute=0, second=0, microsecond=0)
        k = (hour, r.http_status)
        want[k][0] += 1
        want[k][1] += len(r.body.encode("utf-8")) if r.body is not None else 0
    assert got == {k: tuple(v) for k, v in want.items()}


def test_hubs_only_grow_and_vault_is_clean(spark, folder):
    rep = jobs.vault_replay(spark, folder).where("table_name like 'hub_%'").orderBy("table_name", "load_day").collect()
    by = collections.defaultdict(list)
    for r in rep:
        by[r.table_name].append(r.row_count)
    for counts in by.values():
        assert counts == sorted(counts)
    bad = jobs.vault_integrity_check(spark, folder).where("duplicate_keys + orphan_refs + null_required > 0")
    assert bad.count() == 0


def test_landing_scan_matches_plain_json_reading(spark, folder):
    got = {r.page_uid: (r.pages, r.found, r.n_items) for r in jobs.landing_scan(spark, folder).collect()}
    want = {}
    for r in spark.read.parquet(os.path.join(folder, "result_pages.parquet")).collect():
        if r.http_status != 200 or r.body is None:
            continue
        try:
            j = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("pages"), int) or isinstance(j.get("pages"), bool):
            continue
        items = j.get("items") or []
        want[r.page_uid] = (j["pages"], j.get("found"), len(items))
    assert got == want


def test_runs_to_resume_starts_at_first_unfinished_day(spark, folder):
    rows = jobs.runs_to_resume(spark, folder).collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    days = [r.load_day for r in rows]
    assert days == sorted(days) and all(b - a == dt.timedelta(days=1) for a, b in zip(days, days[1:]))
