"""Streams and the archive over several landed files, with repeats, late pages and stops between two writes.

The pages are made up for the tests.
"""

import datetime as dt
import os

import pytest

from jobvault.operators import reports
from jobvault.schemas import RESULT_PAGES_SCHEMA
from jobvault.sources import archive
from jobvault.streaming import feeds
from tests.test_ingest import item, page

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def seen(i, day):
    return item(i, "Data Engineer", published=f"{day - dt.timedelta(days=1)}T10:00:00+0300")


def land(spark, folder, rows):
    spark.createDataFrame(rows, RESULT_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_demand_is_exact_after_a_stop_between_its_two_writes(spark, work_dir):
    source, root = os.path.join(work_dir, "pages"), os.path.join(work_dir, "out")
    first = [page(1, D2, 0, [seen(1, D2), seen(2, D2)])]
    land(spark, source, first)
    # The stage rows are stored, then the run stops before the counts are written.
    feeds.StageSink(spark, root, D1).process(spark.createDataFrame(first, RESULT_PAGES_SCHEMA), 0).unpersist()
    got = {tuple(r) for r in feeds.daily_demand(spark, source, root, D1).collect()}
    assert got == {(D2, "Data Engineer", 2, 2, 2)}
    # An earlier day lands later, and the first file comes again.
    land(spark, source, [page(2, D1, 0, [seen(1, D1)])])
    land(spark, source, first)
    got = {tuple(r) for r in feeds.daily_demand(spark, source, root, D1).collect()}
    assert got == {(D1, "Data Engineer", 1, 1, 1), (D2, "Data Engineer", 2, 1, 2)}
    assert got == {tuple(r) for r in reports.daily_demand_by_role(feeds.StageSink(spark, root, D1).read()).collect()}


@pytest.mark.parametrize(("run", "checkpoint"), [(feeds.daily_demand, "demand"), (feeds.stage_ingest, "stage"), (lambda spark, source, root, _: feeds.fetch_monitor(spark, source, root), "monitor")])
def test_a_backlog_of_files_is_one_micro_batch(spark, work_dir, run, checkpoint):
    source, root = os.path.join(work_dir, "pages"), os.path.join(work_dir, "out")
    rows = [page(n, D1, 0, [seen(n, D1)]) for n in range(1, 5)]
    spark.createDataFrame(rows, RESULT_PAGES_SCHEMA).repartition(4).write.parquet(source)
    assert run(spark, source, root, D1).count() > 0
    batches = spark.read.text(os.path.join(root, f"_checkpoint_{checkpoint}", "sources", "0", "*"), wholetext=True)
    assert batches.where("value like '%part-%'").count() == 1


def test_fetches_are_counted_once_over_runs_without_stream_state(spark, work_dir):
    source, root = os.path.join(work_dir, "pages"), os.path.join(work_dir, "out")
    first, second = page(1, D1, 0, []), page(2, D2, 0, [])
    for landed in ([first, first], [first, second]):
        land(spark, source, landed)
        got = feeds.fetch_monitor(spark, source, root)
    sizes = spark.createDataFrame([first, second], RESULT_PAGES_SCHEMA).selectExpr("sum(octet_length(body))").first()[0]
    assert tuple(got.selectExpr("sum(files)", "sum(bytes)").first()) == (2, sizes)
    assert not os.path.exists(os.path.join(root, "_checkpoint_monitor", "state"))


def test_streams_hold_few_bodies_at_once(spark, work_dir):
    source, name, seen = os.path.join(work_dir, "pages"), "spark.sql.parquet.columnarReaderBatchSize", []
    land(spark, source, [page(1, D1, 0, [])])
    before = spark.conf.get(name)
    stream = feeds.read_landing_stream(spark, source).writeStream.foreachBatch(lambda df, _: seen.append(spark.conf.get(name)))
    feeds._run(spark, stream, os.path.join(work_dir, "checkpoint"))
    assert seen == [str(feeds.PAGES_AT_ONCE)] and int(before) > feeds.PAGES_AT_ONCE
    assert spark.conf.get(name) == before


def test_a_page_that_lands_after_its_day_was_published_reaches_the_vault(spark, data_dir, work_dir):
    source, root = os.path.join(work_dir, "pages"), os.path.join(work_dir, "out")
    settings = spark.read.parquet(os.path.join(data_dir, "sf0.001", "load_settings.parquet"))
    land(spark, source, [page(1, D1, 0, [seen(1, D1)]), page(2, D2, 0, [seen(2, D2)])])
    feed = feeds.VaultFeed(spark, root, D1, settings, "board")
    feed.run(source, D2)
    assert feed.wh.last_published() == D2
    land(spark, source, [page(3, D1, 0, [seen(3, D1)])])
    report = feed.run(source, D2)
    hub = feed.wh.state()["hub_vacancy"]
    assert hub.count() == 3
    counts = {r["load_day"]: r["row_count"] for r in report.where("table_name = 'hub_vacancy'").collect()}
    assert counts == {D1: 2, D2: 3}


def test_archive_keeps_each_file_once_over_reruns(spark, work_dir):
    target = os.path.join(work_dir, "archive")
    pages = [page(1, D1, 0, []), page(1, D1, 0, []), page(2, D2, 0, [])]
    for rows in (pages, pages, [*pages, page(3, D2, 1, []), page(3, D2, 1, [])]):
        archive.write_archive(spark.createDataFrame(rows, RESULT_PAGES_SCHEMA), target)
    assert sorted(r["page_uid"] for r in archive.read_archive(spark, target).collect()) == [1, 2, 3]
    assert [r["page_uid"] for r in archive.read_archive(spark, target, D1).collect()] == [1]
