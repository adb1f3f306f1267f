"""Report tables join on the vacancy without a shuffle, and long reports are numbered in ranges.

The rows are made up for the tests.
"""

import os
import re

from pyspark.sql import functions as F

from jobvault.operators.marts import Marts, numbering_sql, vacancy_rows
from jobvault.plans.history import History
from jobvault.plans.report_tables import store_report_tables
from jobvault.plans.warehouse import Warehouse
from tests import scenario as sc


def rows(df):
    return sorted(map(repr, df.collect()))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_tables_equal_the_published_state_and_join_without_a_shuffle(spark, work_dir):
    wh = Warehouse(spark, os.path.join(work_dir, "vault"))
    wh.publish_history(History(sc.stage(spark), sc.days(spark)))
    state, stored = wh.state(), store_report_tables(wh.snapshot(), wh.source, os.path.join(work_dir, "reports"), buckets=3)
    assert stored.keys() == state.keys()
    for name, table in state.items():
        assert stored[name].columns == table.columns and rows(stored[name]) == rows(table), name
    shuffled = re.compile(r"Exchange hashpartitioning\(vacancy_id")
    for entity in ("area", "employer"):
        got = vacancy_rows(stored, entity)
        assert rows(got) == rows(vacancy_rows(state, entity))
        limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
        try:
            assert not shuffled.search(plan(vacancy_rows(stored, entity)))
            assert shuffled.search(plan(vacancy_rows(state, entity)))
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for report in ("by_region", "by_employer"):
        assert rows(getattr(Marts(spark, stored, "stored_"), report)(["Data Engineer"])) == rows(getattr(Marts(spark, state, "state_"), report)(["Data Engineer"]))


def test_names_numbered_in_ranges_follow_their_order(spark):
    names = [None, "", "ООО", *(f"ООО {n % 700}" for n in range(2000)), "a", "Z"]
    spark.createDataFrame([(n,) for n in names], "g string").createOrReplaceTempView("some_names")
    for ranges in (1, 2, 16):
        got = spark.sql(f"WITH {numbering_sql('some_names', ranges)} SELECT * FROM numbered")
        want = [*sorted({n for n in names if n is not None}, key=str.encode), None]
        assert [r.g for r in got.orderBy("id").collect()] == want
        assert got.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()[:] == (1, len(want), len(want))
    spark.sql("DROP VIEW some_names")
