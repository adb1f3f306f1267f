"""The vault as reports read it: stored once per published state, bucketed by vacancy.

Reading a table from the change log takes the last change of every key, which is
a shuffle. Reports join and count the same few tables again and again, nearly
always on the vacancy. So the state is read from a base of the log, and all tables
with a ``vacancy_id`` are stored in equal buckets of it. Joins, counts and
reference checks on the vacancy then need no shuffle, and the sizes of the small
satellites are known, so that Spark broadcasts them only while they are small.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from jobvault.plans.changelog import vault_tables
from jobvault.plans.warehouse import side_by_side


def store_report_tables(snapshot: DataFrame, source: str, folder: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the rows of a vault ``snapshot`` to ``folder`` as its fourteen tables and return them.

    Each table reads the snapshot by itself. That of the last published day is a
    plain scan, so no copy sorted by table is made of it first.
    ``buckets`` should grow with the data, like a shuffle; by default there are as
    many as shuffle partitions. Spark keeps bucketing in its catalog only, so the
    bucketed tables are registered there, under names of their own for each call.
    """
    spark = snapshot.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = vault_tables(snapshot, source)
    prefix = f"vault_{uuid.uuid4().hex[:12]}"

    def write(name: str, rows: DataFrame) -> None:
        path = os.path.join(folder, name)
        if "vacancy_id" in rows.columns:
            dealt = rows.repartition(buckets, "vacancy_id").write.bucketBy(buckets, "vacancy_id").sortBy("vacancy_id")
            dealt.option("path", path).saveAsTable(f"{prefix}_{name}")
        else:
            rows.write.parquet(path)

    side_by_side([lambda name=name, rows=rows: write(name, rows) for name, rows in tables.items()])
    return {
        name: spark.table(f"{prefix}_{name}") if "vacancy_id" in rows.columns else spark.read.schema(rows.schema).parquet(os.path.join(folder, name))
        for name, rows in tables.items()
    }
