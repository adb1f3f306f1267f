"""Connected components of a graph given as links, in a logarithmic number of shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.session import save_table


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's links by one link from every node to the smallest node it reaches within the batch."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            top = x
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if parent[x] != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, batch.schema.field(0).type), pa.array([root(x) for x in nodes], batch.schema.field(1).type)],
            names=["a", "b"],
        )


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links`` (columns ``a``, ``b``; one orderable type).

    The component is the smallest node that can be reached. Links of a node to
    itself give it a component of its own; links with a null end are left out.
    Each pass first shrinks the links of every batch to a forest, then hangs
    larger neighbours (large star) and smaller neighbours (small star) on the
    smallest one. Passes go on, whatever their number, until every link leads
    straight to a component's smallest node.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    kind = links.schema["a"].dataType.simpleString()
    first = save_table(links, "links")
    edges = first.where("a <> b")
    while True:
        edges = edges.mapInArrow(_forest, f"a {kind}, b {kind}")
        near = _both_ways(edges)
        # Written first: the join then reads two plain shuffles, so a node with very many links can be split over tasks.
        least = save_table(near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_least, "a")
        edges = save_table(
            small.select("a", F.col("m").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below")).union(edges.select("b", F.lit(None)))
        ends = ends.groupBy("node").agg(F.count("below").alias("below"), F.count("*").alias("all"))
        if ends.where("below > 1 or below = 1 and all > 1").isEmpty():
            break
    alone = first.where("a = b").select(F.col("a").alias("node")).distinct()
    alone = alone.join(edges.select(F.col("a").alias("node")), "node", "left_anti")
    roots = edges.select(F.col("b").alias("node")).union(alone).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
