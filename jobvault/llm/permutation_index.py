"""Approximate nearest neighbours by a permutation index.

Every vector sees a fixed set of pivots in some order of nearness. Close
vectors see them in similar orders. A vector is posted in the files of its
nearest pivots; a query visits the files of its own nearest pivots, ranks the
entries by the footrule distance of the two orders, and computes true distances
for the best of them only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.llm.vectors import best, matrix, meet_in_blocks, usable, width_of

PIVOTS = 128
POSTED = 2
VISITED = 64

#: Share of a file's entries, nearest by footrule, that get a true distance.
RERANKED = 0.25


def choose_pivots(rows: DataFrame, width: int, pivots: int) -> np.ndarray:
    """Distinct vectors from a bounded sample that is the same in every run."""
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots).toArrow()
    return matrix(sample.column("vector"), width)


def _post(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, files: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch.column(1), pivots.shape[1])
        order = np.argsort((pivots**2).sum(1) - 2 * x @ pivots.T, axis=1, kind="stable")
        place = np.argsort(order, axis=1).astype(np.int16)
        files = min(files, len(pivots))
        row = np.repeat(np.arange(len(x)), files)
        places = pa.array([p.tobytes() for p in place], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(order[:, :files].ravel().astype(np.int32)), *(c.take(pa.array(row)) for c in (batch.column(0), places, batch.column(1)))],
            names=["file", "id", "places", "vector"],
        )


def _nearest(queries: pa.Table, entries: pa.Table, k: int, width: int) -> pa.Table:
    out: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(entries):
        ids = entries.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], matrix(entries.column("vector"), width)[order]
        places = np.frombuffer(b"".join(entries.column("places").to_pylist()), np.int16).reshape(len(x), -1)[order]
        once = np.concatenate(([True], (ids[1:] != ids[:-1]) | (places[1:] != places[:-1]).any(1)))
        ids, x, places = ids[once], x[once], places[once]
        keep = max(4 * k, int(np.ceil(RERANKED * len(x))))
        for own, seen, v in zip(
            queries.column("id").to_pylist(), queries.column("places").to_pylist(), matrix(queries.column("vector"), width)
        ):
            footrule = np.abs(places - np.frombuffer(seen, np.int16)).sum(1, dtype=np.int32)
            near = np.argsort(footrule, kind="stable")[:keep]
            near = near[ids[near] != own]
            distance = np.sqrt(((x[near] - v) ** 2).sum(1))
            top = np.lexsort((ids[near], distance))[:k]
            out.append((np.full(len(top), own), ids[near[top]], distance[top]))
    parts = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, k: int = 10, pivots: int = PIVOTS, posted: int = POSTED, visited: int = VISITED
) -> DataFrame:
    """The ``k`` nearest found for each vector whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller ``vec_id``. A query does not find its own
    id. Rows without id, zero vectors and vectors that are null or hold null or
    non-finite components take no part. Repeated rows count once; a query id
    with several vectors asks with the smallest of them.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable("embedding", zero=False)
    )
    width = width_of(rows, "vector")
    chosen = choose_pivots(rows, width, pivots)
    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"file int, id bigint, places binary, vector {kind}"
    queries = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))
    found = meet_in_blocks(
        queries.mapInArrow(partial(_post, pivots=chosen, files=visited), schema),
        rows.mapInArrow(partial(_post, pivots=chosen, files=posted), schema),
        partial(_nearest, k=k, width=width),
        "query_id bigint, vec_id bigint, score double",
    )
    return best(found, k, largest=False)
