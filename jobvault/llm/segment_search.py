"""Exact search for the largest inner products, pruned by segment statistics.

A vector is cut into segments, each known by its mean and deviation. They bound
how near two vectors can be, and with their lengths how large their inner
product can get. Vectors are first turned onto the main axes of their block,
which changes no inner product but gathers what tells them apart in front.
There segments are short, and they grow longer towards the end. A coarse
summary discards what it can, a finer one looks at the rest, and only survivors
are computed in full.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobvault.llm.vectors import best, matrix, meet_in_blocks, usable, width_of

#: Segments of one component at the front of each resolution, from coarse to fine; later ones double in length.
SINGLE = (4, 16)

#: Queries whose bounds are held at once.
QUERIES_AT_ONCE = 128


def summary(x: np.ndarray, single: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the inner product of two summaries bounds that of the rows."""
    width = x.shape[1]
    starts, length = list(range(min(single, width))), 1
    while (at := starts[-1] + length) < width:
        length *= 2
        starts.append(at)
    sizes = np.diff([*starts, width])
    mean = np.add.reduceat(x, starts, axis=1) / sizes
    square = np.add.reduceat(x**2, starts, axis=1) / sizes
    return np.sqrt(np.tile(sizes, 2)) * np.concatenate([mean, np.sqrt(np.maximum(0, square - mean**2))], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` and ``b``, which hold whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
        return (a @ b.T).astype(np.int64)  # exact in double precision
    return a.astype(np.int64) @ b.astype(np.int64).T


def top_products(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a query and a row, and their integer inner product, for every pair that may be among a query's best ``k``.

    ``ids`` ascend. Pairs of equal ids are left out.
    """
    _, axes = np.linalg.eigh(x.T @ x)
    turned_q, turned_x = q @ axes[:, ::-1], x @ axes[:, ::-1]
    slack = 1e-9 * (1 + np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1])
    left = np.arange(len(x))
    floor = np.full(len(q), -np.inf)
    open_ = q_ids[:, None] != ids
    counted = np.concatenate(([True], ids[1:] != ids[:-1]))  # a repeated id fills one place only
    for single in SINGLE:
        bound = np.where(open_, summary(turned_q, single) @ summary(turned_x[left], single).T, -np.inf)
        # The k-th best of some true products is a floor for the k-th best of all.
        probe = min(len(left), 4 * k)
        if probe >= k:
            tried = np.argpartition(np.where(counted[left], -bound, np.inf), probe - 1, axis=1)[:, :probe]
            found = np.einsum("qd,qpd->qp", q, x[left[tried]])
            found = np.where(np.take_along_axis(open_, tried, 1) & counted[left[tried]], found, -np.inf)
            floor = np.maximum(floor, np.sort(found, axis=1)[:, -k])
        open_ &= bound >= floor[:, None] - slack
        some = open_.any(0)
        left, open_ = left[some], open_[:, some]
    found = products(q, x[left])
    i, j = np.nonzero(open_ & (found >= floor[:, None] - slack))
    return i, left[j], found[i, j]


def _largest(queries: pa.Table, rows: pa.Table, k: int, width: int) -> pa.Table:
    out: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(rows):
        order = np.argsort(rows.column("id").to_numpy(), kind="stable")
        ids, x = rows.column("id").to_numpy()[order], np.floor(256 * matrix(rows.column("vector"), width)[order])
        q_ids, q = queries.column("id").to_numpy(), np.floor(256 * matrix(queries.column("vector"), width))
        for at in range(0, len(q), QUERIES_AT_ONCE):
            names = q_ids[at : at + QUERIES_AT_ONCE]
            i, j, product = top_products(q[at : at + QUERIES_AT_ONCE], names, x, ids, k)
            by_query = np.lexsort((ids[j], -product, i))
            i, j, product = i[by_query], j[by_query], product[by_query]
            # Repeats of an id would push others out, and are needed once.
            new = np.ones(len(i), bool)
            new[1:] = (i[1:] != i[:-1]) | (ids[j[1:]] != ids[j[:-1]]) | (product[1:] != product[:-1])
            i, j, product = i[new], j[new], product[new]
            top = np.arange(len(i)) - np.searchsorted(i, i) < k
            out.append((names[i[top]], ids[j[top]], product[top]))
    parts = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))


def largest_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products for each vector whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``; each component ``x`` counts as
    ``floor(256 * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    integer ``score``; ties go to the smaller ``vec_id``. A query does not find
    its own id. Rows without id and vectors that are null or hold null or
    non-finite components take no part. Repeated rows count once; a query id
    with several vectors asks with the smallest of them.
    """
    rows = vectors.select(F.lit(0).alias("file"), F.col("vec_id").alias("id"), F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & usable("embedding", zero=True)
    )
    width = width_of(rows, "vector")
    queries = rows.where(F.col("id") % every == 0).groupBy("file", "id").agg(F.min("vector").alias("vector"))
    found = meet_in_blocks(queries, rows, partial(_largest, k=k, width=width), "query_id bigint, vec_id bigint, score bigint")
    return best(found, k, largest=True)
