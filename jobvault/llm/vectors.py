"""Vector columns: which rows take part, numpy matrices of them, and searches in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
ROW_BLOCK = 16_384


def usable(vector: str, zero: bool) -> Column:
    """Whether a vector is neither null nor empty and all components are finite; ``zero`` admits zero vectors."""
    x = F.transform(vector, lambda v: v.cast("double"))
    good = (F.size(vector) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(good if zero else good & F.exists(x, lambda v: v != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A row for each vector, in double precision; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def width_of(rows: DataFrame, vector: str) -> int:
    return rows.agg(F.max(F.size(vector))).first()[0] or 1


def meet_in_blocks(
    queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Bring queries and rows of the same ``file`` together, so many of each at a time.

    Both sides have ``file`` and ``id``. A frequent file falls into blocks of
    rows and of queries, and every pair of blocks is a task's group of its own;
    ``compare`` gets one such pair and returns only what it found best.
    """
    sizes = queries.groupBy("file").agg(F.count("*").alias("q")).join(rows.groupBy("file").agg(F.count("*").alias("r")), "file")
    sizes = sizes.select(
        F.col("file").alias("of"), F.ceil(F.col("q") / QUERY_BLOCK).cast("int").alias("qs"), F.ceil(F.col("r") / ROW_BLOCK).cast("int").alias("rs")
    )
    sizes = F.broadcast(sizes)  # a row per file, of which there are a fixed number

    def dealt(df: DataFrame, own: str, other: str) -> GroupedData:
        # New names for all columns: both sides may come from one table.
        df = df.join(sizes, F.col("file") == F.col("of")).select(
            F.col("file").alias(f"{own}_file"),
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{own}_meets"),
            *(F.col(c).alias(f"{own}_{c}") for c in df.columns if c != "file"),
        )
        keys = (f"{own}_file", f"{own}_block", f"{own}_meets")
        return df.groupBy(*(keys if own == "qs" else (keys[0], keys[2], keys[1])))

    def compare_blocks(q: pa.Table, r: pa.Table) -> pa.Table:
        plain = lambda t: t.rename_columns([c[3:] for c in t.column_names])
        return compare(plain(q), plain(r))

    return dealt(queries, "qs", "rs").cogroup(dealt(rows, "rs", "qs")).applyInArrow(compare_blocks, schema)


def best(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """The ``k`` best ``vec_id`` of each ``query_id`` with their ``rank``; ties go to the smaller id, repeats count once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg((F.max if largest else F.min)("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
