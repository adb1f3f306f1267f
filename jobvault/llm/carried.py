"""Columns that a Python step hands on as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carried(df: DataFrame, replaced: tuple[str, ...]) -> tuple[list[str], list[Column], list[str]]:
    """Names of the columns of ``df`` but the ``replaced`` ones, the columns under plain names, and their schema.

    Steps that exchange Arrow batches cannot take names with dots, and a column
    may be called like one that the step adds. Rename the result with ``toDF``.
    """
    kept = [(k, f) for k, f in enumerate(df.schema) if f.name.lower() not in replaced]
    names = [f.name for _, f in kept]
    columns = [F.col(f"`{f.name.replace('`', '``')}`").alias(f"carried_{k}") for k, f in kept]
    return names, columns, [f"carried_{k} {f.dataType.simpleString()}" for k, f in kept]
