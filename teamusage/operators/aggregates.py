"""Aggregate expressions and frame-level aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_when(pred: Column, value: Column | None = None) -> Column:
    """Rows where ``pred`` holds (and ``value`` is not null); 0 for none."""
    return F.count(F.when(pred, value if value is not None else F.lit(1)))


def count_distinct_with_null(c: Column | str) -> Column:
    """Distinct values, counting null as one value of its own."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(F.struct(col))


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Sums of stored counts at a coarser grain, as ``BIGINT``."""
    return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def grand_total(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of sums over all rows; a column over no rows sums to 0."""
    return df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
