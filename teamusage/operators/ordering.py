"""Global positions in a sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort keys and sorted
within each partition, so partition ``p`` holds the ``p``-th slice of the
order. Each row's place inside its partition comes from
``monotonically_increasing_id`` in the same stage, and a prefix sum over
the per-partition row counts (one row per partition, so its size is
bounded by the partition count) turns that into a global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``BIGINT`` position in ``order``.

    Rows that tie on every key receive consecutive positions in no fixed
    order; the set of positions is always exactly ``1..count``. The sorted
    rows are checkpointed once with their partition number, and both the
    counts and the rows come from that copy.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ).checkpoint()
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending sort on the keys with nulls last, for presentation."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def page_rows(df: DataFrame, page: int, size: int, name: str = "position") -> DataFrame:
    """Rows at positions ``page*size+1`` through ``(page+1)*size``."""
    if page < 0 or size < 0:
        raise ValueError("page and size must not be negative")
    lo = page * size + 1
    hi = (page + 1) * size
    return df.where(F.col(name).between(lo, hi))
