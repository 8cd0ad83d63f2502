"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast only for a side whose row count was checked."""
    return F.broadcast(df) if small else df


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality on every key where null equals null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (null equal to null) is not in ``right``."""
    r = right.select(*keys).distinct()
    return left.join(r, null_safe_condition(left, r, keys), "left_anti")


def left_join_children(parent: DataFrame, children: DataFrame, keys: Sequence[str],
                       parent_small: bool = False) -> DataFrame:
    """``parent`` left-joined to its ``children`` on equal ``keys``.

    Planned so that a key holding a large share of the children never lands
    in one task: matched rows come from an inner join in which the children
    are the streamed side (the parent is broadcast when ``parent_small``,
    otherwise adaptive execution can split a skewed child partition), and
    parents without children come from an anti join against the children's
    distinct keys, which partial aggregation collapses before any shuffle.
    A plain left outer join could only split the parent side. Parents with
    a null key match nothing and are kept, as in a left join.
    """
    matched = children.join(maybe_broadcast(parent, parent_small), list(keys))
    present = children.select(*keys).distinct()
    childless = parent.join(present, list(keys), "left_anti")
    return matched.unionByName(childless, allowMissingColumns=True)
