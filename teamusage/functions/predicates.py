"""Predicates and value recodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(c: Column | str) -> Column:
    """SQL ``IS TRUE``: null is not true."""
    return _col(c).eqNullSafe(F.lit(True))


def is_false(c: Column | str) -> Column:
    """SQL ``IS FALSE``: null is not false."""
    return _col(c).eqNullSafe(F.lit(False))


def status_with_evidence(status: Column | str, value: str, *evidence: Column | str) -> Column:
    """The status equals ``value`` and every evidence column is not null."""
    cond = _col(status) == F.lit(value)
    for e in evidence:
        cond = cond & _col(e).isNotNull()
    return cond


def recode(c: Column | str, mapping: Mapping[str, str] | tuple[tuple[str, str], ...]) -> Column:
    """Replace listed values exactly; other values and null pass through.

    A mapping that matches no row changes nothing.
    """
    items = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    col = _col(c)
    if not items:
        return col
    expr = None
    for raw, shown in items:
        expr = (F.when(col == F.lit(raw), F.lit(shown)) if expr is None
                else expr.when(col == F.lit(raw), F.lit(shown)))
    return expr.otherwise(col)
