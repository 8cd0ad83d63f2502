"""Search, sort and page a dataset as a browsable raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamusage.functions.text import text_form


def matches_text(columns: Sequence[str], text: str) -> Column:
    """The text occurs, ignoring case, as a literal substring of the text
    form of some column. Null never matches; empty text matches every row."""
    if text == "":
        return F.lit(True)
    needle = F.lit(text.lower())
    cond = None
    for c in columns:
        hit = F.coalesce(F.lower(text_form(c)).contains(needle), F.lit(False))
        cond = hit if cond is None else cond | hit
    return cond if cond is not None else F.lit(False)


def table_search(
    df: DataFrame,
    text: str = "",
    order_by: Sequence[str] | None = None,
    page: int = 0,
    size: int = 10,
    name: str = "position",
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Matching rows of ``df`` with their 1-based ``position``, one page of them.

    Rows sort by ``order_by`` and then by the remaining columns in column
    order, all ascending with nulls last. ``hidden`` columns are neither
    searched nor returned; they only break ties last.
    """
    cols = [c for c in df.columns if c not in hidden]
    first = list(order_by or cols[:1])
    keys = first + [c for c in cols if c not in first] + list(hidden)
    order = [F.col(c).asc_nulls_last() for c in keys]
    if page < 0 or size < 0:
        raise ValueError("page and size must not be negative")
    # Spark keeps only the first rows of each task to find one page; the page is numbered afterwards.
    shown = df.where(matches_text(cols, text)).orderBy(*order).offset(page * size).limit(size)
    place = F.row_number().over(Window.orderBy(*order)) + F.lit(page * size)
    return shown.withColumn(name, place.cast("bigint")).select(name, *cols)
