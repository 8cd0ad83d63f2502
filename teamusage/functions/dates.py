"""Date buckets of zone-less timestamps.

Source timestamps are wall-clock ``TIMESTAMP_NTZ`` values. Casting one to
``DATE`` keeps its calendar date whatever the session time zone, whereas
``date_trunc`` would return a zoned timestamp, so every bucket is built
from a ``DATE`` cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_bucket(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def month_bucket(ts: Column | str) -> Column:
    """First day of the month of a wall-clock timestamp, as a ``DATE``."""
    return F.trunc(_col(ts).cast("date"), "month")


def as_date(value: Column | str, pattern: str | None = None) -> Column:
    """A date from a timestamp, a date, or text such as ``2023/01/01``
    (give ``pattern="yyyy/MM/dd"``)."""
    col = _col(value)
    return F.to_date(col, pattern) if pattern else col.cast("date")


def iso_date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a timestamp's calendar date; null stays null."""
    return F.date_format(_col(ts).cast("date"), "yyyy-MM-dd")
