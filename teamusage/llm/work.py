"""Work tables and small helpers shared by the corpus operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.sources.store import work_folder

BYTES_AT_ONCE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACE = re.compile(rb"[\x09-\x0D ]")


def word_pieces(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text between ASCII spaces, a bounded piece of it at a time."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + BYTES_AT_ONCE)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread over the whole range; equal ones stay equal."""
    x = x * _MIX
    return (x ^ (x >> np.uint64(32))) * _MIX


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: later
    steps reread the files instead of recomputing, also when executors are
    lost."""
    path = work_folder(df.sparkSession, f"corpus-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def task_count(df: DataFrame) -> int:
    """The number of shuffle partitions that the session asks for."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def code_point_key(column: str):
    """Sort keys that put text in code-point order, nulls last."""
    return F.col(column).asc_nulls_last()
