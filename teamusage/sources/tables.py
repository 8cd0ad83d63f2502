"""Typed reads of the source tables.

``SourceTables`` is the one handle every dataset reads through. It reads a
folder of Parquet tables (``<root>/<name>.parquet`` as a file or a folder,
or ``<root>/<name>``) or a catalog schema, checks that every declared
column is present, and casts to the declared schema. Each table is read
once per handle, so all datasets built from one handle see the same file
listing: one consistent read of the sources.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

from teamusage.schemas import schema_of

# Row bound under which a dimension is broadcast to every task.
DIMENSION_BROADCAST_ROWS = 200_000
# How long a size check of a stored table is trusted by later handles.
SIZE_CHECK_SECONDS = 600.0
# Size checks of stored tables: (source, table, bound) -> (small, checked at).
_SIZE_CHECKS: dict[tuple[str, str, int], tuple[bool, float]] = {}


class MissingColumnsError(ValueError):
    """A source table lacks one or more declared columns."""


def _fitted(name: str, given: DataType, wanted: DataType) -> Column:
    """The column as ``wanted``; a value that the cast would lose or change raises an error."""
    column = F.col(f"`{name}`")
    same = given == wanted or isinstance(given, NullType) or isinstance(wanted, StringType)
    if same or isinstance(given, (ByteType, ShortType, IntegerType)) and isinstance(wanted, LongType):
        return column.cast(wanted)
    cast = column.try_cast(wanted)
    wrong = cast.isNull()
    if isinstance(given, NumericType) and isinstance(wanted, NumericType):
        wrong = wrong | (cast.cast(given) != column)
    said = F.concat(F.lit(f"{name}: value does not fit {wanted.simpleString()}: "), column.cast("string"))
    return F.when(column.isNotNull() & wrong, F.raise_error(said).cast(wanted)).otherwise(cast)


def read_declared(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` by name and cast them.

    Raises ``MissingColumnsError`` when a declared column is absent. A value
    that does not fit its type (a fractional id, text that is no number) fails
    the job, with ANSI mode on or off.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks declared columns {missing}")
    kinds = {c: df.schema[c].dataType for c in df.columns}
    return df.select(*[_fitted(present[f.name.lower()], kinds[present[f.name.lower()]], f.dataType).alias(f.name)
                       for f in schema.fields])


class SourceTables:
    """The source tables of one extract, read with their declared schemas.

    ``location`` is a folder of Parquet tables; ``catalog_schema`` names a
    catalog database instead. Exactly one of them is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        catalog_schema: str | None = None,
        overrides: dict[str, DataFrame] | None = None,
        broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
    ) -> None:
        if (location is None) == (catalog_schema is None) and not overrides:
            raise ValueError("give exactly one of location or catalog_schema")
        self.spark = spark
        self.location = location.rstrip("/") if location else None
        self.catalog_schema = catalog_schema
        self.broadcast_rows = broadcast_rows
        self._frames: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self._overrides: set[str] = set()
        for name, df in (overrides or {}).items():
            self._frames[name] = read_declared(df, schema_of(name), name)
            self._overrides.add(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> SourceTables:
        """A handle over DataFrames already in hand, such as a stream or an increment."""
        return cls(spark, overrides=frames)

    def with_table(self, name: str, df: DataFrame) -> SourceTables:
        """A copy of this handle in which ``name`` reads from ``df``."""
        other = SourceTables.__new__(SourceTables)
        other.spark = self.spark
        other.location = self.location
        other.catalog_schema = self.catalog_schema
        other.broadcast_rows = self.broadcast_rows
        other._frames = dict(self._frames)
        other._small = {k: v for k, v in self._small.items() if not k.startswith(f"{name}:")}
        other._overrides = set(self._overrides) | {name}
        other._frames[name] = read_declared(df, schema_of(name), name)
        return other

    def _raw(self, name: str) -> DataFrame:
        if self.catalog_schema is not None:
            return self.spark.table(f"{self.catalog_schema}.{name}")
        last_error: Exception | None = None
        for path in (f"{self.location}/{name}.parquet", f"{self.location}/{name}"):
            try:
                return self.spark.read.parquet(path)
            except AnalysisException as exc:
                last_error = exc
        raise FileNotFoundError(f"source table {name} not found under {self.location}") from last_error

    def table(self, name: str) -> DataFrame:
        """The table cast to its declared schema."""
        if name not in self._frames:
            self._frames[name] = read_declared(self._raw(name), schema_of(name), name)
        return self._frames[name]

    def exists(self, name: str) -> bool:
        """Whether the source holds the table (whatever its columns)."""
        if name in self._frames:
            return True
        try:
            self._raw(name)
            return True
        except (FileNotFoundError, AnalysisException):
            return False

    def is_small(self, name: str, max_rows: int | None = None) -> bool:
        """Whether the table has at most ``max_rows`` rows (by default the
        handle's ``broadcast_rows``).

        The check is a bounded job (it stops counting after ``max_rows + 1``
        rows). Its answer for a stored table is reused by later handles over
        the same source for ``SIZE_CHECK_SECONDS``. Datasets broadcast a
        dimension only when this holds, and otherwise leave the join to the
        planner.
        """
        max_rows = self.broadcast_rows if max_rows is None else max_rows
        if max_rows <= 0:
            return False
        key = f"{name}:{max_rows}"
        if key in self._small:
            return self._small[key]
        source = self.location or (f"catalog:{self.catalog_schema}" if self.catalog_schema else None)
        stored = source is not None and not self._overridden(name)
        shared = (source, name, max_rows)
        hit = _SIZE_CHECKS.get(shared) if stored else None
        if hit is not None and time.monotonic() - hit[1] < SIZE_CHECK_SECONDS:
            small = hit[0]
        else:
            small = self.table(name).limit(max_rows + 1).count() <= max_rows
            if stored:
                _SIZE_CHECKS[shared] = (small, time.monotonic())
        self._small[key] = small
        return small

    def _overridden(self, name: str) -> bool:
        return name in self._overrides
