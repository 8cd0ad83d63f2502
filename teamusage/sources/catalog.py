"""Landing source files as typed catalog tables, and listing sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from teamusage.schemas import ALL_TABLES, CORE_TABLES
from teamusage.sources.store import publish
from teamusage.sources.tables import SourceTables


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database if it does not exist."""
    where = f" LOCATION {_quoted(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def load_source_tables(spark: SparkSession, folder: str, database: str, root: str,
                       tables: Sequence[str] = CORE_TABLES,
                       database_location: str | None = None) -> DataFrame:
    """Land each source file of ``folder`` as catalog table ``database.<name>``.

    Each table is read with its declared schema: a file lacking a declared
    column raises before anything is written, and a value that does not fit
    its type fails the write of a new version, so the published table is
    left as it was. Rows are kept as they are (repeats, nulls and dangling
    keys included). A re-run publishes new versions, replacing, never
    appending. Returns ``table_name, rows_read, rows_written``.
    """
    src = SourceTables(spark, folder)
    ensure_database(spark, database, database_location)
    results = []
    for name in tables:
        typed = src.table(name)
        rows_read = src._raw(name).count()
        qualified = f"{database}.{name}"
        publish(spark, typed, qualified, root)
        rows_written = spark.table(qualified).count()
        results.append((name.lower(), rows_read, rows_written))
    return spark.createDataFrame(results, "table_name STRING, rows_read BIGINT, rows_written BIGINT")


def list_source_tables(spark: SparkSession, folder: str | None = None,
                       database: str | None = None) -> DataFrame:
    """The declared source tables present in a folder or a catalog database.

    Only declared source tables are listed; names are lower case.
    """
    if database is not None:
        present = {t.name.lower() for t in spark.catalog.listTables(database)}
        names = [n for n in ALL_TABLES if n in present]
    else:
        src = SourceTables(spark, folder)
        names = [n for n in ALL_TABLES if src.exists(n)]
    return spark.createDataFrame([(n,) for n in names], "table_name STRING")
