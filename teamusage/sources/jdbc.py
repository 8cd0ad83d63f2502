"""Parallel extracts of source tables from the operational database.

Connection settings come from the environment (``<PREFIX>_URL``,
``<PREFIX>_USER``, ``<PREFIX>_PASSWORD``) and are never written to code or
output. The table is read in slices of a numeric column; the first slice
also takes rows whose column is null and the last takes everything above
the last bound, so every row is read exactly once however the slices fall.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from teamusage.schemas import schema_of
from teamusage.sources.tables import read_declared


def connection_from_env(prefix: str = "TEAMUSAGE_DB") -> tuple[str, dict[str, str]]:
    """JDBC URL and properties from environment variables."""
    url = os.environ[f"{prefix}_URL"]
    # Wall-clock times stay as they are, and rows arrive in batches instead of all at once.
    props = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
    if os.environ.get(f"{prefix}_USER"):
        props["user"] = os.environ[f"{prefix}_USER"]
    if os.environ.get(f"{prefix}_PASSWORD"):
        props["password"] = os.environ[f"{prefix}_PASSWORD"]
    if os.environ.get(f"{prefix}_DRIVER"):
        props["driver"] = os.environ[f"{prefix}_DRIVER"]
    return url, props


def slice_predicates(column: str, lo: int | None, hi: int | None, slices: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``slices`` ranges covering
    every row exactly once, nulls in the first slice."""
    if lo is None or hi is None or slices <= 1 or hi <= lo:
        return ["1 = 1"]
    slices = min(slices, hi - lo + 1)
    stride = (hi - lo + 1) / slices
    bounds = [lo + int(round(stride * i)) for i in range(1, slices)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for a, b in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {a} AND {column} < {b}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def read_jdbc_table(spark: SparkSession, table: str, slicing_column: str = "id", slices: int = 8,
                    env_prefix: str = "TEAMUSAGE_DB", source_table: str | None = None) -> DataFrame:
    """Every row of database table ``source_table`` (default ``table``),
    typed to the declared schema of ``table``."""
    url, props = connection_from_env(env_prefix)
    name = source_table or table
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({slicing_column}) AS lo, MAX({slicing_column}) AS hi FROM {name}) bounds",
        properties=props,
    ).first()
    # By position: some databases return the labels upper-cased.
    preds = slice_predicates(slicing_column, bounds[0], bounds[1], slices)
    df = spark.read.jdbc(url, name, predicates=preds, properties=props)
    return read_declared(df, schema_of(table), table)


def extract_to_catalog(spark: SparkSession, table: str, database: str, root: str,
                       slicing_column: str = "id", slices: int = 8,
                       env_prefix: str = "TEAMUSAGE_DB") -> DataFrame:
    """Copy a database table into catalog table ``database.<table>`` (a new
    published version) and return the published rows."""
    from teamusage.sources.catalog import ensure_database
    from teamusage.sources.store import publish

    ensure_database(spark, database)
    qualified = f"{database}.{table}"
    publish(spark, read_jdbc_table(spark, table, slicing_column, slices, env_prefix), qualified, root)
    return spark.table(qualified)
