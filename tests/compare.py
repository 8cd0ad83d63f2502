"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from teamusage.schemas import ALL_TABLES


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table file in ``folder``."""
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], collections.Counter]:
    cols = df.columns
    return cols, collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> str:
    """Empty when the two results are equal multisets, else a short report."""
    cols, got = spark_rows(df)
    want = sql_rows(con, sql, cols)
    if got == want:
        return ""
    extra = list((got - want).items())[:show]
    lack = list((want - got).items())[:show]
    return (f"rows spark={sum(got.values())} sql={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {lack}")
