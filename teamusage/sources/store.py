"""Publishing tables so readers never see a half-written one.

A table is written to a fresh version folder under its root and only then
does the catalog table point at it (``ALTER TABLE ... SET LOCATION``, a
metadata change). A run that stops part way leaves an unpublished folder
behind and the previous version in place; running again publishes a new
complete version. Earlier versions are left for the operator's retention
policy.

Work folders come from the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path for one run's work tables, under the shared folder."""
    return f"{shared_folder(spark)}/teamusage/{purpose}/{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


def new_version_path(root: str, name: str) -> str:
    """A folder for one new version of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(spark: SparkSession, df: DataFrame, table: str, root: str,
            cluster_by: tuple[str, ...] | list[str] = ()) -> str:
    """Write ``df`` as a new version of catalog table ``table`` and point the
    table at it. Rows are clustered by ``cluster_by`` within each file.
    Returns the version folder."""
    path = new_version_path(root, table.replace(".", "__"))
    cluster_rows(df, cluster_by).write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_text(path)}")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return path


def cluster_rows(df: DataFrame, cluster_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Sort each task's rows by the given columns (those present) before a
    write, so Parquet row-group statistics let equality filters on them
    skip most of a file. The sort is local to each task: no shuffle."""
    cols = [c for c in cluster_by if c in df.columns]
    return df.sortWithinPartitions(*cols) if cols else df


def materialize(df: DataFrame, path: str,
                cluster_by: tuple[str, ...] | list[str] = ("school", "team")) -> DataFrame:
    """Store a dataset once in folder ``path`` (Parquet) and read it back.

    Writing again replaces the earlier copy; readers who must never see a
    half-written one should use ``publish``. Rows are clustered by
    ``cluster_by`` within each file. Reports reading the returned frame prune
    columns and push filters to the stored files.
    """
    cluster_rows(df, cluster_by).write.mode("overwrite").parquet(path)
    return read_materialized(df.sparkSession, path)


def read_materialized(spark: SparkSession, path: str) -> DataFrame:
    """The copy stored in ``path`` by ``materialize``."""
    return spark.read.parquet(path)


def _note_places(spark: SparkSession, path: str, places: dict[str, str]) -> None:
    """Add to a store's record of where the current copy of each part lies."""
    rows = [(part, place, time.time_ns()) for part, place in places.items()]
    spark.createDataFrame(rows, "part STRING, place STRING, at BIGINT").coalesce(1).write.mode("append").parquet(path)


def _read_places(spark: SparkSession, path: str) -> dict[str, str]:
    """The last recorded place of each part; empty if nothing was recorded."""
    try:
        noted = spark.read.schema("part STRING, place STRING, at BIGINT").parquet(path)
    except AnalysisException:
        return {}
    return {r[0]: r[1] for r in noted.groupBy("part").agg(F.max_by("place", "at")).collect()}


class VersionedStore:
    """A stored table that changes only by whole new versions.

    Each version is one folder, and catalog table ``table`` points at the
    current one: a change that stops part way leaves the previous version
    whole, and readers never see half of a version.
    """

    def __init__(self, spark: SparkSession, table: str, root: str) -> None:
        self.spark = spark
        self.table = table
        self.root = root.rstrip("/")

    def version_folder(self) -> str | None:
        """The folder of the current version, or ``None`` before the first commit."""
        if not self.spark.catalog.tableExists(self.table):
            # Another session's catalog may not know the table: its folder does.
            places = _read_places(self.spark, self._places())
            if not places:
                return None
            self.spark.catalog.createTable(self.table, path=places["data"], source="parquet")
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").collect()
        location = next(r["data_type"] for r in rows if r["col_name"] == "Location")
        return location.rstrip("/").rsplit("/", 1)[0]

    def read(self) -> DataFrame | None:
        """The current table, or ``None`` before the first commit."""
        if self.version_folder() is None:
            return None
        return self.spark.table(self.table)

    def _places(self) -> str:
        return f"{self.root}/{self.table.replace('.', '__')}/places"

    def commit(self, data: DataFrame) -> str:
        """Write a new version, then point the table at it."""
        folder = new_version_path(self.root, f"{self.table.replace('.', '__')}/versions")
        location = f"{folder}/data"
        data.write.mode("errorifexists").parquet(location)
        _note_places(self.spark, self._places(), {"data": location})
        if self.spark.catalog.tableExists(self.table):
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION {_sql_text(location)}")
            self.spark.sql(f"REFRESH TABLE {self.table}")
        else:
            self.spark.catalog.createTable(self.table, path=location, source="parquet")
        return folder

    def initialize(self, empty: DataFrame) -> None:
        """Create the table with no rows (and ``empty``'s columns) if needed."""
        if self.read() is None:
            self.commit(empty)

    def upsert(self, updates: DataFrame, keys) -> None:
        """Replace the rows whose key (null equal to null) is in ``updates``."""
        from teamusage.operators.merge import upsert_rows

        self.commit(upsert_rows(self.read(), updates, keys))


class PartitionedStore:
    """A stored table split into parts, where an upsert rewrites only the
    parts it touches.

    The parts are months: the catalog table is partitioned by ``month``
    (``yyyy-MM`` of ``date_column``, or ``none`` for rows without a date).
    Each part has its own location. An upsert writes the touched parts whole to a new folder,
    then points each touched partition at its new folder; untouched parts
    are neither read nor written. Each part switches atomically; a reader
    between two switches of one upsert may see one part updated and another
    not yet, each of them whole. Upserts replace rows by key, so running one
    again after a stop completes it.
    """

    BUCKET = "month"

    def __init__(self, spark: SparkSession, table: str, root: str,
                 date_column: str = "created_date") -> None:
        self.spark = spark
        self.table = table
        self.root = root.rstrip("/")
        self.date_column = date_column

    def _places(self) -> str:
        return f"{self.root}/{self.table.replace('.', '__')}/places"

    def _bucket(self):
        return F.coalesce(F.date_format(F.col(self.date_column), "yyyy-MM"), F.lit("none"))

    def read(self) -> DataFrame | None:
        """The current table without its part column, or ``None`` before it exists."""
        if not self.spark.catalog.tableExists(self.table):
            places = _read_places(self.spark, self._places())
            if not places:
                return None
            self.initialize(self.spark.read.parquet(next(iter(places.values()))).limit(0))
        return self.spark.table(self.table).drop(self.BUCKET)

    def initialize(self, empty: DataFrame) -> None:
        """Create the partitioned table with ``empty``'s columns if needed."""
        if self.spark.catalog.tableExists(self.table):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in empty.schema.fields)
        location = f"{self.root}/{self.table.replace('.', '__')}/root"
        self.spark.sql(
            f"CREATE TABLE {self.table} ({cols}, {self.BUCKET} STRING) USING parquet "
            f"PARTITIONED BY ({self.BUCKET}) LOCATION {_sql_text(location)}"
        )
        # Another session's catalog may have known the table: its folder has where the parts lie.
        if places := _read_places(self.spark, self._places()):
            self.spark.sql(f"ALTER TABLE {self.table} ADD " + " ".join(
                f"PARTITION ({self.BUCKET} = {_sql_text(part)}) LOCATION {_sql_text(place)}"
                for part, place in places.items()))
        self.upsert(empty, [])

    def upsert(self, updates: DataFrame, keys) -> None:
        """Replace the rows whose key (null equal to null) is in ``updates``,
        rewriting only the months the updates fall in."""
        from teamusage.operators.merge import upsert_rows

        marked = updates.withColumn(self.BUCKET, self._bucket())
        touched = [r[0] for r in marked.select(self.BUCKET).distinct().collect()]
        if not touched:
            return
        current = self.spark.table(self.table).where(F.col(self.BUCKET).isin(touched))
        merged = upsert_rows(current, marked.select(*current.columns), keys)
        folder = new_version_path(self.root, f"{self.table.replace('.', '__')}/months")
        # Ranges of part and key: a part is few files, and a large one is written by many tasks.
        merged.repartitionByRange(self.BUCKET, *(keys or merged.columns[:1])).write.mode("errorifexists").partitionBy(self.BUCKET).parquet(folder)
        existing = {
            r[0].split("=", 1)[1]
            for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        }
        def spec(month: str) -> str:
            return f"PARTITION ({self.BUCKET} = {_sql_text(month)})"

        def where(month: str) -> str:
            return _sql_text(f"{folder}/{self.BUCKET}={month}")

        _note_places(self.spark, self._places(), {m: f"{folder}/{self.BUCKET}={m}" for m in touched})
        new = [m for m in touched if m not in existing]
        if new:
            # New months are added together, in one catalog call.
            specs = " ".join(f"{spec(m)} LOCATION {where(m)}" for m in new)
            self.spark.sql(f"ALTER TABLE {self.table} ADD {specs}")
        for month in touched:
            if month in existing:
                self.spark.sql(f"ALTER TABLE {self.table} {spec(month)} SET LOCATION {where(month)}")
        self.spark.sql(f"REFRESH TABLE {self.table}")
