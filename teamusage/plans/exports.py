"""The tables that users browse, as text files for spreadsheets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.params import Scope
from teamusage.plans import activity_logs, paperwork, questionnaires, recruits
from teamusage.plans.presentation import DISPLAYS
from teamusage.sources.delimited import read_text, write_text
from teamusage.sources.releases import Draft, Releases, side_by_side
from teamusage.sources.store import new_version_path
from teamusage.sources.tables import SourceTables


def browse_tables(src: SourceTables, scope: Scope = Scope()) -> dict[str, DataFrame]:
    """The browsed datasets by name, with display labels and in display order."""
    found = {
        "paperwork_status_monthly": paperwork.paperwork_status_monthly(src, scope),
        "recruit_roster": recruits.recruit_roster(src, scope),
        "questionnaire_activity": questionnaires.questionnaire_activity(src, scope),
        "activity_log_adoption": activity_logs.activity_log_adoption(src),
    }
    return {name: DISPLAYS[name](rows) for name, rows in found.items()}


def export_tables(releases: Releases, tables: dict[str, DataFrame]) -> int:
    """Write each table to a folder of text files and switch to the new folders together."""
    draft = releases.draft()

    def export(name: str, rows: DataFrame) -> None:
        folder = new_version_path(releases.root, name)
        write_text(rows, folder)
        draft.put(name, rows.schema, folder)

    side_by_side([partial(export, name, rows) for name, rows in tables.items()])
    return draft.commit()


def exported(release: Draft, name: str) -> DataFrame:
    """An exported table, read back from its files."""
    (folder,) = release.folders(name).values()
    return read_text(release.spark, folder, release.schema(name))


def columns_read_back(release: Draft) -> DataFrame:
    """``table_name, position, label, row_count, filled`` of every column of the exported tables."""
    out = None
    for name in release.names():
        rows = exported(release, name)
        columns = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"),
                                     F.count(F.col(f"`{label}`")).alias("filled"))
                            for i, label in enumerate(rows.columns, 1)])
        one = rows.agg(F.count("*").alias("row_count"), columns.alias("columns")).select(
            F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
            "table_name", "position", "label", "row_count", "filled")
        out = one if out is None else out.unionByName(one)
    return out
