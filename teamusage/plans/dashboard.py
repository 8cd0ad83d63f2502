"""Datasets stored once, reports answered from the stored copies.

A filter change in the dashboard should not rebuild a dataset from the
source tables. ``Dashboard.refresh`` builds each dataset once and stores it
(``sources.store.materialize``); every report then reads the stored copy,
whose Parquet scan receives the report's filters and reads only the
columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from teamusage.params import Filters, Scope
from teamusage.plans import reports, selection
from teamusage.plans.refresh import dataset_builders
from teamusage.sources.store import materialize, read_materialized
from teamusage.sources.tables import SourceTables

# Each report and the stored dataset it reads.
REPORTS: dict[str, tuple[str, Callable[[DataFrame, Filters], DataFrame]]] = {
    "questionnaire_summary": ("questionnaire_activity", reports.questionnaire_summary),
    "recruits_by_team": ("recruits_daily", reports.recruits_by_team),
    "recruiting_forms_by_status": ("recruiting_forms", reports.recruiting_forms_by_status),
    "recruiting_forms_in_range": ("recruiting_forms", reports.recruiting_forms_in_range),
    "recruiting_trend": ("recruits_daily", reports.recruiting_trend),
    "recruit_lookup": ("recruit_roster", reports.recruit_lookup),
    "paperwork_status_trend": ("paperwork_status_monthly", reports.paperwork_status_trend),
    "paperwork_totals": ("paperwork_status_monthly", reports.paperwork_totals),
    "paperwork_totals_by_role": ("paperwork_status_monthly", reports.paperwork_totals_by_role),
}


class Dashboard:
    """The reporting datasets of one extract, stored under ``folder``."""

    def __init__(self, spark: SparkSession, src: SourceTables, folder: str,
                 scope: Scope = Scope()) -> None:
        self.spark = spark
        self.src = src
        self.folder = folder.rstrip("/")
        self.scope = scope
        self._stored: dict[str, DataFrame] = {}

    def refresh(self) -> dict[str, DataFrame]:
        """Build and store every dataset the sources can feed."""
        for name, df in dataset_builders(self.src, self.scope).items():
            self._stored[name] = materialize(df, f"{self.folder}/{name}")
        return dict(self._stored)

    def dataset(self, name: str) -> DataFrame:
        """The stored copy of a dataset."""
        if name not in self._stored:
            self._stored[name] = read_materialized(self.spark, f"{self.folder}/{name}")
        return self._stored[name]

    def opening_filters(self) -> Filters:
        """The opening selection, read from the stored datasets."""
        return selection.default_filters(
            self.dataset("questionnaire_activity"), self.dataset("recruits_daily"),
            self.dataset("recruit_roster"),
        ).with_default_dates()

    def report(self, name: str, filters: Filters) -> DataFrame:
        """One report over its stored dataset."""
        dataset, build = REPORTS[name]
        return build(self.dataset(dataset), filters)

    def filter_options(self) -> DataFrame:
        """The pickable schools, teams and graduation years."""
        return reports.filter_options(self.dataset("questionnaire_activity"),
                                      self.dataset("recruit_roster"))
