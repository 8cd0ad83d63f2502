"""Publishing all reporting datasets as one set, and explaining what a new set changes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamusage.plans.nightly import DATASETS
from teamusage.sources.releases import Draft, Releases, side_by_side

GROUP = {"created_date": "date", "school": "string", "team": "string"}


def publish_set(releases: Releases, datasets: dict[str, DataFrame]) -> Draft:
    """Write every dataset, then switch readers to all of them at once.

    A run that stops before the end leaves readers on the set before.
    """
    draft = releases.draft()
    side_by_side([partial(draft.write, name, rows) for name, rows in datasets.items()])
    draft.commit()
    return draft


def _changed_in(before: Draft, after: Draft, name: str) -> DataFrame:
    """The figures of one dataset that differ. Both sets meet as one row per group with all
    measures side by side; only the differing ones become rows of their own."""
    sides, measures, found = {"before": before, "after": after}, ("rows", *DATASETS[name]), []
    for side, release in sides.items():
        if name in release.names():
            rows = release.read(name)
            keys = [F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in GROUP.items()]
            found.append(rows.withColumn("rows", F.lit(1)).select(*keys, *[
                (F.col(m) if s == side else F.lit(0)).cast("long").alias(f"{s}_{m}") for s in sides for m in measures]))
    sums = reduce(DataFrame.unionByName, found).groupBy(*GROUP).agg(
        *[F.coalesce(F.sum(f"{s}_{m}"), F.lit(0)).alias(f"{s}_{m}") for s in sides for m in measures])
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{s}_{m}").alias(s) for s in sides]) for m in measures])
    return sums.select(F.lit(name).alias("dataset"), *GROUP, F.inline(figures)).where("before <> after")


def changed_figures(before: Draft, after: Draft) -> DataFrame:
    """``dataset, created_date, school, team, measure, before, after`` of every total that differs.

    A dataset without a date or team has null there. Both sets are summed per
    group first, so only totals are compared.
    """
    names = sorted({*before.names(), *after.names()})
    return reduce(DataFrame.unionByName, [_changed_in(before, after, name) for name in names])
