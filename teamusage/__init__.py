"""Usage reporting for school athletics departments, built on Spark.

The package turns the operational tables of a paperwork and recruiting
product (schools, teams, paperwork forms, recruits, questionnaires,
recruiting forms and materials) into reporting datasets and the
parameterized reports that read them.

Layout:

- ``teamusage.sources``: typed reads of the source tables, catalog loads,
  JDBC extracts and versioned table publishing.
- ``teamusage.functions``: column expressions (date buckets, title case,
  display names, predicates).
- ``teamusage.operators``: frame-level building blocks (size-checked
  broadcast joins, conditional counts, ordering with positions, search,
  keyed merges).
- ``teamusage.plans``: the reporting datasets and the reports over them.
- ``teamusage.streaming``: streaming versions of the datasets.
- ``teamusage.jobs``: one entry point per job, taking a session and the
  folder that holds the source tables.
"""

from teamusage.params import Filters, Scope

__all__ = ["Filters", "Scope"]
