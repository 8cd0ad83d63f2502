"""Reading, landing, extracting and publishing tables."""

from teamusage.sources.tables import SourceTables, read_declared

__all__ = ["SourceTables", "read_declared"]
