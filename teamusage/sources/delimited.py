"""Delimited text files that keep every value.

Null is an empty field and empty text a quoted one (``""``), quotes are
doubled, and outer spaces and line breaks stay, as most spreadsheet and
database tools read them. Files in name order hold the rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Stands for null while reading; a text that is just this character cannot be told from null.
_NULL = "\x00"
_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_text(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder, a file per task, each with a header.

    There must be at least two columns: with one, a null would be an empty line, which readers skip.
    """
    if len(rows.columns) < 2:
        raise ValueError("a text file needs at least two columns to keep nulls")
    rows.write.options(**_FORMAT, nullValue="", emptyValue='""').csv(folder)


def read_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """What ``write_text`` wrote. A value may span lines, so a file is read by one task."""
    return spark.read.schema(schema).options(**_FORMAT, nullValue=_NULL, emptyValue="", multiLine="true",
                                             mode="FAILFAST").csv(folder)
