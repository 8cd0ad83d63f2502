"""Text expressions with the source database's display rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is neither a letter nor a digit, in any script.
_NOT_ALNUM = r"([^\p{L}\p{N}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(s: Column | str) -> Column:
    """Capitalize the first letter of each run of letters or digits.

    The rest of each run is lower-cased and other characters are kept, so
    ``JUCO_CC`` gives ``Juco_Cc`` and ``non-d1 3RD`` gives ``Non-D1 3rd``.
    Spark's ``initcap`` starts words only after a space, so a space is put
    after every non-alphanumeric character, ``initcap`` runs, and exactly
    that one space is taken out again. All three steps are generated code.
    """
    spaced = F.regexp_replace(_col(s), _NOT_ALNUM, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _NOT_ALNUM + " ", "$1")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a missing part counts as empty text.

    ``('Ann', NULL)`` gives ``'Ann '`` and two nulls give ``' '``. Stored
    spaces and case are kept.
    """
    return F.concat(
        F.coalesce(_col(first), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(last), F.lit("")),
    )


def text_form(c: Column | str) -> Column:
    """Text form of a value for searching: dates ``yyyy-MM-dd``, numbers in
    decimal, booleans ``true``/``false``, null stays null."""
    return _col(c).cast("string")
