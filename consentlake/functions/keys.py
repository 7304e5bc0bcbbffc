"""Key normalisation and whitespace tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON and the landing feeds treat exactly these four characters as white space.
WHITESPACE = " \t\r\n"


def normal_key(col: Column) -> Column:
    """Leading and trailing white space removed, then lower-cased.

    Used where a person typed the key (erasure requests, case audits); the zone
    joins never normalise.
    """
    return F.lower(F.btrim(col, F.lit(WHITESPACE)))


def is_blank(col: Column) -> Column:
    """True for an empty value or one made only of space, tab, CR and LF."""
    return col.rlike(r"^[ \t\r\n]*\z")
