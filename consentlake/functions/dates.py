"""Calendar checks on date text kept as typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Milliseconds of a day.
DAY = 86_400_000
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_calendar_date(text: Column) -> Column:
    """True when ``text`` is ``YYYY-MM-DD`` naming a real day of the proleptic
    Gregorian calendar (years 0000-9999; ``1975-02-30`` is not a day).

    Checked arithmetically rather than with a date parser, so no era, time
    zone or calendar switch is involved.  No trimming: surrounding spaces make
    the text unusable.  NULL stays NULL.
    """
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    last_day = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    shaped = text.rlike(DATE_SHAPE)
    return F.when(text.isNull(), F.lit(None)).otherwise(
        shaped & F.coalesce(month.between(1, 12) & day.between(F.lit(1), last_day), F.lit(False))
    )


def utc_day(millis: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant as ``yyyy-MM-dd`` text.

    Integer day arithmetic, so the session time zone plays no part.
    """
    days = F.floor(millis / F.lit(DAY)).try_cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")
