"""Date texts of the case records.

The source publishes dates mostly as ``yyyy-MM-dd`` and sometimes as
``dd/MM/yyyy``.  A text is read only when it matches one of the two forms
exactly (two-digit day and month, four-digit year, no surrounding spaces)
and names a real calendar date; anything else reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: str | Column) -> Column:
    """Date named by ``text`` in either accepted form, else null."""
    t = _col(text)
    return (
        F.when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def is_valid_day(text: str | Column) -> Column:
    """True when ``text`` reads as a date (null text gives false)."""
    return F.coalesce(parse_day(text).isNotNull(), F.lit(False))


def week_start(day: str | Column) -> Column:
    """The Monday on or before ``day`` (pure date arithmetic, no time zone)."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
