"""Calendar expressions used by the date dimension and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyymmdd (2020-12-31 gives 20201231)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column | str) -> Column:
    """Full English month name ('September')."""
    return F.date_format(_col(d), "MMMM")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def year_of_key(key: Column | str) -> Column:
    """Calendar year of a yyyymmdd date key."""
    return (_col(key) / 10000).cast("int")


def key_to_date(key: Column | str) -> Column:
    """The date of a yyyymmdd key."""
    return F.to_date(_col(key).cast("string"), "yyyyMMdd")
