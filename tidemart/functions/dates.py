"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType


def parse_date(c: Column, dtype: DataType | None = None, lenient: bool = False) -> Column:
    """A date from a date, a timestamp or text.

    Text may be ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS[.fff]``; only the date
    part is kept.  Malformed text raises unless ``lenient`` is set, in which case
    it gives NULL.
    """
    if isinstance(dtype, DateType):
        return c
    if dtype is None or isinstance(dtype, StringType):
        text = F.trim(c)
        return text.try_cast("date") if lenient else text.cast("date")
    return c.cast("date")


def year_of_text(c: Column) -> Column:
    """The year given by the first four characters of a date text."""
    return F.substring(c, 1, 4).try_cast("int")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. ``Thursday``."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``February``."""
    return F.date_format(d, "MMMM")


def month_key(d: Column) -> Column:
    """Integer ``yyyymm`` of a date."""
    return (F.year(d) * 100 + F.month(d)).cast("int")
