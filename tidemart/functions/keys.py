"""Key builders: prefixed text keys, padded keys, date keys and the fact hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def id_text(c: Column, dtype=None) -> Column:
    """An id as text; numeric ids print as plain integers (``3.0`` gives ``3``)."""
    if isinstance(dtype, StringType):
        return c
    integral = c.try_cast("long")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(integral.cast("string"), c.cast("string")))


def prefixed_key(prefix: str, c: Column, dtype=None, sentinel: str | None = None) -> Column:
    """``prefix`` plus the id; a NULL id gives NULL, or ``sentinel`` when given."""
    key = F.concat(F.lit(prefix), id_text(c, dtype))
    if sentinel is not None:
        key = F.coalesce(key, F.lit(sentinel))
    return key


def padded_key(letter: str, c: Column, width: int = 4, sentinel: str | None = None) -> Column:
    """Letter plus the id padded with zeros to at least ``width`` digits."""
    number = c.try_cast("long")
    key = F.when(number.isNotNull(),
                 F.concat(F.lit(letter), F.format_string(f"%0{width}d", number)))
    if sentinel is not None:
        key = F.coalesce(key, F.lit(sentinel))
    return key


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` of a date; NULL stays NULL."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hash_key(*fields: Column) -> Column:
    """Stable non-negative 64-bit key: the first 15 hex digits of the MD5 of the
    fields as text joined by ``|``, a NULL written as an empty field."""
    text = F.concat_ws("|", *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
