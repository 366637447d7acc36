"""Text predicates and normalisers built from native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# The characters that count as white space: Python's str.isspace set, that is
# ASCII tab, line feed, vertical tab, form feed, carriage return, space, the
# separators 0x1C-0x1F, next line, no-break space and the Unicode space
# separators.  Written as a regular-expression character class that both Java
# and RE2 accept.
SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_PATTERN = rf"^{SPACE_CLASS}*$"
EDGE_SPACE_PATTERN = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"
PADDED_PATTERN = rf"^{SPACE_CLASS}|{SPACE_CLASS}$"
INNER_SPACE_PATTERN = rf"{SPACE_CLASS}+"


def is_float_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_blank(c: Column) -> Column:
    """True for a non-NULL text that is empty or only white space."""
    return c.rlike(BLANK_PATTERN)


def is_padded(c: Column) -> Column:
    """True for a text that starts or ends with white space."""
    return c.rlike(PADDED_PATTERN)


def is_missing(c: Column, dtype: DataType) -> Column:
    """NULL, NaN in a floating column, or blank text; never NULL itself."""
    if isinstance(dtype, StringType):
        return c.isNull() | is_blank(c)
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_null_or_nan(c: Column, dtype: DataType) -> Column:
    """NULL, or NaN in a floating column (blank text is a value here)."""
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def normalize_name(c: Column) -> Column:
    """Trim, collapse inner white-space runs to one space and upper-case.

    Blank or NULL input gives NULL, so missing names never match each other.
    """
    squeezed = F.upper(F.regexp_replace(strip_space(c), INNER_SPACE_PATTERN, " "))
    return F.when(squeezed != "", squeezed)


def split_first_space(c: Column, missing: str = "UNKNOWN") -> tuple[Column, Column]:
    """Cut a text at its first space, without trimming.

    Returns (before, after).  With no space the whole text is the first part and
    the second is ``missing``; a NULL text gives ``missing`` for both.
    """
    parts = F.split(c, " ", 2)
    first = F.coalesce(F.get(parts, 0), F.lit(missing))
    second = F.coalesce(F.get(parts, 1), F.lit(missing))
    return first, second


def join_names(*parts: Column) -> Column:
    """Join name parts with one space, skipping NULLs, then trim the ends."""
    return F.trim(F.concat_ws(" ", *parts))


def safe_double(c: Column) -> Column:
    """NaN becomes NULL, so sums and casts skip it."""
    return F.when(~F.isnan(c), c)
