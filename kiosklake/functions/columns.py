"""Small column helpers shared by every module."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def is_blank(c) -> Column:
    """True when the text is NULL or only white space."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def not_true(c) -> Column:
    """True when a flag is false or missing (a missing flag means not set)."""
    return ~F.coalesce(col_of(c), F.lit(False))


def is_true(c) -> Column:
    return F.coalesce(col_of(c), F.lit(False))


def session_key(token="token", device="device", ticks="ticks") -> Column:
    """Session of a kiosk event: token, else device, else ticks (blank = missing)."""
    return F.coalesce(blank_to_null_raw(token), blank_to_null_raw(device), col_of(ticks))


def blank_to_null_raw(c) -> Column:
    """The value as stored, or NULL when it is blank."""
    c = col_of(c)
    return F.when(F.trim(c) != "", c)


def int_text(c) -> Column:
    """Trimmed text as int when it is a plain (optionally signed) integer."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def decimal_text(c) -> Column:
    """Trimmed text as double when it is a plain decimal number."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]+([.][0-9]+)?$"), t.try_cast("double"))
