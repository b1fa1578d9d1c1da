"""Column expressions that clean and type raw text without ever failing a job.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
behave the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits, optional fraction that is dropped.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Seconds since the epoch of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC,
# the range a Spark timestamp can hold.
MIN_TIMESTAMP_SECONDS = -62135596800
MAX_TIMESTAMP_SECONDS = 253402300799

_INTEGER_TYPES = {"smallint", "int", "bigint"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip U+0020 spaces at both ends; tabs, newlines and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL (apply after trim_spaces for whitespace-only text)."""
    col = _col(c)
    return F.when(col != F.lit(""), col)


def clean_text(c: str | Column) -> Column:
    """Trim spaces, then turn the empty result into NULL."""
    return blank_to_null(trim_spaces(c))


def _parsed(col: Column, type_name: str) -> Column:
    if type_name == "double":
        return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
    # Without a match the extract is empty, which is no number either.
    return F.regexp_extract(col, INTEGER_TEXT, 1).try_cast(type_name)


def finite(c: str | Column) -> Column:
    """Infinity, which too large decimal text turns into, becomes NULL."""
    col = _col(c)
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def lenient_cast(c: str | Column, type_name: str) -> Column:
    """Cast text to string, smallint, int, bigint or double; bad text or overflow gives NULL.

    Integer types accept a sign, digits and a fraction that is truncated (``'12.7'`` is 12);
    exponent forms and other text are NULL. Doubles accept decimal text with an optional
    exponent; names such as ``NaN`` and type suffixes are NULL.
    """
    col = _col(c)
    if type_name == "string":
        return col
    if type_name == "double":
        return finite(_parsed(col, "double"))
    if type_name in _INTEGER_TYPES:
        return _parsed(col, type_name)
    raise ValueError(f"unsupported staging type: {type_name}")


def epoch_ms_to_timestamp(c: str | Column) -> Column:
    """Epoch-millisecond text to a UTC timestamp floored to whole seconds.

    Uses the integer rule of :func:`lenient_cast`; values outside years 1-9999 are NULL.
    """
    return millis_to_timestamp(lenient_cast(c, "bigint"))


def millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp floored to whole seconds, NULL outside years 1-9999."""
    ms = _col(c)
    # Checked before the arithmetic, which the lowest values would overflow.
    ms = F.when(ms.between(MIN_TIMESTAMP_SECONDS * 1000, MAX_TIMESTAMP_SECONDS * 1000 + 999), ms)
    return F.timestamp_seconds(((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint"))


def parsed_value(c: str | Column, type_name: str, blank_as_null: bool = True) -> Column:
    """First step of typing a raw field as a staging spec says: all work on its text."""
    if type_name == "string":
        return clean_text(c) if blank_as_null else trim_spaces(c)
    return _parsed(trim_spaces(c), "bigint" if type_name == "epoch_ms" else type_name)


def checked_value(c: str | Column, type_name: str) -> Column:
    """Second step: the value that :func:`parsed_value` gave, if it is in its type's range."""
    if type_name == "epoch_ms":
        return millis_to_timestamp(c)
    return finite(c) if type_name == "double" else _col(c)


def stage_value(c: str | Column, type_name: str) -> Column:
    """Both steps in one expression, for single fields."""
    return checked_value(parsed_value(c, type_name), type_name)


def sentinel_to_null(c: str | Column, sentinel: int = 0) -> Column:
    """A sentinel value (release year 0 means unknown) becomes NULL, keeping the type."""
    col = _col(c)
    return F.when(col != F.lit(sentinel), col)
