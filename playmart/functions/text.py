"""Text keys used to match plays to catalog records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upper_key(c: str | Column) -> Column:
    """Full Unicode upper-casing (ß becomes SS); NULL stays NULL."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def fields_digest(fields: list[str]) -> Column:
    """SHA-256 of text fields: equal only if all fields are, NULLs included.

    Each value's length goes before it, so that text can't move from one field to the next.
    """
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _normal_form(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@F.pandas_udf(T.StringType())
def normal_text(s: pd.Series) -> pd.Series:
    """Unicode NFKC, full case folding, runs of white space as one space, trimmed.

    Spark has no built-in Unicode normalization, so this is an Arrow-batched helper.
    """
    return s.map(_normal_form)


def state_codes(location: str | Column) -> Column:
    """State codes of a '<metro>, <codes>' location: text after the last comma, split on '-'.

    Returns NULL when the location is NULL or has no comma.
    """
    col = F.col(location) if isinstance(location, str) else location
    tail = F.trim(F.substring_index(col, ",", -1))
    return F.when(F.instr(col, ",") > 0, F.split(tail, "-"))
