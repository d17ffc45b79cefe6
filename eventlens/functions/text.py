"""String helpers with the exact splitting and trimming rules of the raw inputs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from field edges: U+0000 to U+0020, i.e. spaces, tabs, carriage returns
# and the other controls.
EDGE_CONTROLS = "".join(chr(c) for c in range(0x21))
# An optionally signed run of decimal digits, as a 64-bit integer field is written.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# A decimal number as JSON or a quoted field writes it, or NaN.
DECIMAL_TEXT = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)$"


def trim_controls(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (Spark's trim keeps tabs and CRs)."""
    return F.btrim(col, F.lit(EDGE_CONTROLS))


def split_all(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field."""
    return F.split(col, re.escape(sep), -1)


def strict_long(col: Column) -> Column:
    """The text as a bigint if it is an optionally signed integer that fits, else null."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def strict_double(col: Column) -> Column:
    """The text as a double if it is a finite decimal number or ``NaN``, else null."""
    value = F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))
    return F.when(F.isnan(value) | (F.abs(value) < float("inf")), value)


def field(parts: Column, index: int) -> Column:
    """Zero-based array element, null when the array is too short."""
    return F.get(parts, index)


def split_tokens(col: Column, sep: str = ",") -> Column:
    """Tokens of a separated line with trailing empty tokens removed.

    ``"a,,b,,"`` gives ``a``, empty, ``b``; a line of separators only gives none; an empty
    line gives one empty token. Tokens are neither trimmed nor case-folded.
    """
    esc = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{esc})+$", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )
