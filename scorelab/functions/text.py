"""Text helpers for delivered lines and pipe-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, or a bare fraction.
# No exponent, no NaN or Infinity, no thousands separators.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Characters stripped from both ends of every delivered field: blanks, tabs and line ends.
FIELD_BLANKS = " \t\r\n"


def strip_fields(line: Column, sep: str = ",") -> Column:
    """Split a line on a literal one-character separator (no quoting) and strip blanks,
    tabs and line ends from both ends of every field. Empty fields are kept."""
    pattern = "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep
    return F.transform(F.split(line, pattern, -1), lambda f: F.btrim(f, F.lit(FIELD_BLANKS)))


def is_decimal_number(field: Column) -> Column:
    """True when the text is a finite decimal number such as ``3``, ``3.0`` or ``-.5``. A number
    too large for a double is not."""
    return field.rlike(DECIMAL_NUMBER) & (F.abs(field.try_cast("double")) < float("inf"))


def _tokens(col: Column, sep: str) -> Column:
    quoted = "\\" + sep
    # Drop any run of separators at the end first: a literal split would drop the trailing
    # empty items that Spark's regex split keeps.
    return F.split(F.regexp_replace(col, quoted + "+$", ""), quoted, -1)


def first_token(col: Column, sep: str = "|") -> Column:
    """First item of a ``sep``-separated list; null for null, empty string for an empty list."""
    return F.get(_tokens(col, sep), 0)


def second_token(col: Column, sep: str = "|", default: str = "None") -> Column:
    """Second item of a ``sep``-separated list, or the text ``default`` when there is none.
    Null stays null."""
    return F.when(col.isNotNull(), F.coalesce(F.get(_tokens(col, sep), 1), F.lit(default)))
