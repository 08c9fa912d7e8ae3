"""Text and number helpers for values delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, surrounded by optional blanks.
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_text(col: str | Column) -> Column:
    """Full Unicode lower-casing; blanks are kept, null stays null."""
    return F.lower(as_column(col))


def decimal_text(col: str | Column) -> Column:
    """Read text as a decimal number (double); blanks around it are ignored.

    Anything that is not a plain decimal number (``n/a``, ``-``, ``1h 42m``,
    ``NaN``, exponents) gives null instead of failing under ANSI mode. The
    regex only validates; the cast itself skips the surrounding blanks.
    """
    c = as_column(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def round_half_up(col: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(as_column(col), scale)


def distinct_count_with_null(col: str | Column) -> Column:
    """Number of distinct values where null counts as one more value."""
    c = as_column(col)
    has_null = F.coalesce(F.max(F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))
    return (F.count_distinct(c) + has_null).cast("long")
