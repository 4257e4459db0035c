"""JVM-side expressions that turn delivered text into typed values.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Spark's own cast is wider (it also takes
# "1.5d", hex floats and "inf"), so the text is checked against this first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The literal text that stands for a missing-but-delivered number.
NAN_TEXT = "NaN"

# Month and day of one or two digits, year of exactly four digits.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs)."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))


def parse_decimal(c: Column) -> Column:
    """Read trimmed text as a double.

    ``'12.3'``, ``' -4.0 '`` and ``'7'`` are numbers, ``'NaN'`` is NaN, and any
    other text (``'?12.3'``, ``'12,3'``, ``'M'``, ``'-'``, empty) is null.
    """
    t = trim_space(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t == F.lit(NAN_TEXT), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_mdy_date(c: Column, pattern: str = "M/d/yyyy") -> Column:
    """Parse date text with ``pattern``; text that does not match is null.

    For the default ``M/d/yyyy`` the whole text must be one- or two-digit month
    and day and a four-digit year, and name a real calendar date. Other
    patterns are handed to Spark's strict parser as they are; the pattern is
    never guessed.
    """
    if pattern == "M/d/yyyy":  # read as year-month-day, which takes Spark half the time of a pattern
        iso = F.concat(F.substring_index(c, "/", -1), F.lit("-"), F.translate(F.substring_index(c, "/", 2), "/", "-"))
        return F.when(c.rlike(MDY_PATTERN), iso.try_cast("date"))
    return F.try_to_date(c, pattern)


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Day of year, quarter, month and year of a date column, in that order."""
    d = F.col(date_col)
    return {
        "day_of_year": F.dayofyear(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
    }
