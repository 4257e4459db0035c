"""Column expressions: text cleaning, calendar parts and finiteness tests."""

from tidecast.functions.cleaning import (
    calendar_columns,
    is_finite,
    parse_decimal,
    parse_mdy_date,
    trim_space,
)

__all__ = ["calendar_columns", "is_finite", "parse_decimal", "parse_mdy_date", "trim_space"]
