"""Scalar column expressions shared by the jobs.

All of them compile to JVM expressions inside whole-stage code generation; the data never
crosses into Python for these steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip() sees it: Unicode White_Space (U+3000 included)
# plus the ASCII separators U+001C-U+001F.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_OUTER_SPACE = rf"(?U)^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"

# Full-width digits and their ASCII forms, used to read header numbers such as １２月.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

#: Year heading: an ASCII "20" and two more digits (ASCII or full-width) before 年, first match.
YEAR_PATTERN = r"(?U)(20\d{2})年"
#: Month heading: one or two digits (ASCII or full-width) before 月, first match.
MONTH_PATTERN = r"(?U)(\d{1,2})月"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c) -> Column:
    """Remove leading and trailing Unicode white space (ideographic space and tabs included).

    ``F.trim`` removes only ASCII spaces, which would leave U+3000 padding in place.
    """
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def _first_number(text: Column, pattern: str) -> Column:
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits != "", F.translate(digits, FULL_WIDTH_DIGITS, ASCII_DIGITS).try_cast("int"))


def header_year(text, pattern: str = YEAR_PATTERN) -> Column:
    """Year read from a year header cell, or null when the text holds no matching year."""
    return _first_number(_col(text), pattern)


def header_month(text, pattern: str = MONTH_PATTERN) -> Column:
    """Month number 1-12 read from a month header cell, or null."""
    month = _first_number(_col(text), pattern)
    return F.when(month.between(1, 12), month)


def month_from_headers(year_text, month_text, year_pattern: str = YEAR_PATTERN,
                       month_pattern: str = MONTH_PATTERN) -> Column:
    """First day of the month named by a column's year and month headers; null unless both parse."""
    year = header_year(year_text, year_pattern)
    month = header_month(month_text, month_pattern)
    return F.when(year.isNotNull() & month.isNotNull(), F.make_date(year, month, F.lit(1)))


def safe_ratio(numerator, denominator) -> Column:
    """Division that is null on a null or zero divisor and on a non-finite result."""
    ratio = F.try_divide(_col(numerator), _col(denominator))
    return F.when(~F.isnan(ratio) & (F.abs(ratio) != F.lit(float("inf"))), ratio)


def year_of(c) -> Column:
    """Calendar year of a date as a 64-bit integer."""
    return F.year(_col(c)).cast("long")


def whole_number_text(c) -> Column:
    """Text of a double the way a CSV export writes it: whole values without a decimal point."""
    value = _col(c)
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(1e15))
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        whole, value.cast("long").cast("string")
    ).otherwise(value.cast("string"))
