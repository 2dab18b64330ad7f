"""Column expressions built from Spark's native functions; none is a Python UDF."""

from seriesmart.functions.columns import (
    header_month,
    header_year,
    month_from_headers,
    safe_ratio,
    strip_outer_space,
    whole_number_text,
    year_of,
)

__all__ = [
    "header_month",
    "header_year",
    "month_from_headers",
    "safe_ratio",
    "strip_outer_space",
    "whole_number_text",
    "year_of",
]
