"""Column expressions used by the cleaning and reporting jobs.

Every function maps Columns to a Column built from Spark's own functions, so
the expressions stay inside whole-stage code generation.
"""

from velotrack.functions.columns import (
    default_cost,
    fill_category,
    missing_to_null,
    normalize_date,
    normalize_text,
    parse_number,
    parse_request_day,
    parse_timestamp,
    recode_premises,
    report_delay,
    strip_whitespace,
    validate_speed,
)

__all__ = [
    "default_cost",
    "fill_category",
    "missing_to_null",
    "normalize_date",
    "normalize_text",
    "parse_number",
    "parse_request_day",
    "parse_timestamp",
    "recode_premises",
    "report_delay",
    "strip_whitespace",
    "validate_speed",
]
