"""Column-level functions: key normalization, number parsing and calendar arithmetic."""

from harvest_panel.functions.calendar import days_in_month, period_key, rate_to_monthly_total, time_then_id
from harvest_panel.functions.text import (
    integer_from_double,
    is_missing_number,
    normalize_key,
    normalized_entity,
    number_from_text,
    parse_formatted_number,
    parse_integer,
    parse_number,
    strip_unicode,
)

__all__ = [
    "days_in_month",
    "integer_from_double",
    "is_missing_number",
    "normalize_key",
    "normalized_entity",
    "number_from_text",
    "parse_formatted_number",
    "parse_integer",
    "parse_number",
    "period_key",
    "rate_to_monthly_total",
    "strip_unicode",
    "time_then_id",
]
