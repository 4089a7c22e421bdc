"""Column expressions shared by the ladder jobs.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from ladderlake.functions.json import (
    STRICT_JSON_OPTIONS,
    first_record_has_key,
    has_key,
    is_strict_json,
    json_array_size,
    non_blank_lines,
    parse_payload,
    records_to_json,
    strict_object,
    typed_record,
)
from ladderlake.functions.scalar import (
    TIER_NAMES,
    display_name,
    floor_div,
    local_date,
    month_start,
    percentage,
    points_or_zero,
    tier_label,
    tier_score,
    utc_date,
    utc_hour,
    win_rate,
)

__all__ = [
    "STRICT_JSON_OPTIONS",
    "TIER_NAMES",
    "display_name",
    "first_record_has_key",
    "floor_div",
    "has_key",
    "is_strict_json",
    "json_array_size",
    "local_date",
    "month_start",
    "non_blank_lines",
    "parse_payload",
    "percentage",
    "points_or_zero",
    "records_to_json",
    "strict_object",
    "typed_record",
    "tier_label",
    "tier_score",
    "utc_date",
    "utc_hour",
    "win_rate",
]
