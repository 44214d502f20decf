"""Column-level helpers: every function here returns a Spark ``Column`` built from
built-in expressions, so it runs in the JVM with no Python in the plan."""

from atmos.functions.columns import (
    combined,
    file_name,
    in_annual_range,
    is_eligible_export,
    is_number_text,
    parse_date,
    season,
    to_number,
    valid_mean,
)
from atmos.functions.json import decoded_fields, encode_json

__all__ = [
    "combined",
    "decoded_fields",
    "encode_json",
    "file_name",
    "in_annual_range",
    "is_eligible_export",
    "is_number_text",
    "parse_date",
    "season",
    "to_number",
    "valid_mean",
]
