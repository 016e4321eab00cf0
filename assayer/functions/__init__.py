"""Column expressions used across operators and recipes (all JVM-side built-ins)."""

from assayer.functions.codes import code_as_text, county_name
from assayer.functions.dates import date_sort_key, valid_date
from assayer.functions.features import (
    age_from_year,
    estimate_from_log_error,
    log_error_from_estimate,
    ratio,
)
from assayer.functions.missing import is_missing, is_present, present_value

__all__ = [
    "age_from_year",
    "code_as_text",
    "county_name",
    "date_sort_key",
    "estimate_from_log_error",
    "is_missing",
    "is_present",
    "log_error_from_estimate",
    "present_value",
    "ratio",
    "valid_date",
]
