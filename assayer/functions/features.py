"""Derived parcel features as column expressions.

Ratios never raise and never yield infinity: a missing input or a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayer.functions.missing import present_value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_from_year(year_built: Column | str, as_of: int = 2017) -> Column:
    return F.lit(float(as_of)) - present_value(_col(year_built))


def ratio(numerator: Column | str, divisor: Column | str, scale: float = 1.0) -> Column:
    """``scale * numerator / divisor``; NULL when an input is missing or the divisor is 0."""
    q = F.try_divide(present_value(_col(numerator)), present_value(_col(divisor)))
    return q if scale == 1.0 else q * F.lit(float(scale))


def estimate_from_log_error(value: Column | str, log_error: Column | str, base: float = 10.0) -> Column:
    """The supplied estimate recovered from the assessed value: ``value * base ** log_error``."""
    return present_value(_col(value)) * F.pow(F.lit(float(base)), present_value(_col(log_error)))


def log_error_from_estimate(estimate: Column | str, value: Column | str, base: float = 10.0) -> Column:
    """``log_base(estimate / value)``; NULL when either is missing or the ratio is not above 0."""
    r = ratio(estimate, value)
    return F.when(r > 0, _log(base, r))


def _log(base: float, x: Column) -> Column:
    return F.log10(x) if base == 10.0 else F.log(float(base), x)


def log_ratio_of_positives(estimate: Column | str, value: Column | str, base: float = 10.0) -> Column:
    """``log_base(estimate / value)`` where both are present and above 0, else NULL."""
    e, v = present_value(_col(estimate)), present_value(_col(value))
    return F.when((e > 0) & (v > 0), _log(base, e / v))
