"""Missing-value predicates: NULL and floating-point NaN both count as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True where column ``name`` of ``df`` is NULL, or NaN for floating columns."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def present_value(c: Column) -> Column:
    """A double value with NaN turned into NULL, so aggregates skip it."""
    c = c.cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))
