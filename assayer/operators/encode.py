"""Indicator (one-hot) encoding with categories fitted once and named by mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.codes import COUNTY_INDICATORS, county_indicator


def one_hot(df: DataFrame, column: str, names: dict, *, drop_source: bool = False) -> DataFrame:
    """Add one 0/1 int column per category; ``names`` maps category value -> column name.

    A missing or unknown value gives all zeros, so the indicators sum to at most 1.
    """
    cols = {name: F.coalesce((F.col(column) == F.lit(value)).cast("int"), F.lit(0))
            for value, name in names.items()}
    out = df.withColumns(cols)
    return out.drop(column) if drop_source else out


def county_indicators(df: DataFrame, fips: str = "fips", *, drop_source: bool = False) -> DataFrame:
    """LA, Orange and Ventura 0/1 columns from the FIPS code."""
    out = df.withColumns({name: county_indicator(fips, code) for name, code in COUNTY_INDICATORS.items()})
    return out.drop(fips) if drop_source else out


def cluster_indicators(df: DataFrame, cluster: str, k: int, prefix: str = "cluster_",
                       *, drop_source: bool = True) -> DataFrame:
    """k membership columns ``cluster_0 .. cluster_{k-1}`` over the fixed ids 0..k-1."""
    return one_hot(df, cluster, {i: f"{prefix}{i}" for i in range(k)}, drop_source=drop_source)
