"""Missing-value handling: sparse-column reports and drops, fill thresholds, imputation.

Each rule that learns from the data is a small fit (one aggregate whose result is bounded by
the number of columns) followed by a lazy transform with the fitted values as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.missing import is_missing, is_present, present_value
from assayer.operators.profile import column_modes, present_per_row
from assayer.operators.quantiles import exact_quantiles


def half_even_round(x: float) -> int:
    """Round half to even, as the fill thresholds are defined."""
    return int(round(x))


def missing_fractions(df: DataFrame, columns: list[str] | None = None) -> tuple[int, dict[str, float | None]]:
    """Row count and the missing fraction of each column (None when there are no rows)."""
    columns = columns if columns is not None else df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)]).collect()[0]
    n = int(row["_n"])
    return n, {c: (row[f"_m{i}"] / n if n else None) for i, c in enumerate(columns)}


def present_counts(df: DataFrame, columns: list[str] | None = None) -> tuple[int, dict[str, int]]:
    columns = columns if columns is not None else df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_present(df, c)).alias(f"_p{i}") for i, c in enumerate(columns)]).collect()[0]
    return int(row["_n"]), {c: int(row[f"_p{i}"]) for i, c in enumerate(columns)}


def sparse_column_report(df: DataFrame, limit: float = 0.3) -> DataFrame:
    """Missing fraction of every column and whether it stays (fraction at most ``limit``)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    structs = []
    for i, c in enumerate(df.columns):
        frac = F.try_divide(F.col(f"_m{i}").cast("double"), F.col("_rows"))
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            frac.alias("missing_fraction"),
            F.coalesce(frac <= F.lit(limit), F.lit(True)).alias("kept"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def drop_sparse_columns(df: DataFrame, limit: float = 0.3, *, keep: list[str] = ()) -> DataFrame:
    """Drop columns whose missing fraction is strictly above ``limit``."""
    _, fracs = missing_fractions(df)
    drop = [c for c, f in fracs.items() if f is not None and f > limit and c not in keep]
    return df.drop(*drop)


def column_fill_report(df: DataFrame, fraction: float = 0.7) -> DataFrame:
    """Present count of every column against ``round(fraction * rows)`` (half to even)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_present(df, c)).alias(f"_p{i}") for i, c in enumerate(df.columns)
    ]
    threshold = F.bround(F.col("_rows").cast("double") * F.lit(fraction), 0).cast("bigint")
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("present"),
                 threshold.alias("threshold"), (F.col(f"_p{i}") >= threshold).alias("kept"))
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def well_filled_columns(df: DataFrame, fraction: float = 0.7) -> list[str]:
    """Columns with at least ``round(fraction * rows)`` present values, in table order."""
    n, present = present_counts(df)
    t = half_even_round(fraction * n)
    return [c for c in df.columns if present[c] >= t]


def require_column_fill(df: DataFrame, fraction: float = 0.7, *, required: list[str] = ()) -> DataFrame:
    """Keep the well-filled columns; a ``required`` column failing the rule is an error."""
    kept = well_filled_columns(df, fraction)
    failing = [c for c in required if c not in kept]
    if failing:
        raise ValueError(f"required columns fail the {fraction:.0%} fill rule: {failing}")
    return df.select(*kept)


def require_row_fill(df: DataFrame, fraction: float = 0.6, *, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with at least ``round(fraction * len(columns))`` present values."""
    columns = columns if columns is not None else df.columns
    t = half_even_round(fraction * len(columns))
    return df.filter(present_per_row(df, columns) >= F.lit(t))


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c][0.5] for c in columns}


def fit_modes(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    found = {r["column_name"]: r["mode"] for r in column_modes(df, columns, with_empty=False).collect()}
    return {c: found.get(c) for c in columns}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace missing values with fitted ones (a column fitted to None stays as it is)."""
    return df.withColumns({
        c: F.coalesce(present_value(F.col(c)), F.lit(v).cast("double")) for c, v in values.items()
        if v is not None
    }) if any(v is not None for v in values.values()) else df


def impute(df: DataFrame, medians: list[str] = (), modes: list[str] = ()) -> DataFrame:
    """Fill gaps with each column's median (``medians``) or most frequent value (``modes``)."""
    values = {}
    if medians:
        values.update(fit_medians(df, list(medians)))
    if modes:
        values.update(fit_modes(df, list(modes)))
    return fill_values(df, values)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``columns`` (all columns by default)."""
    columns = columns if columns is not None else df.columns
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_present(df, c)
    return df.filter(cond)
