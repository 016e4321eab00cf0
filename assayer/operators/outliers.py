"""Outlier rules: IQR fences, z-scores and a high quantile; counting, masking and trimming.

With ``IQR = q3 - q1`` the fences are ``q1 - k IQR`` and ``q3 + k IQR``. Quartiles are exact
and interpolated (see ``quantiles``); every rule fits all its columns in the same passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.missing import present_value
from assayer.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Fence:
    q1: float | None
    q3: float | None
    k: float

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lo(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def hi(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.k * self.iqr


def fit_fences(df: DataFrame, columns: list[str], k: float) -> dict[str, Fence]:
    """IQR fences of every column, all fitted on the same rows in the same passes."""
    q = exact_quantiles(df, columns, [0.25, 0.75])
    return {c: Fence(q[c][0.25], q[c][0.75], k) for c in columns}


def mask_outside(df: DataFrame, fences: dict[str, Fence], *, skip_zero_iqr: bool = True) -> DataFrame:
    """Blank values not strictly between the fences; missing stays missing.

    A column with zero IQR (or no values) is returned unchanged when ``skip_zero_iqr``;
    otherwise its strict fences blank every value.
    """
    out = {}
    for c, f in fences.items():
        if f.q1 is None or (skip_zero_iqr and f.iqr == 0):
            continue
        v = present_value(F.col(c))
        out[c] = F.when((v > F.lit(f.lo)) & (v < F.lit(f.hi)), v)
    return df.withColumns(out) if out else df


def inside_fences(fences: dict[str, Fence], *, skip_zero_iqr: bool = True):
    """Condition: every fenced column strictly inside its fences."""
    cond = F.lit(True)
    for c, f in fences.items():
        if f.q1 is None or (skip_zero_iqr and f.iqr == 0):
            continue
        v = present_value(F.col(c))
        cond = cond & (v > F.lit(f.lo)) & (v < F.lit(f.hi))
    return cond


def drop_outside_fences(df: DataFrame, columns: list[str], k: float = 3.0, *,
                        skip_zero_iqr: bool = True) -> DataFrame:
    """Keep rows strictly inside the k-IQR fences of every column, fences fitted once."""
    return df.filter(inside_fences(fit_fences(df, columns, k), skip_zero_iqr=skip_zero_iqr))


def trim_upper_tail(df: DataFrame, column: str, k: float = 5.0) -> DataFrame:
    """Keep rows whose value is at most the upper fence; low values are never removed."""
    f = fit_fences(df, [column], k)[column]
    if f.q3 is None:
        return df.filter(F.lit(False))
    return df.filter(present_value(F.col(column)) <= F.lit(f.hi))


def mask_upper_tail(df: DataFrame, columns: list[str], k: float = 5.0, passes: int = 2) -> DataFrame:
    """Blank values above the upper fence, refitting the fences on what is left each pass.

    A row blanked in one column still counts toward the other columns' quartiles.
    """
    out = df
    for _ in range(passes):
        fences = fit_fences(out, columns, k)
        fixes = {
            c: F.when(present_value(F.col(c)) <= F.lit(f.hi), present_value(F.col(c)))
            for c, f in fences.items() if f.q3 is not None
        }
        if fixes:
            out = out.withColumns(fixes)
    return out


def mask_lowest(df: DataFrame, column: str, n: int = 2) -> DataFrame:
    """Blank the ``n`` smallest present values, and every value tied with the n-th smallest.

    The n-th smallest value comes from a distributed top-n (each task keeps its n smallest).
    With fewer than n present values, every present value is blanked.
    """
    v = present_value(F.col(column))
    low = [r[0] for r in df.select(v.alias("v")).filter("v IS NOT NULL").orderBy("v").limit(n).collect()]
    if len(low) < n:
        return df.withColumn(column, F.lit(None).cast("double"))
    cutoff = low[-1]
    return df.withColumn(column, F.when(v > F.lit(cutoff), v))


def outlier_counts(df: DataFrame, columns: list[str], *, k: float = 5.0, z: float = 5.0,
                   p: float = 0.9995) -> DataFrame:
    """Per column: values beyond the k-IQR fences, beyond z population deviations of the
    mean, and strictly above the p quantile; all 0 for a column with no present value."""
    vals = {c: present_value(F.col(c)) for c in columns}
    q, stats = exact_quantiles(df, columns, [0.25, 0.75, p], extra={"mean": F.avg, "sd": F.stddev_pop})
    aggs = []
    for c in columns:
        v = vals[c]
        q1, q3, qp = q[c][0.25], q[c][0.75], q[c][p]
        if q1 is None:
            aggs += [F.lit(0).cast("bigint")] * 3
            continue
        iqr = q3 - q1
        mean, sd = stats[c]["mean"], stats[c]["sd"]
        aggs.append(F.count_if((v < F.lit(q1 - k * iqr)) | (v > F.lit(q3 + k * iqr))))
        aggs.append(F.count_if(F.abs(v - F.lit(mean)) > F.lit(z * sd)) if sd else F.lit(0).cast("bigint"))
        aggs.append(F.count_if(v > F.lit(qp)))
    counted = df.agg(*[a.alias(f"c{j}") for j, a in enumerate(aggs)])
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"c{3 * i}").alias("iqr_outliers"),
                 F.col(f"c{3 * i + 1}").alias("zscore_outliers"),
                 F.col(f"c{3 * i + 2}").alias("percentile_outliers"))
        for i, c in enumerate(columns)
    ]
    return counted.select(F.inline(F.array(*structs)))
