"""The small tables behind charts: histograms, location grids, per-group five-number
summaries and paired quantile curves. Each is an aggregate whose size is set by the chart
(bins, cells, groups, curve points), never by the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.missing import present_value
from assayer.operators.quantiles import exact_quantiles, grouped_exact_quantiles


def histogram(df: DataFrame, column: str, bins: int = 10, count_name: str = "count") -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin is closed and empty
    bins are listed. With min = max every value is in bin 0 and each bin has zero width."""
    spark = df.sparkSession
    v = present_value(F.col(column))
    vals = df.select(v.alias("v")).filter("v IS NOT NULL")
    r = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    if r["lo"] is None:
        return spark.createDataFrame([], f"bin int, lower double, upper double, {count_name} bigint")
    lo, hi = r["lo"], r["hi"]
    w = (hi - lo) / bins
    if w > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(w) if w > 0 else F.lit(lo)).alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
    )


def grid_cells(df: DataFrame, x: str, y: str, group: str, size: int = 20,
               value: str | None = None) -> DataFrame:
    """Rows per (group, x cell, y cell) of a size x size grid over the data's range, with the
    mean of ``value`` per cell; rows missing a coordinate are left out."""
    xv, yv = present_value(F.col(x)), present_value(F.col(y))
    rows = df.filter(xv.isNotNull() & yv.isNotNull())
    r = rows.agg(F.min(xv).alias("x0"), F.max(xv).alias("x1"), F.min(yv).alias("y0"), F.max(yv).alias("y1")).collect()[0]

    def cell(v, lo, hi):
        if lo is None or hi == lo:
            return F.lit(0)
        return F.least(F.floor(F.lit(float(size)) * (v - F.lit(lo)) / F.lit(hi - lo)), F.lit(size - 1)).cast("int")

    aggs = [F.count(F.lit(1)).alias("count")]
    if value:
        aggs.append(F.avg(present_value(F.col(value))).alias("mean_value"))
    return rows.groupBy(
        F.col(group), cell(xv, r["x0"], r["x1"]).alias("x_bin"), cell(yv, r["y0"], r["y1"]).alias("y_bin")
    ).agg(*aggs)


def five_number_by_group(df: DataFrame, group: str, value) -> DataFrame:
    """Count, min, quartiles and max of ``value`` per group (exact, interpolated)."""
    out = grouped_exact_quantiles(df, group, value, [0.0, 0.25, 0.5, 0.75, 1.0])
    return out.select(group, "count", F.col("q0").alias("min"), F.col("q1").alias("q1"),
                      F.col("q2").alias("median"), F.col("q3").alias("q3"), F.col("q4").alias("max"))


def quantile_curves(df: DataFrame, columns: list[str], points: int = 101) -> DataFrame:
    """Each column's quantiles on the grid p = 0, 1/(points-1), ..., 1, side by side."""
    spark = df.sparkSession
    probs = [i / (points - 1) for i in range(points)]
    q = exact_quantiles(df, columns, probs)
    if any(q[c][0.0] is None for c in columns):
        return spark.createDataFrame([], "p double, " + ", ".join(f"{c} double" for c in columns))
    rows = [tuple([p] + [q[c][p] for c in columns]) for p in probs]
    return spark.createDataFrame(rows, "p double, " + ", ".join(f"{c} double" for c in columns))
