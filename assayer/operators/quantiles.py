"""Exact, linearly interpolated quantiles that scale past one task's memory.

``F.percentile`` is exact but merges every distinct value of a column into one buffer in a
single task, which does not survive billions of distinct doubles. Here each needed order
statistic is found by bracketing:

1. One pass counts the present values of every column and asks ``percentile_approx`` for
   values just below and just above each wanted probability (rank error ``n / accuracy``).
2. A second pass counts the values between and at these borders. Inside narrow brackets it
   counts each distinct value (about ``8 n / accuracy`` of them), which settles the ranks there.
3. A wider bracket is bracketed again with a finer ``percentile_approx`` restricted to it, and
   so on; every count is exact, so a miss of the approximate step only costs another pass,
   never a wrong answer.

Each pass turns a row into one row per column and groups by column, so the expressions stay as
small for a hundred columns as for one, and the partial results of a task are a few rows. Only
counts and the insides of narrow brackets reach the driver, about ``max_collect`` values each.

With ``n`` present values sorted as v0..v(n-1), the p quantile is
``v(floor h) + (h - floor h) * (v(ceil h) - v(floor h))`` where ``h = p (n - 1)``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.missing import present_value
from assayer.runtime import materialize

QuantileResult = dict[str, dict[float, float | None]]


def _values(df: DataFrame, columns: list[Column], wanted: set[int]) -> DataFrame:
    """One row per present value ``v`` of the wanted columns, with the column's number ``k``."""
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), value.alias("v")) for k, value in enumerate(columns) if k in wanted])
    return df.select(F.inline(pairs)).where("v is not null")


def _constants(values: list, kind: str) -> Column:
    """A constant array, written as one text so that a long one keeps the plan small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _with_slots(values: DataFrame, borders: list[list[float]]) -> DataFrame:
    """Adds ``slot``: 2 j + 1 for a value equal to border j of its column, 2 j for one between borders j - 1 and j."""
    slot = F.lit(0)
    for j in range(max(map(len, borders))):
        # No value reaches NaN, which stands for a border that the column lacks.
        border = F.get(_constants([own[j] if j < len(own) else math.nan for own in borders], "double"), F.col("k"))
        slot = slot + (F.col("v") > border).cast("int") + (F.col("v") >= border).cast("int")
    return values.select("k", "v", slot.alias("slot"))


def _is_in(slots: set[tuple[int, int]], borders: list[list[float]]) -> Column:
    """Whether a row's column and slot are among ``slots``."""
    width = 2 * max(map(len, borders)) + 1
    flags = _constants([(k, slot) in slots for k in range(len(borders)) for slot in range(width)], "boolean")
    return F.get(flags, F.col("k") * width + F.col("slot"))


def _order_statistics(df: DataFrame, columns: list[Column], brackets: dict[tuple[int, int], tuple],
                      refine_accuracy: int, max_collect: int) -> dict[tuple[int, int], float]:
    """The value at each 0-based rank, by (column number, rank).

    ``brackets`` gives for each of them a lower and an upper border (None: open) between which it is
    expected, and whether few enough values lie between them to be counted one by one.
    """
    found: dict[tuple[int, int], float] = {}
    margin = 3.0 / refine_accuracy
    while brackets:
        borders = [sorted({b for (k, _), (lo, hi, _) in brackets.items() if k == column for b in (lo, hi) if b is not None})
                   for column in range(len(columns))]
        narrow = set()
        for (k, _), (lo, hi, few) in brackets.items():
            if few:
                start = 0 if lo is None else 2 * borders[k].index(lo) + 2
                end = 2 * (len(borders[k]) if hi is None else borders[k].index(hi))
                narrow |= {(k, slot) for slot in range(start, end + 1, 2)}
        placed = _with_slots(_values(df, columns, {k for k, _ in brackets}), borders)
        inside = defaultdict(list)
        for row in placed.groupBy("k", "slot", F.when(_is_in(narrow, borders), F.col("v")).alias("v")).agg(F.count("*").alias("n")).collect():
            inside[row["k"], row["slot"]].append((row["v"], row["n"]))

        wide = {}
        for k, rank in brackets:
            left = rank
            for slot in range(2 * len(borders[k]) + 1):
                size = sum(n for _, n in inside[k, slot])
                if left < size:
                    break
                left -= size
            if slot % 2:
                found[k, rank] = borders[k][slot // 2]
            elif (k, slot) in narrow:
                for value, n in sorted(inside[k, slot]):
                    if left < n:
                        found[k, rank] = value
                        break
                    left -= n
            else:
                wide[k, rank] = (slot, size, (left + 0.5) / size)

        brackets, grid = {}, sorted({min(1.0, max(0.0, q + s * margin)) for _, size, q in wide.values() if size > max_collect for s in (-1, 1)})
        near = {}
        if grid:
            searched = {(k, slot) for (k, _), (slot, size, _) in wide.items() if size > max_collect}
            rows = (placed.where(_is_in(searched, borders)).groupBy("k", "slot")
                    .agg(F.percentile_approx("v", grid, refine_accuracy).alias("near")).collect())
            near = {(row["k"], row["slot"]): dict(zip(grid, row["near"])) for row in rows}
        for (k, rank), (slot, size, q) in wide.items():
            lo = borders[k][slot // 2 - 1] if slot else None
            hi = borders[k][slot // 2] if slot // 2 < len(borders[k]) else None
            if size > max_collect:
                below, above = max(0.0, q - margin), min(1.0, q + margin)
                lo = near[k, slot][below] if below > 0 else lo
                hi = near[k, slot][above] if above < 1 else hi
                size = (above - below + 2.0 / refine_accuracy) * size + 2
            brackets[k, rank] = (lo, hi, size <= max_collect)
    return found


def exact_quantiles(
    df: DataFrame,
    columns: list[str] | dict[str, Column],
    probs: list[float],
    *,
    accuracy: int = 10_000,
    refine_accuracy: int = 100_000,
    max_collect: int = 20_000,
    sort_above: int = 48,
    extra: dict[str, Callable[[Column], Column]] | None = None,
) -> QuantileResult | tuple[QuantileResult, dict[str, dict]]:
    """Exact interpolated quantiles of several columns.

    ``columns`` is a list of column names or a dict of name -> numeric Column (NULL and NaN
    are skipped). Returns ``{name: {p: value}}``; the value is None when the column has no
    present value.

    ``extra`` maps names to further aggregates of a column's present values (means, deviations,
    extremes), computed in the first pass. Their values are then returned as well, as
    ``{column: {name: value}}``; a column without present values has an empty dict.

    Columns needing more than ``sort_above`` order statistics (a dense probability grid) are
    instead sorted once across the cluster and the wanted ranks read off their positions.
    """
    named = columns if isinstance(columns, dict) else {c: F.col(c) for c in columns}
    exprs = [present_value(value) for value in named.values()]
    probs = sorted({float(p) for p in probs})
    if any(p < 0 or p > 1 for p in probs):
        raise ValueError(f"probabilities must lie in [0, 1]: {probs}")
    if not exprs:
        return {} if extra is None else ({}, {})
    margin = 3.0 / accuracy
    grid = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
    aggs = [make(F.col("v")).alias(name) for name, make in (extra or {}).items()]
    first = {row["k"]: row for row in _values(df, exprs, set(range(len(exprs)))).groupBy("k").agg(
        F.count("v").alias("_n"), F.percentile_approx("v", grid, accuracy).alias("_near"), *aggs).collect()}

    brackets, found = {}, {}
    for k, row in first.items():
        n, near = row["_n"], dict(zip(grid, row["_near"]))
        own = {}
        for p in probs:
            below, above = max(0.0, p - margin), min(1.0, p + margin)
            bracket = (near[below] if below > 0 else None, near[above] if above < 1 else None,
                       (above - below + 2.0 / accuracy) * n + 2 <= max_collect)
            own |= {(k, rank): bracket for rank in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
        if len(own) > sort_above:
            found |= {(k, rank): v for rank, v in order_statistics_by_sort(df, exprs[k], [rank for _, rank in own]).items()}
        else:
            brackets |= own
    found |= _order_statistics(df, exprs, brackets, refine_accuracy, max_collect)

    out: QuantileResult = {}
    for k, name in enumerate(named):
        out[name] = dict.fromkeys(probs)
        for p in probs if k in first else []:
            h = p * (first[k]["_n"] - 1)
            lo, hi = found[k, math.floor(h)], found[k, math.ceil(h)]
            out[name][p] = lo + (h - math.floor(h)) * (hi - lo)
    if extra is None:
        return out
    return out, {name: {x: first[k][x] for x in extra} if k in first else {} for k, name in enumerate(named)}


def _placed_values(df: DataFrame, group: Column, value: Column) -> DataFrame:
    """Distinct values with the ranks they take inside their group.

    One row per ``grp`` and value ``v``: its rows hold the 0-based ranks ``first`` to ``after - 1``
    of the group's ``total`` present values. A missing value takes no rank. Equal values are
    counted before the sort, and ranks start from the counts of earlier partitions, so neither a
    frequent value nor a large group ends up in one task.
    """
    counted = df.select(group.alias("grp"), value.alias("v")).groupBy("grp", "v").agg(F.count("v").alias("n"))
    ranged = materialize(counted.repartitionByRange("grp", "v").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(F.col("grp").alias("g"), F.col("part").alias("p")).agg(F.sum("n").alias("rows")).select(
        "g", "p", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
        F.sum("rows").over(Window.partitionBy("g")).alias("total"))
    inside = Window.partitionBy("grp", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("upto", F.sum("n").over(inside))
            .join(parts, F.col("grp").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
            .select("grp", "v", "total", (F.col("offset") + F.col("upto") - F.col("n")).alias("first"),
                    (F.col("offset") + F.col("upto")).alias("after")))


def order_statistics_by_sort(df: DataFrame, value: Column, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the present values, from one distributed sort."""
    placed = _placed_values(df, F.lit(0), value)
    wanted = F.array(*[F.lit(r).cast("bigint") for r in sorted(set(ranks))])
    hits = F.filter(wanted, lambda r: (r >= F.col("first")) & (r < F.col("after")))
    got = {row["r"]: row["v"] for row in placed.select("v", F.explode(hits).alias("r")).collect()}
    return {r: got[r] for r in ranks}


def grouped_exact_quantiles(df: DataFrame, group: str, value: Column | str, probs) -> DataFrame:
    """Exact quantiles of ``value`` per value of ``group`` (NULL is its own group).

    Returns one row per group with the count of present values and one column ``q<i>`` per
    probability (NULL without present values), for any number of groups of any size.
    """
    placed = _placed_values(df, F.col(group), present_value(F.col(value) if isinstance(value, str) else value))
    aggs, quantiles = [F.max("total").alias("count")], []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("total") - 1)
        for name, rank in (("lo", F.floor(at)), ("hi", F.ceil(at))):
            aggs.append(F.max(F.when((F.col("first") <= rank) & (rank < F.col("after")), F.col("v"))).alias(f"{name}{i}"))
        at = F.lit(float(p)) * (F.col("count") - 1)
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        quantiles.append((lo + (at - F.floor(at)) * (hi - lo)).alias(f"q{i}"))
    return placed.groupBy(F.col("grp").alias(group)).agg(*aggs).select(group, "count", *quantiles)
