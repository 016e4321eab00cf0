"""The nearest points of a plane for every row, exact wherever the points lie dense or sparse.

The plane is cut into tiles that hold about equally many points. A row first meets the points of its
own tile. The distance of the last one found then tells which other tiles can hold a nearer point;
for most rows there is none, so few rows move a second time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.runtime import materialize

# Most tiles a plane is cut into; their borders and extremes (about 50 bytes each) are sent to every task.
MAX_TILES = 50_000
# Rows that search one copy of a tile's points; busier tiles are copied.
ROWS_PER_COPY = 50_000
_ROW = ["id", "key", "y", "x", "value"]
_FOUND = "array<struct<square: double, key: long, value: double>>"


@dataclass(frozen=True)
class _Tiles:
    """Strips of the plane between ``strips`` borders in y, each cut at its own ``cuts`` in x."""

    strips: np.ndarray
    cuts: list[np.ndarray]

    def number(self, y: str = "y", x: str = "x") -> Column:
        first = np.cumsum([0] + [len(cuts) + 1 for cuts in self.cuts])

        def numbers(y: pd.Series, x: pd.Series) -> pd.Series:
            strip = np.searchsorted(self.strips, y, side="right")
            out = first[strip]
            for one in np.unique(strip):
                own = strip == one
                out[own] += np.searchsorted(self.cuts[one], x[own], side="right")
            return pd.Series(out)

        return F.pandas_udf(numbers, "long")(y, x)


def _borders(column: str, parts: int) -> Column:
    """Approximate quantiles that cut a column into ``parts``, each within a twentieth of its size."""
    return F.percentile_approx(column, [i / parts for i in range(1, parts)] or [0.5], max(10_000, 20 * parts))


def _fit_tiles(points: DataFrame, size: int) -> _Tiles:
    """Tiles of about ``size`` points; a strip with more points than others gets more cuts."""
    total = points.count()
    size = max(size, math.ceil(total / MAX_TILES))
    parts = math.ceil(math.sqrt(total / size))
    if parts < 2:
        return _Tiles(np.array([]), [np.array([])])
    strips = np.unique(points.agg(_borders("y", parts)).collect()[0][0])
    cuts = [np.array([])] * (len(strips) + 1)
    by_strip = points.groupBy(_Tiles(strips, cuts).number().alias("strip"))
    count = {r["strip"]: r["count"] for r in by_strip.count().collect()}
    finest = math.ceil(max(count.values()) / size)
    for strip, borders in by_strip.agg(_borders("x", finest)).collect():
        wanted = math.ceil(count[strip] / size)
        cuts[strip] = np.unique([borders[i * finest // wanted - 1] for i in range(1, wanted)])
    return _Tiles(strips, cuts)


def _gaps(low: np.ndarray, high: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distance from rectangles ``low`` to ``high``, rows of (y, x), to each box of points.

    Rounding never puts a box farther away than a point in it.
    """
    gap = np.maximum(np.maximum(boxes[:, 1:3] - high[:, None], low[:, None] - boxes[:, 3:5]), 0)
    return (gap ** 2).sum(axis=2)


def _reach(at: np.ndarray, boxes: np.ndarray, k: int) -> float:
    """Squared distance within which whole boxes hold more than ``k`` points; infinite if all hold fewer."""
    far = (np.maximum(np.abs(at - boxes[:, 1:3]), np.abs(at - boxes[:, 3:5])) ** 2).sum(axis=1)
    order = np.argsort(far)
    enough = np.flatnonzero(np.cumsum(boxes[order, 5]) > k)
    return far[order[enough[0]]] if len(enough) else np.inf


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """One list per row from values in ascending order of their row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _answer(asked: pa.RecordBatch, points: tuple[np.ndarray, ...], tile: int, boxes: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` nearest of a tile's points for each row, and the other tiles that may hold nearer ones."""
    key, y, x, value = points
    at = np.column_stack([asked["y"].to_numpy(), asked["x"].to_numpy()])
    square = (at[:, :1] - y) ** 2 + (at[:, 1:] - x) ** 2
    square[asked["key"].to_numpy()[:, None] == key] = np.inf
    limit = np.partition(square, k - 1, axis=1)[:, k - 1] if len(key) >= k else np.full(len(at), np.inf)
    row, col = np.nonzero((square <= limit[:, None]) & (square < np.inf))
    order = np.lexsort((key[col], square[row, col], row))
    row, col = row[order], col[order]
    nearest = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, col = row[nearest], col[nearest]
    found = pa.StructArray.from_arrays([pa.array(square[row, col]), pa.array(key[col]), pa.array(value[col])], ["square", "key", "value"])

    if len(boxes):
        for i in np.flatnonzero(limit == np.inf):
            limit[i] = _reach(at[i], boxes, k)
        around = _gaps(at.min(axis=0, keepdims=True), at.max(axis=0, keepdims=True), boxes)[0] <= limit.max()
        boxes = boxes[around & (boxes[:, 0] != tile)]
    asking, box = np.nonzero(_gaps(at, at, boxes) <= limit[:, None])
    others = pa.array(boxes[box, 0].astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [*(asked[name] for name in _ROW), _lists(row, len(at), found), _lists(asking, len(at), others)], [*_ROW, "found", "others"])


def _search(boxes: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Streams rows past the points of their tile, which come before them; only one tile's points are held."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            marks = np.column_stack([batch[name].to_numpy() for name in ("tile", "copy", "asks")])
            changes = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *changes.tolist(), len(marks)] if len(marks) else []):
                if place != tuple(marks[start, :2]):
                    place, held = tuple(marks[start, :2]), [tuple(np.array([], kind) for kind in (np.int64, float, float, float))]
                part = batch.slice(start, end - start)
                if not marks[start, 2]:
                    held.append(tuple(part[name].to_numpy(zero_copy_only=False) for name in _ROW[1:]))
                    continue
                held = [tuple(np.concatenate(column) for column in zip(*held))]
                step = max(1, (1 << 20) // max(1, len(held[0][0]), len(boxes)))
                for at in range(0, len(part), step):
                    yield _answer(part.slice(at, step), held[0], place[0], boxes, k)

    return run


def _met(asked: DataFrame, points: DataFrame, boxes: np.ndarray, k: int) -> DataFrame:
    """Rows with the nearest points of their ``tile``; the points of a busy tile go to several tasks."""
    copies = F.broadcast(asked.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_COPY).alias("copies")))
    rows = asked.join(copies, "tile").select(
        "tile", F.pmod(F.xxhash64("id"), "copies").alias("copy"), F.lit(1).cast("long").alias("asks"), *_ROW)
    held = points.join(copies, "tile").select(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), F.lit(0).cast("long").alias("asks"), *_ROW)
    return (held.unionByName(rows).repartition("tile", "copy").sortWithinPartitions("tile", "copy", "asks")
            .mapInArrow(_search(boxes, k), f"id long, key long, y double, x double, value double, found {_FOUND}, others array<long>"))


def nearest_points(asked: DataFrame, points: DataFrame, k: int, tile_points: int = 1_000) -> DataFrame:
    """The ``k`` nearest ``points`` of every row of ``asked``, by straight distance in the plane.

    ``asked`` has ``id`` (unique), ``key``, ``y``, ``x`` and a ``value``; ``points`` has ``key`` (unique), ``y``,
    ``x`` and ``value``. Returns ``id``, ``key``, ``value`` and ``found``: squared distance, key and value of
    each point, nearest first, equal distances by smaller key. A point with the row's own key is left out.
    A row without a position finds nothing, and a point without one is never found.
    """
    placed = F.col("y").isNotNull() & F.col("x").isNotNull() & ~F.isnan("y") & ~F.isnan("x")
    # Of points at one position only the k smallest keys, and one more for a row's own, can be among the nearest.
    points = points.where(placed).selectExpr(
        "key", "y", "x", "value", "row_number() over (partition by y, x order by key) as place").where(F.col("place") <= k + 1)
    points = materialize(points.select(F.col("key").alias("id"), "key", "y", "x", "value"))
    tiles = _fit_tiles(points, tile_points)
    points = points.withColumn("tile", tiles.number())
    boxes = np.array(points.groupBy("tile").agg(F.min("y"), F.min("x"), F.max("y"), F.max("x"), F.count("key")).collect(),
                     dtype=float).reshape(-1, 6)
    first = materialize(_met(asked.where(placed).select(*_ROW, tiles.number().alias("tile")), points, boxes, k))
    further = first.where(F.size("others") > 0)
    again = _met(further.select(*_ROW, F.explode("others").alias("tile")), points, boxes[:0], k)
    merged = further.unionByName(again).groupBy("id").agg(
        F.first("key").alias("key"), F.first("value").alias("value"), F.flatten(F.collect_list("found")).alias("found"))
    columns = ["id", "key", "value"]
    return (first.where(F.size("others") == 0).select(*columns, "found")
            .unionByName(merged.select(*columns, F.slice(F.array_sort("found"), 1, k).alias("found")))
            .unionByName(asked.where(~F.coalesce(placed, F.lit(False))).select(*columns, F.array().cast(_FOUND).alias("found"))))
