"""Keyed relational operators: de-duplication, one row per key, lookups, anti-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.runtime import broadcast_if_small


def drop_redelivered(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one copy of rows delivered more than once.

    The sales feed promises that rows sharing ``key`` are whole, identical copies, so the
    de-duplication only needs to shuffle on the key, not on every column.
    """
    return df.dropDuplicates([key])


def one_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a complete, unique ordering).

    Planned as a ranking window filtered to rank 1, which Spark executes with a partial
    top-1 per task before the shuffle, so a hot key does not move all its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def decode_codes(
    df: DataFrame,
    lookups: dict[str, tuple[DataFrame, str, str]],
) -> DataFrame:
    """Attach descriptions of coded columns from small lookup tables.

    ``lookups`` maps a name to ``(lookup frame, code column, description column)``; the code
    column has the same name in ``df`` and in the lookup and matches by numeric value. Each
    lookup is left-joined, so an unknown or missing code gives a NULL description and the
    row count never changes (lookup codes are unique). Lookups are broadcast after a size
    check; a large one joins by shuffle.
    """
    small = broadcast_if_small(
        {n: lk.select(F.col(code).cast("double").alias(f"_code_{n}"), F.col(desc))
         for n, (lk, code, desc) in lookups.items()})
    out = df
    for n, (_, code, _desc) in lookups.items():
        out = out.join(small[n], F.col(code) == F.col(f"_code_{n}"), "left").drop(f"_code_{n}")
    return out


def rows_without_match(df: DataFrame, other: DataFrame, key: str, *, spread: str | None = None,
                       hot: list | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` has no row in ``other``, hot keys split (``split_hot_join``)."""
    return split_hot_join(df, other.select(key), key, "left_anti", spread=spread, hot=hot)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..N in a total ``order`` without funnelling them through one task.

    The frame is range-partitioned and sorted, its lineage is cut so the ordering is fixed,
    then each partition's row count gives its starting offset (one small aggregate of one
    row per partition, summed up on the driver) and rows are numbered inside their
    partition.
    """
    from assayer.runtime import materialize

    spark = df.sparkSession
    ordered = materialize(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    sizes = sorted(
        (r["_part"], r["_n"], r["_first"])
        for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")).collect()
    )
    offsets, running = [], 0
    for part, n, first in sizes:
        offsets.append((part, running, first))
        running += n
    table = spark.createDataFrame(offsets, "_part int, _offset bigint, _first bigint")
    return (
        ordered.join(F.broadcast(table), "_part")
        .withColumn(name, F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1)
        .drop("_part", "_seq", "_offset", "_first")
    )


def cast_columns(df: DataFrame, columns: list[str], to: str = "double", *, lenient: bool = False) -> DataFrame:
    """Cast columns to ``to``; with ``lenient`` a value that does not convert becomes NULL
    instead of failing the job."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns {missing}")
    cast = (lambda c: F.col(c).try_cast(to)) if lenient else (lambda c: F.col(c).cast(to))
    return df.withColumns({c: cast(c) for c in columns})


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: list[str] = ()) -> DataFrame:
    """Keep the float, numeric or non-numeric columns, less ``exclude``."""
    from pyspark.sql.types import DoubleType, FloatType, NumericType

    test = {"float": lambda t: isinstance(t, (DoubleType, FloatType)),
            "numeric": lambda t: isinstance(t, NumericType),
            "non-numeric": lambda t: not isinstance(t, NumericType)}[kind]
    return df.select(*[f.name for f in df.schema.fields if test(f.dataType) and f.name not in exclude])


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Key values holding more than ``share`` of the rows (at most 1 / share of them exist).

    One counting aggregate, combined map-side; only the hot values reach the driver.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, int(share * total))
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold)
    return [r[0] for r in counts.select(key).collect()]


def split_hot_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", *,
                   share: float = 0.01, salts: int = 64, spread: str | None = None,
                   hot: list | None = None) -> DataFrame:
    """Equi-join on ``key`` that spreads the left rows of hot keys over ``salts`` tasks.

    Left rows whose key holds more than ``share`` of them get a salt from a hash of ``spread`` (a
    column unique per row, e.g. a sale id), and the right rows of those keys - few per key - are
    repeated once per salt, so a key with a third of all rows is worked on by ``salts`` tasks
    instead of one. ``hot`` may be given (e.g. found on a cheaper frame); otherwise it is measured
    on ``left``. The result equals ``left.join(right, key, how)`` for inner, left and left anti-joins.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("split_hot_join supports inner, left and left anti-joins")
    hot = hot_keys(left, key, share) if hot is None else hot
    if not hot:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    spread_col = F.col(spread) if spread else F.monotonically_increasing_id()
    salted = left.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(spread_col), F.lit(salts)).cast("int")).otherwise(0))
    repeated = right.withColumn("_salt", F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
