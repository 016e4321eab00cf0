"""Round trips of the file sources and restart behaviour of the streaming jobs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from assayer.runtime import files_tag, new_run_name
from assayer.sources.files import read_csv, saved_or_built, write_csv
from assayer.sources.schemas import PREDICTIONS_SCHEMA
from assayer.sources.tables import SchemaMismatchError, read_table


def test_csv_round_trip_keeps_awkward_text_and_every_digit(spark, scratch):
    # Made-up rows for the test: text with commas, quotes, spaces, newlines and long runs.
    rows = [
        (1, 'a, "quoted", text', 0.1 + 0.2, ""),
        (2, "  leading and trailing  ", 1e-300, None),
        (3, "line one\nline two", -123456789.123456789, "x" * 5000),
        (4, None, None, '""'),
        (5, "back\\slash", 3.141592653589793, " "),
    ]
    schema = "k bigint, t string, v double, u string"
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, path, df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == rows


def test_saved_extract_is_reused_and_an_incomplete_one_is_never_read(spark, scratch):
    root = f"{scratch}/extract"
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("v", F.col("id") * 2)

    # An interrupted earlier write: a run folder without its commit marker.
    spark.range(3).write.parquet(f"{root}/{new_run_name()}")
    os.remove(next(p for p in [os.path.join(dp, f) for dp, _, fs in os.walk(root) for f in fs]
                   if p.endswith("_SUCCESS")))
    first = saved_or_built(spark, root, build)
    assert first.count() == 5 and len(calls) == 1
    again = saved_or_built(spark, root, build)
    assert again.count() == 5 and len(calls) == 1


def test_declared_schema_rejects_a_changed_file(spark, scratch):
    path = f"{scratch}/bad.parquet"
    spark.createDataFrame([(1, 2, "x", "2017-01-01")], "id bigint, parcelid bigint, logerror string, "
                          "transactiondate string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, path, PREDICTIONS_SCHEMA, validate=True)


def _split_sales(spark, sf001, folder, parts=3):
    """Copy the sales into several files of one folder, oldest first (arrival order)."""
    rows = spark.read.parquet(f"{sf001}/predictions_2017.parquet").withColumn("_n", F.monotonically_increasing_id())
    files = []
    for i in range(parts):
        part = rows.filter(F.col("_n") % parts == i).drop("_n").coalesce(1)
        out = f"{folder}/staging/part{i}"
        part.write.parquet(out)
        files.append(next(f for f in os.listdir(out) if f.endswith(".parquet")))
    return [(f"{folder}/staging/part{i}/{files[i]}", f"part-{i}.parquet") for i in range(parts)]


def _arrive(src, folder, name):
    os.makedirs(folder, exist_ok=True)
    with open(src, "rb") as a, open(f"{folder}/{name}", "wb") as b:
        b.write(a.read())
    time.sleep(1.1)


def test_one_file_without_a_column_stops_the_load(spark, scratch):
    from pyspark.sql.types import StructType

    spark.range(3).selectExpr("id", "1.0D AS x").write.parquet(f"{scratch}/t")
    declared = StructType.fromDDL("id bigint, x double")
    assert read_table(spark, f"{scratch}/t", declared, validate=True).count() == 3
    spark.range(3).write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(SchemaMismatchError):
        read_table(spark, f"{scratch}/t", declared, validate=True)


def test_a_load_replaces_its_own_rows_and_no_other_table(spark, sf001):
    from assayer.plans.extracts import load_properties

    name = new_run_name().replace("-", "_")
    rows = spark.read.parquet(f"{sf001}/properties_2017.parquet").count()
    for _ in range(2):
        assert load_properties(spark, sf001, name).count() == rows
    managed = {t.name: t.tableType for t in spark.catalog.listTables() if t.name.startswith(name)}
    assert sorted(managed.values()) == ["MANAGED", "MANAGED", "VIEW"]
    spark.range(3).write.saveAsTable(f"other_{name}")
    with pytest.raises(ValueError):
        load_properties(spark, sf001, f"other_{name}")
    assert spark.table(f"other_{name}").count() == 3


def test_a_changed_input_file_gives_a_new_tag(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    first = files_tag(spark, f"{scratch}/t")
    assert files_tag(spark, f"{scratch}/t") == first
    spark.range(3).write.mode("append").parquet(f"{scratch}/t")
    assert files_tag(spark, f"{scratch}/t") != first
