"""Writers round-trip their tables; schema operators on hand-built rows."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T
from marketprep.operators.schema import enforce_schema, type_family_check
from marketprep.plans import master
from marketprep.plans.feeds import validate_schema
from marketprep.sources.tables import MarketTables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-sink-")


def test_master_write_never_deletes_and_refuses_empty(spark, sf0001):
    prices = master.master_from_tables(MarketTables(spark, sf0001))
    path = os.path.join(scratch(), "master")
    written = master.write_master(prices, path)
    assert written.count() == prices.count()
    try:
        master.write_master(prices, path)
    except Exception as err:
        assert "already exists" in str(err)
    else:
        raise AssertionError("writing over an existing table must fail")
    assert written.count() == prices.count()
    try:
        master.write_master(prices.limit(0), os.path.join(scratch(), "empty"))
    except ValueError as err:
        assert "no bars" in str(err)
    else:
        raise AssertionError("an empty master must fail")


def test_enforce_schema_casts_present_columns(spark):
    df = spark.createDataFrame(
        [(2.5, float("nan"), "x"), (6460033.5, 1.0, "y"), (33.33, None, "z")],
        "volume double, close double, extra string",
    )
    schema = T.StructType([T.StructField("volume", T.LongType()), T.StructField("close", T.DoubleType()),
                           T.StructField("absent", T.StringType())])
    out = enforce_schema(df, schema)
    assert out.columns == ["volume", "close", "extra"]
    assert [(r.volume, r.close) for r in out.collect()] == [(2, None), (6460034, 1.0), (33, None)]


def test_type_family_check(spark):
    schema = T.StructType([
        T.StructField("a", T.DecimalType(10, 2)), T.StructField("b", T.VarcharType(5)), T.StructField("c", T.IntegerType()),
        T.StructField("d", T.StringType()),
    ])
    expected = [("a", "numeric"), ("b", "text"), ("c", "integer"), ("d", "numeric"), ("e", "text")]
    got = {r.column: (r.actual, r.passed) for r in type_family_check(spark, schema, expected).collect()}
    assert got == {"a": ("decimal(10,2)", True), "b": ("varchar(5)", True), "c": ("int", True),
                   "d": ("string", False), "e": (None, False)}


def test_one_part_file_with_another_type_fails_the_schema_check(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run drifted-")
    bars = spark.read.parquet(f"{sf0001}/vendor_bars.parquet").limit(40)
    path = f"{folder}/vendor_bars.parquet"
    for _ in range(3):
        bars.coalesce(1).write.mode("append").parquet(path)
    assert all(r.passed for r in validate_schema(spark, folder).collect())
    bars.withColumn("volume", F.col("volume").cast("string")).coalesce(1).write.mode("append").parquet(path)
    failed = [(r.column, r.actual) for r in validate_schema(spark, folder).collect() if not r.passed]
    assert failed == [("volume", "double, string")]
