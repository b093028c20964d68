"""CSV round trip, refusal of existing folders, cleaning filters and the keyed split."""

import hashlib

import pytest
from pyspark.sql import functions as F
from lintab.operators.tables import drop_columns, drop_incomplete, first_rows
from lintab.sources import csv as csv_io


def test_csv_round_trip_keeps_text(spark, scratch):
    # Invented rows with edge-case text: spaces, quotes, commas, accents, empty and NULL.
    rows = [(1, " lead", "trail ", 'say "hi"', "a,b", "é"), (2, "", None, None, "x", None)]
    schema = "id bigint, a string, b string, c string, d string, e string"
    df = spark.createDataFrame(rows, schema)
    csv_io.write_csv(df, f"{scratch}/t")
    back = csv_io.conform(csv_io.read_csv(spark, f"{scratch}/t"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        csv_io.write_csv(df, f"{scratch}/t")
    csv_io.write_csv(df.limit(1), f"{scratch}/t", overwrite=True)
    assert csv_io.read_csv(spark, f"{scratch}/t").count() == 1


def test_drop_columns_ignores_case_and_unknown(spark):
    df = spark.createDataFrame([(1, 2, 3)], "Row_Id int, area int, keep int")
    assert drop_columns(df, ["ROW_ID", "AREA", "missing"]).columns == ["keep"]


def test_drop_incomplete_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "id int, x double")
    assert drop_incomplete(df).count() == 2
    assert [r.id for r in drop_incomplete(df, nan_is_missing=True).collect()] == [1]


def test_first_rows_sorted(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("k"))
    assert [r.k for r in first_rows(df.repartition(7), ["k"], 5).collect()] == [0, 1, 2, 3, 4]


def test_spread_only_widens_narrow_inputs(spark):
    from lintab.operators.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
