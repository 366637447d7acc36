"""Scalar functions: names, keys, dates, amounts and report formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemart.functions.keys import date_key, hash_key, padded_key, prefixed_key
from tidemart.functions.text import join_names, normalize_name, split_first_space
from tidemart.plans.star import build_dim_date


def test_split_first_space(spark):
    names = ["Ana de Luz", "Ana", "Ana ", " Ana", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    first, last = split_first_space(F.col("n"))
    got = [tuple(r) for r in df.select(first, last).collect()]
    assert got == [("Ana", "de Luz"), ("Ana", "UNKNOWN"), ("Ana", ""), ("", "Ana"),
                   ("UNKNOWN", "UNKNOWN")]


def test_join_names_skips_nulls(spark):
    df = spark.createDataFrame([("Ana", "Luz"), (None, "Luz"), ("Ana", None), (None, None)],
                               "a string, b string")
    got = [r[0] for r in df.select(join_names(F.col("a"), F.col("b"))).collect()]
    assert got == ["Ana Luz", "Luz", "Ana", ""]


def test_prefixed_and_padded_keys(spark):
    df = spark.createDataFrame([(3.0, 7), (None, 12345)], "x double, y long")
    got = df.select(prefixed_key("CH_", F.col("x"), df.schema["x"].dataType, sentinel="N/A"),
                    padded_key("C", F.col("y"))).collect()
    assert [tuple(r) for r in got] == [("CH_3", "C0007"), ("N/A", "C12345")]


def test_hash_key_is_stable(spark):
    df = spark.createDataFrame([(1, "CH_1", "CH_2")], "a int, b string, c string")
    assert df.select(hash_key(F.col("a"), F.col("b"), F.col("c"))).first()[0] == 561783586726899733


def test_calendar(spark):
    dim = build_dim_date(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).orderBy("date_key")
    rows = dim.collect()
    assert len(rows) == 3
    leap = rows[1]
    assert (leap.date_key, leap.day_of_week, leap.month_name, leap.quarter) == (
        20240229, "Thursday", "February", 1)
    assert build_dim_date(spark).count() == 11323


def test_calendar_rejects_reversed_range(spark):
    import pytest
    with pytest.raises(ValueError):
        build_dim_date(spark, dt.date(2024, 3, 1), dt.date(2024, 2, 1))


def test_date_key_and_amount(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), 10.0, 3, 0.25)],
                               "d date, p double, q int, disc double")
    row = df.select(date_key(F.col("d")), F.col("p") * F.col("q") * (1 - F.col("disc"))).first()
    assert tuple(row) == (20240229, 22.5)


def test_normalize_name(spark):
    df = spark.createDataFrame([("  acme  trading ",), (" \t",), (None,)], "n string")
    assert [r[0] for r in df.select(normalize_name(F.col("n"))).collect()] == [
        "ACME TRADING", None, None]
