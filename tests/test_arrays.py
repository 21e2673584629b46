"""Array operators and number series against plain Python lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import arrays as R
from starloom.operators.analysis import apply_values, first_per_key, update_where

VALUES = [float(x) for x in range(10)]


@pytest.fixture(scope="module")
def vec(spark):
    return spark.createDataFrame([(VALUES, [[1.0, 2.0], [3.0, 4.0]])], "v array<double>, m array<array<double>>")


@pytest.mark.parametrize("start,stop,step", [(None, None, 1), (2, 8, 2), (1, None, 3), (-4, None, 1),
                                             (None, -2, 2), (8, 2, 1)])
def test_slice_with_step(vec, start, stop, step):
    got = vec.select(R.slice_step(F.col("v"), start, stop, step).alias("s")).first().s
    assert got == VALUES[start:stop:step]


def test_index_access_and_replace(vec):
    row = vec.select(R.at(F.col("v"), 0).alias("a"), R.at(F.col("v"), -1).alias("b"),
                     R.at(F.col("v"), 99).alias("c"), R.at_nested(F.col("m"), 1, 0).alias("d"),
                     R.length(F.col("v")).alias("n"),
                     R.replace_at(F.col("v"), -2, 42.0).alias("r")).first()
    assert (row.a, row.b, row.c, row.d, row.n) == (0.0, 9.0, None, 3.0, 10)
    assert row.r == VALUES[:-2] + [42.0, 9.0]


def test_elementwise(vec):
    row = vec.select(R.power(F.col("v"), 2).alias("p"), R.greater_than(F.col("v"), 4.5).alias("g")).first()
    assert row.p == [x ** 2 for x in VALUES] and row.g == [x > 4.5 for x in VALUES]


def test_number_series(spark):
    assert [r.value for r in R.number_series(spark, 0, 10, step=3).orderBy("i").collect()] == [0, 3, 6, 9]
    pts = [r.value for r in R.number_series(spark, 0.0, 1.0, num=5).orderBy("i").collect()]
    assert pts == [0.0, 0.25, 0.5, 0.75, 1.0]
    pts = [r.value for r in R.number_series(spark, 0.0, 1.0, num=4, endpoint=False).orderBy("i").collect()]
    assert pts == [0.0, 0.25, 0.5, 0.75]


def test_update_first_and_apply(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (1, "b", 3.0), (2, "c", None)], "k long, t string, x double")
    upd = {r.t: r.x for r in update_where(df, F.col("k") == 1, {"x": 0.0}).collect()}
    assert upd == {"a": 0.0, "b": 0.0, "c": None}
    first = {r.k: r.t for r in first_per_key(df, ["k"], [F.col("x").asc_nulls_last()]).collect()}
    assert first == {1: "b", 2: "c"}
    doubled = sorted((r.t, r.x) for r in apply_values(df.na.fill(0.0), ["x"], lambda s: s * 2).collect())
    assert doubled == [("a", 10.0), ("b", 6.0), ("c", 0.0)]
