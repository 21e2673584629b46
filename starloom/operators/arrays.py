"""Array columns and stepped number series.

A vector is an ``array<double>`` column; a matrix is ``(row_id, array)``
rows. Indexes are zero-based like the numeric libraries users come from,
and negative indexes count from the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def length(col: Column) -> Column:
    """Number of elements."""
    return F.size(col)


def at(col: Column, index: int) -> Column:
    """Element at a zero-based index (negative counts from the end); null if out of range."""
    return F.try_element_at(col, F.lit(index + 1 if index >= 0 else index))


def at_nested(col: Column, i: int, j: int) -> Column:
    """Element ``[i][j]`` of an array of arrays."""
    return at(at(col, i), j)


def replace_at(col: Column, index: int, value) -> Column:
    """The array with the element at ``index`` replaced by ``value``."""
    n = F.size(col)
    target = F.lit(index) if index >= 0 else n + F.lit(index)
    return F.transform(col, lambda x, i: F.when(i == target, F.lit(value)).otherwise(x))


def slice_step(col: Column, start: int | None = None, stop: int | None = None, step: int = 1) -> Column:
    """Half-open slice ``[start:stop:step]`` for a positive step."""
    if step <= 0:
        raise ValueError("step must be positive")
    n = F.size(col)

    def bound(v, default):
        if v is None:
            return default
        return F.lit(v) if v >= 0 else F.greatest(n + F.lit(v), F.lit(0))

    lo, hi = bound(start, F.lit(0)), F.least(bound(stop, n), n)
    return F.filter(col, lambda x, i: (i >= lo) & (i < hi) & (((i - lo) % F.lit(step)) == 0))


def power(col: Column, exponent: float) -> Column:
    """Element-wise power."""
    return F.transform(col, lambda x: F.pow(x, F.lit(exponent)))


def greater_than(col: Column, threshold: float) -> Column:
    """Element-wise comparison, as booleans."""
    return F.transform(col, lambda x: x > F.lit(threshold))


def number_series(spark: SparkSession, start: float, stop: float, step: float | None = None,
                  num: int | None = None, endpoint: bool = True) -> DataFrame:
    """``(i, value)`` rows: a stepped range (``step``), or ``num`` evenly
    spaced points from start to stop (``endpoint`` includes stop)."""
    if num is not None:
        div = (num - 1) if endpoint else num
        width = (stop - start) / div if div > 0 else 0.0
        return spark.range(num).select(F.col("id").alias("i"),
                                       (F.lit(start) + F.col("id") * F.lit(width)).alias("value"))
    step = step or 1
    count = max(0, int(-(-(stop - start) // step)))
    return spark.range(count).select(F.col("id").alias("i"), (F.lit(start) + F.col("id") * F.lit(step)).alias("value"))
