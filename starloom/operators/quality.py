"""Data quality checks: keys, references, column specs and table shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ShapeError(ValueError):
    """A table does not have the expected columns or row count."""


def check_shape(df: DataFrame, columns: list[str], rows: int | None = None,
                min_rows: int = 0) -> int:
    """Fail unless ``df`` has exactly ``columns`` (in order) and the row count.

    Returns the row count so the caller can log it.
    """
    if list(df.columns) != list(columns):
        raise ShapeError(f"expected columns {columns}, found {df.columns}")
    n = df.count()
    if rows is not None and n != rows:
        raise ShapeError(f"expected {rows} rows, found {n}")
    if n < min_rows:
        raise ShapeError(f"expected at least {min_rows} rows, found {n}")
    return n


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def check_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key has no parent row (nulls excluded)."""
    return child.filter(F.col(child_key).isNotNull()).join(
        parent.select(F.col(parent_key).alias(child_key)).distinct(), child_key, "left_anti")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition where null equals null on every key."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
