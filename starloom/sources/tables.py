"""Reading the input tables and small typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_storage_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` so rows can be put back in storage order.

    Parquet exposes each row's index inside its file; together with the file
    path this is a total order that does not depend on how Spark splits the
    read into tasks.
    """
    return (df.withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_row", F.col("_metadata.row_index")))


def inline_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small literal table (lookup lists, unknown members)."""
    return spark.createDataFrame(rows, schema)


def constant_row(spark: SparkSession, values: list, schema: T.StructType) -> DataFrame:
    """One row of constants.

    Spark takes a row handed over from Python for a table of unknown, huge
    size, and then deals out whatever is joined with it.
    """
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and column types inferred from the data.

    Inference reads the file once more; for recurring loads give a schema
    (see :mod:`starloom.sources.feeds`).
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
