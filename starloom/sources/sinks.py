"""Exports: CSV, JSON lines, Parquet, Avro and plain text lines.

Every writer takes the destination path from the caller and returns it, so
a job can read its own output back. Sorted exports are written with a
global sort (range partitioned), so part files concatenate in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Avro ships with Spark as an external module; its full class name resolves
# even where the short name ``avro`` is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


# Nulls are written as \N, so empty text stays apart from them. Everything is quoted, and quotes are doubled.
_CSV = {"header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
ROWS_PER_CSV_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """CSV with a header that :func:`read_csv_text` reads back without loss.

    A text that looks like the mark for null gets one more backslash. Files
    have a bounded number of rows, because line breaks in values keep readers
    from splitting a file.
    """
    text = [c for c, kind in df.dtypes if kind == "string"]
    marked = df.withColumns({c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in text})
    (marked.write.mode(mode).options(**_CSV).option("quoteAll", True).option("emptyValue", "")
     .option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The columns of :func:`write_csv` as text, as they were before."""
    df = spark.read.options(**_CSV).option("multiLine", True).csv(path)
    return df.select([F.when(F.col(f"`{c}`").rlike(r"^\\{2,}N$"), F.substr(F.col(f"`{c}`"), F.lit(2))).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines, one object per row."""
    df.write.mode(mode).json(path)
    return path


def write_json_by_column(df: DataFrame, row_label: str, path: str, mode: str = "overwrite") -> str:
    """Column-oriented JSON as ``(column, row, value)`` lines.

    This is the distributed form of a ``{column: {row: value}}`` document:
    the same facts, one per line, so no single task has to hold a column.
    """
    value_cols = [c for c in df.columns if c != row_label]
    long = df.select(F.col(row_label).cast("string").alias("row"),
                     *[F.col(c).cast("string").alias(c) for c in value_cols]) \
        .unpivot("row", value_cols, "column", "value")
    long.select("column", "row", "value").write.mode(mode).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)
    return path


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_lines(df: DataFrame, col: str, order: list, path: str, mode: str = "overwrite") -> str:
    """One string per line, globally sorted by ``order``."""
    df.orderBy(*order).select(F.col(col).cast("string")).write.mode(mode).text(path)
    return path
