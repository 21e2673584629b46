"""Export the analysis tables in four formats and prove that the files hold all values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.analysis import compare_copies
from starloom.operators.ordinal import with_ordinal
from starloom.session import new_work_dir
from starloom.sources import sinks
from starloom.sources.tables import read_table, with_storage_position

TABLES = ("houses", "house_sales", "employees", "subscribers")


def _by_column(df: DataFrame) -> DataFrame:
    """``column, value`` for every value, as text."""
    names = df.columns
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in names]).unpivot([], names, "column", "value")


def export_table(spark: SparkSession, table: DataFrame, position: str, path: str) -> dict[str, DataFrame]:
    """Write a table below ``path`` as CSV, JSON by column, Avro and Parquet; returns what the files hold, by column.

    ``position`` is the column with each row's place; only the JSON form needs it.
    """
    rows = table.drop(position)
    sinks.write_csv(rows, f"{path}/csv")
    sinks.write_json_by_column(table, position, f"{path}/json")
    sinks.write_avro(rows, f"{path}/avro")
    sinks.write_parquet(rows, f"{path}/parquet")
    return {
        "csv": _by_column(sinks.read_csv_text(spark, f"{path}/csv")),
        "json": spark.read.schema("column string, row string, value string").json(f"{path}/json").select("column", "value"),
        "avro": _by_column(sinks.read_avro(spark, f"{path}/avro")),
        "parquet": _by_column(spark.read.parquet(f"{path}/parquet"))}


def export_analysis_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every analysis table and describe each column as read back, with the values that were lost.

    Also writes the employees' full names, one on a line, sorted. In CSV a
    column's type is worked out from its values; the other formats keep the table's.
    """
    out_dir, reports = out_dir or new_work_dir(spark, "exports"), []
    for name in TABLES:
        placed = with_ordinal(with_storage_position(read_table(spark, data_dir, name)), ["_file", "_row"], "_position").drop("_file", "_row")
        copies = export_table(spark, placed, "_position", f"{out_dir}/{name}")
        table = placed.drop("_position")
        kinds = spark.createDataFrame([(f, c, kind) for f in copies for c, kind in table.dtypes], "copy string, column string, kind string")
        found = kinds.join(compare_copies(_by_column(table), copies), ["copy", "column"], "left")
        numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values", "lost")]
        reports.append(found.select(
            F.lit(name).alias("table_name"), F.col("copy").alias("format"), F.col("column").alias("column_name"),
            F.when(F.col("copy") == "csv", F.coalesce("text_type", F.lit("string"))).otherwise(F.col("kind")).alias("data_type"), *numbers))
    names = read_table(spark, data_dir, "employees").select(F.concat_ws(" ", "emp_first_name", "emp_last_name").alias("full_name"))
    sinks.write_lines(names, "full_name", ["full_name"], f"{out_dir}/employee_names")
    return reduce(DataFrame.unionByName, reports)
