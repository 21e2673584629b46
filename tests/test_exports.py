"""Exports that lose nothing, a caller's function, and ranked search. All rows are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators import analysis
from starloom.plans.exports import export_analysis_tables, export_table
from starloom.sources import sinks

TEXTS = [None, "", " ", " a, b ", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "\\N", "\\\\N", "é中", "#1", "null", "007", "\\", "a\tb", "'", ",", '""']


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(i, t, t, None) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "id long, `odd, name` string, text string, nothing string").coalesce(2)
    back = sinks.read_csv_text(spark, sinks.write_csv(table, f"{tmp_path}/csv"))
    assert back.columns == table.columns
    assert sorted(tuple(r) for r in back.withColumn("id", F.col("id").cast("long")).collect()) == rows


def test_copies_are_compared_value_by_value(spark, tmp_path):
    numbers = [None, 0.1, 1e300, float("nan"), 3.0, 0.1]
    rows = [(i, x, i % 2 == 0, TEXTS[i], None if i else 5) for i, x in enumerate(numbers)]
    table = spark.createDataFrame(rows, "at long, number double, flag boolean, text string, whole long")
    by_column = lambda df: df.select([F.col(c).cast("string") for c in df.columns]).unpivot([], df.columns, "column", "value")
    copies = export_table(spark, table, "at", str(tmp_path)) | {"short": by_column(table.drop("at").filter("number = 0.1 or number is null").limit(2))}
    found = {(r["copy"], r["column"]): tuple(r)[2:] for r in analysis.compare_copies(by_column(table.drop("at")), copies).collect()}
    for name in ("csv", "json", "avro", "parquet"):
        assert [found[name, c] for c in ("number", "flag", "text", "whole")] == [
            ("double", 6, 1, 4, 0), ("boolean", 6, 0, 2, 0), ("string", 6, 1, 5, 0), ("bigint", 6, 5, 1, 0)]
    assert found["short", "number"] == ("double", 2, 1, 1, 4)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_nothing_is_lost_from_the_analysis_tables(spark, tmp_path, request, folder):
    folder = request.getfixturevalue(folder)
    found = export_analysis_tables(spark, folder, str(tmp_path)).collect()
    sizes = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("houses", "house_sales", "employees", "subscribers")}
    assert len(found) == 4 * sum(len(t.columns) for t in sizes.values())
    rows = {name: table.count() for name, table in sizes.items()}
    assert all(r.lost == 0 and r.rows == rows[r.table_name] for r in found)
    kinds = {(r.format, r.column_name): r.data_type for r in found if r.table_name == "houses"}
    assert (kinds["csv", "square"], kinds["csv", "update_dt"], kinds["csv", "house_id"], kinds["avro", "price"]) == ("double", "string", "bigint", "double")
    names = [r.value for r in spark.read.text(f"{tmp_path}/employee_names").collect()]
    assert len(names) == rows["employees"]


def test_function_of_the_caller_sees_each_value_but_no_null(spark):
    table = spark.createDataFrame([(1, 2, "a"), (2, None, None), (2**60 + 1, 3, "bb")], "id long, n long, text string")
    found = analysis.apply_to_each_value(analysis.apply_to_each_value(table, ["n"], lambda v: v // 2), ["text"], len)
    assert sorted((r.id, r.n, r.text) for r in found.collect()) == [(1, 1.0, 1.0), (2, None, None), (2**60 + 1, 1.0, 2.0)]
    with pytest.raises(Exception, match="ZeroDivisionError"):
        analysis.apply_to_each_value(table, ["n"], lambda v: 1 / (v - 2)).collect()
