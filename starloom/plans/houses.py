"""House-sale analysis jobs over ``houses``, ``house_sales`` and ``employees``.

Cleaning, derived measures, grouping, anti joins and exports of a housing
market table set. Each job takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that export also write under ``out_dir`` (by default a new
folder under the session's shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import analysis as A
from starloom.operators.ordinal import with_ordinal
from starloom.operators.quality import check_shape
from starloom.session import new_work_dir
from starloom.sources import sinks
from starloom.sources.tables import read_table, with_storage_position

HOUSE_COLUMNS = ["house_id", "house_name", "house_category_id", "house_category",
                 "house_subcategory_id", "house_subcategory", "square", "price",
                 "location_id", "update_dt"]

# Payment type codes: exact text, case counts; anything else has no code.
PAYMENT_CODES = {"CASH": "C", "CREDIT": "K", "MORTGAGE": "M"}


def _houses(spark, data_dir):
    return read_table(spark, data_dir, "houses")


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "house_sales")


def house_unit_price(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price per unit of area for every house, exported sorted.

    ``unit_price`` is ``price / square`` rounded half up to 2 decimals, or
    -1 where the area is missing or 0. The input's column list is checked
    before any work; the result is written as JSON lines and Parquet,
    sorted by unit price (highest first), then house id.
    """
    houses = _houses(spark, data_dir)
    check_shape(houses, HOUSE_COLUMNS, min_rows=1)
    unit = F.when(F.col("square").isNull() | (F.col("square") == 0), F.lit(-1.0)).otherwise(
        F.round(F.col("price") / F.col("square"), 2))
    out = houses.select("house_id", "house_name", "house_category", "square", "price",
                        unit.alias("unit_price"))
    ordered = out.orderBy(F.desc("unit_price"), F.asc("house_id"))
    out_dir = out_dir or new_work_dir(spark, "house-unit-price")
    sinks.write_json(ordered, f"{out_dir}/json")
    sinks.write_parquet(ordered, f"{out_dir}/parquet")
    return spark.read.parquet(f"{out_dir}/parquet")


HOUSE_UNIT_PRICE_SQL = """
SELECT house_id, house_name, house_category, square, price,
       CASE WHEN square IS NULL OR square = 0 THEN -1.0
            ELSE round(CAST(price / square AS DOUBLE), 2) END AS unit_price
FROM houses
"""


def unsold_houses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Houses whose id occurs in no sale, exported as JSON lines."""
    houses = _houses(spark, data_dir)
    sold = _sales(spark, data_dir).select("house_id")
    out = houses.join(sold, "house_id", "left_anti").select(
        "house_id", "house_name", "house_category", "location_id")
    out_dir = out_dir or new_work_dir(spark, "unsold-houses")
    sinks.write_json(out, f"{out_dir}/json")
    return spark.read.schema(out.schema).json(f"{out_dir}/json")


UNSOLD_HOUSES_SQL = """
SELECT house_id, house_name, house_category, location_id FROM houses h
WHERE NOT EXISTS (SELECT 1 FROM house_sales s WHERE s.house_id = h.house_id)
"""


def employees_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per non-null gender, most first, then by gender."""
    emp = read_table(spark, data_dir, "employees")
    return A.value_counts(emp, "emp_gender", "employees")


EMPLOYEES_BY_GENDER_SQL = """
SELECT emp_gender, count(*) AS employees FROM employees
WHERE emp_gender IS NOT NULL GROUP BY emp_gender ORDER BY employees DESC, emp_gender
"""


def sales_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sale amount per selling employee, flagged when below the mean total."""
    emp = read_table(spark, data_dir, "employees")
    totals = (_sales(spark, data_dir).filter(F.col("emp_id").isNotNull())
              .groupBy("emp_id")
              .agg(F.coalesce(F.sum("saleamount"), F.lit(0.0)).alias("total_sales")))
    named = totals.join(emp.select("emp_id", "emp_first_name", "emp_last_name"), "emp_id")
    avg = A.table_stat(named, "total_sales", "mean")
    return named.select("emp_id", "emp_first_name", "emp_last_name", "total_sales",
                        (F.col("total_sales") < F.lit(avg)).alias("below_average"))


SALES_PER_EMPLOYEE_SQL = """
WITH t AS (
  SELECT s.emp_id, e.emp_first_name, e.emp_last_name, coalesce(sum(s.saleamount), 0.0) AS total_sales
  FROM house_sales s JOIN employees e ON s.emp_id = e.emp_id
  GROUP BY s.emp_id, e.emp_first_name, e.emp_last_name)
SELECT emp_id, emp_first_name, emp_last_name, total_sales,
       total_sales < (SELECT avg(total_sales) FROM t) AS below_average FROM t
"""


def sales_count_by_branch_payment(spark: SparkSession, data_dir: str,
                                  min_cost: float = 100000) -> DataFrame:
    """Sales per (branch, payment type) among sales costing more than ``min_cost``."""
    return (_sales(spark, data_dir).filter(F.col("cost") > min_cost)
            .dropna(subset=["branch_id", "payment_type"])
            .groupBy("branch_id", "payment_type").agg(F.count(F.lit(1)).alias("sales")))


SALES_COUNT_BY_BRANCH_PAYMENT_SQL = """
SELECT branch_id, payment_type, count(*) AS sales FROM house_sales
WHERE cost > 100000 AND branch_id IS NOT NULL AND payment_type IS NOT NULL
GROUP BY branch_id, payment_type
"""


def adjust_sale_amounts(spark: SparkSession, data_dir: str, factor: float = 0.02,
                        out_dir: str | None = None) -> DataFrame:
    """Raise every sale amount by ``factor`` times the mean amount before the
    change, and write the result as Avro."""
    out = A.adjust_by_mean(_sales(spark, data_dir), "saleamount", factor)
    out_dir = out_dir or new_work_dir(spark, "adjusted-sales")
    sinks.write_avro(out, f"{out_dir}/avro")
    return sinks.read_avro(spark, f"{out_dir}/avro")


ADJUST_SALE_AMOUNTS_SQL = """
SELECT location_id, house_id, daterecorded, branch_id, customer_id, cost,
       saleamount + 0.02 * (SELECT avg(saleamount) FROM house_sales) AS saleamount,
       payment_type_id, payment_type, emp_id
FROM house_sales
"""


def orphan_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales naming a house that is not in the houses table (repeats kept)."""
    return (_sales(spark, data_dir)
            .join(_houses(spark, data_dir).select("house_id"), "house_id", "left_anti")
            .select("house_id", "daterecorded", "customer_id", "saleamount"))


ORPHAN_HOUSE_SALES_SQL = """
SELECT house_id, daterecorded, customer_id, saleamount FROM house_sales s
WHERE NOT EXISTS (SELECT 1 FROM houses h WHERE h.house_id = s.house_id)
"""


def house_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of area and
    price per house category."""
    return A.group_stats(_houses(spark, data_dir), ["house_category"], ["square", "price"])


HOUSE_PRICE_STATS_SQL = """
SELECT house_category, measure, count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT house_category, 'square' AS measure, square AS value FROM houses
      UNION ALL SELECT house_category, 'price', price FROM houses)
GROUP BY house_category, measure
"""


def house_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses per (category, subcategory) over all pairs, 0 where none."""
    return A.crosstab(_houses(spark, data_dir), "house_category", "house_subcategory", "houses")


HOUSE_CATEGORY_CROSSTAB_SQL = """
SELECT c.house_category, s.house_subcategory, count(h.house_id) AS houses
FROM (SELECT DISTINCT house_category FROM houses) c
CROSS JOIN (SELECT DISTINCT house_subcategory FROM houses) s
LEFT JOIN houses h ON h.house_category = c.house_category AND h.house_subcategory = s.house_subcategory
GROUP BY c.house_category, s.house_subcategory
"""


def fill_missing_area(spark: SparkSession, data_dir: str, stat: str = "mean") -> DataFrame:
    """Missing areas replaced with the min or mean of the known areas."""
    houses = _houses(spark, data_dir).select("house_id", "square")
    return A.fill_statistic(houses, "square", stat, "square_filled")


FILL_MISSING_AREA_SQL = """
SELECT house_id, square, coalesce(square, (SELECT avg(square) FROM houses)) AS square_filled FROM houses
"""


def extreme_priced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses at the highest or lowest price, ties included."""
    houses = _houses(spark, data_dir).select("house_id", "price")
    return A.flag_extremes(houses, "price", "extreme")


EXTREME_PRICED_HOUSES_SQL = """
SELECT house_id, price,
       CASE WHEN price = (SELECT max(price) FROM houses) THEN 'max' ELSE 'min' END AS extreme
FROM houses WHERE price = (SELECT max(price) FROM houses) OR price = (SELECT min(price) FROM houses)
"""


def payment_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment type with its one-letter code (null if unmapped) and sales."""
    return (_sales(spark, data_dir).groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("sales"))
            .select("payment_type", A.map_values(F.col("payment_type"), PAYMENT_CODES)
                    .alias("payment_code"), "sales"))


PAYMENT_TYPE_CODES_SQL = """
SELECT payment_type,
       CASE payment_type WHEN 'CASH' THEN 'C' WHEN 'CREDIT' THEN 'K' WHEN 'MORTGAGE' THEN 'M' END AS payment_code,
       count(*) AS sales
FROM house_sales GROUP BY payment_type
"""


def flag_house_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each house's area and price as missing, negative or ok."""
    return _houses(spark, data_dir).select(
        "house_id", A.flag_value(F.col("square")).alias("square_flag"),
        A.flag_value(F.col("price")).alias("price_flag"))


FLAG_HOUSE_VALUES_SQL = """
SELECT house_id,
  CASE WHEN square IS NULL THEN 'missing' WHEN square < 0 THEN 'negative' ELSE 'ok' END AS square_flag,
  CASE WHEN price IS NULL THEN 'missing' WHEN price < 0 THEN 'negative' ELSE 'ok' END AS price_flag
FROM houses
"""


def house_page(spark: SparkSession, data_dir: str, start: int = 3, stop: int = 10) -> DataFrame:
    """Houses at zero-based positions ``start``..``stop-1`` in house id order."""
    houses = _houses(spark, data_dir).select("house_id", "house_name", "price")
    page = A.slice_rows(houses, [F.col("house_id")], start, stop)
    return page.select("position", "house_id", "house_name", "price")


HOUSE_PAGE_SQL = """
SELECT position, house_id, house_name, price FROM (
  SELECT row_number() OVER (ORDER BY house_id) - 1 AS position, house_id, house_name, price FROM houses)
WHERE position >= 3 AND position < 10
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's name, type and non-null count for the
    four analysis tables."""
    tables = {name: read_table(spark, data_dir, name)
              for name in ("houses", "house_sales", "employees", "subscribers")}
    return A.profile(tables).select("table_name", "column_name", "data_type", "rows", "non_null")


def random_employee_assignment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Give each house sale a seeded random employee, picked with replacement.

    The pick is a hash of the seed and the sale's storage position, modulo
    the number of employees, so it is the same however the sales are split
    into tasks. Employees are numbered by id once; the sales then join on
    that number like any equi-join.
    """
    emp = read_table(spark, data_dir, "employees").select("emp_id", "emp_first_name", "emp_last_name")
    numbered = with_ordinal(emp, [F.col("emp_id")], "_pick")
    n_emp = emp.count()
    if n_emp == 0:
        raise ValueError("no employees to assign")
    sales = with_storage_position(_sales(spark, data_dir))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("_file"), F.col("_row")), F.lit(n_emp))
    return (sales.withColumn("_pick", pick)
            .join(numbered.withColumnRenamed("emp_id", "assigned_emp_id"), "_pick")
            .drop("_pick", "_file", "_row"))
