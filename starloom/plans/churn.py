"""Telecom churn study over the ``subscribers`` table.

Churn rates by group, contingency tables, usage statistics, per-subscriber
totals, top-k, element-wise math, a matrix transpose and seeded random
columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import analysis as A
from starloom.operators.ordinal import with_ordinal
from starloom.operators.prediction import cross_fitted
from starloom.session import new_work_dir
from starloom.sources import sinks
from starloom.sources.tables import read_table

PERIODS = ["day", "eve", "night", "intl"]


def _subs(spark, data_dir):
    return read_table(spark, data_dir, "subscribers")


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to one decimal, exactly.

    Integer arithmetic on tenths: (2000 * part + whole) div (2 * whole),
    then divided by 10, so no binary fraction decides a tie.
    """
    num = F.lit(2000) * part.cast("long") + whole.cast("long")
    den = F.lit(2) * whole.cast("long")
    tenths = ((num - F.pmod(num, den)) / den).cast("long")
    return tenths.cast("double") / F.lit(10.0)


def churn_rate(df: DataFrame, keys: list[str]) -> DataFrame:
    """Subscribers, churned subscribers and the churn percentage per group."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("subscribers"),
                                   F.count_if(F.col("churn")).alias("churned"))
    return counts.withColumn("churn_pct", percent_half_up(F.col("churned"), F.col("subscribers")))


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers who churned, per state, in percent to one decimal."""
    return churn_rate(_subs(spark, data_dir), ["state"])


CHURN_RATE_BY_STATE_SQL = """
SELECT state, count(*) AS subscribers, count(*) FILTER (WHERE churn) AS churned,
       ((2000 * count(*) FILTER (WHERE churn) + count(*)) // (2 * count(*))) / 10.0 AS churn_pct
FROM subscribers GROUP BY state
"""


def cube(value: float) -> float:
    return value ** 3


def apply_value_function(spark: SparkSession, data_dir: str, function: Callable[[float], float] = cube,
                         columns: tuple[str, ...] = ("total_night_minutes", "total_night_calls", "total_night_charge"),
                         out_dir: str | None = None) -> DataFrame:
    """Replace the values of some columns by what the caller's function makes of each.

    The whole changed table is exported as CSV; the result is read from there,
    so the function sees each value once.
    """
    path = f"{out_dir or new_work_dir(spark, 'changed')}/subscribers"
    sinks.write_csv(A.apply_to_each_value(_subs(spark, data_dir), list(columns), function), path)
    return sinks.read_csv_text(spark, path).select(F.col("subscriber_id").cast("long"), *[F.col(c).cast("double") for c in columns])


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each subscriber is to leave, learned from other subscribers."""
    numbers = ["account_length", "number_vmail_messages", "customer_service_calls",
               *[f"total_{p}_{of}" for p in PERIODS for of in ("minutes", "calls", "charge")]]
    found = cross_fitted(_subs(spark, data_dir), "subscriber_id", "churn", numbers,
                         ["state", "area_code", "international_plan", "voice_mail_plan"])
    return found.withColumnRenamed("probability", "churn_probability")


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn percentage per international-plan and voice-mail-plan combination."""
    return churn_rate(_subs(spark, data_dir), ["international_plan", "voice_mail_plan"])


CHURN_RATE_BY_PLAN_SQL = """
SELECT international_plan, voice_mail_plan, count(*) AS subscribers,
       count(*) FILTER (WHERE churn) AS churned,
       ((2000 * count(*) FILTER (WHERE churn) + count(*)) // (2 * count(*))) / 10.0 AS churn_pct
FROM subscribers GROUP BY international_plan, voice_mail_plan
"""


def churn_by_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and retained subscribers per number of service calls."""
    return A.two_way_counts(_subs(spark, data_dir), "customer_service_calls", F.col("churn"),
                            "not_churned", "churned")


CHURN_BY_SERVICE_CALLS_SQL = """
SELECT customer_service_calls, count(*) FILTER (WHERE NOT churn) AS not_churned,
       count(*) FILTER (WHERE churn) AS churned
FROM subscribers GROUP BY customer_service_calls
"""

USAGE_MEASURES = ["total_day_minutes", "total_eve_minutes", "total_night_minutes",
                  "total_intl_minutes", "customer_service_calls"]


def churn_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation, min and max of usage for churned and retained."""
    stats = A.group_stats(_subs(spark, data_dir), ["churn"], USAGE_MEASURES, percentiles=())
    return stats.select("churn", "measure", "mean", "std", "min", "max")


CHURN_USAGE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT churn, '{m}' AS measure, avg({m}) AS mean, stddev_samp({m}) AS std, "
    f"min({m})::DOUBLE AS min, max({m})::DOUBLE AS max FROM subscribers GROUP BY churn"
    for m in USAGE_MEASURES)


def subscriber_total_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes, calls and charge per subscriber over the four periods."""
    return _subs(spark, data_dir).select(
        "subscriber_id",
        A.row_total([f"total_{p}_minutes" for p in PERIODS]).alias("total_minutes"),
        A.row_total([f"total_{p}_calls" for p in PERIODS]).alias("total_calls"),
        A.row_total([f"total_{p}_charge" for p in PERIODS]).alias("total_charge"))


SUBSCRIBER_TOTAL_CHARGE_SQL = """
SELECT subscriber_id,
  total_day_minutes + total_eve_minutes + total_night_minutes + total_intl_minutes AS total_minutes,
  total_day_calls + total_eve_calls + total_night_calls + total_intl_calls AS total_calls,
  total_day_charge + total_eve_charge + total_night_charge + total_intl_charge AS total_charge
FROM subscribers
"""


def top_subscribers_by_day_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with the most day minutes, ties by smaller id."""
    subs = _subs(spark, data_dir).select("subscriber_id", "state", "total_day_minutes", "churn")
    top = A.top_k(subs, [F.desc("total_day_minutes"), F.asc("subscriber_id")], k)
    return top.select("rank", "subscriber_id", "state", "total_day_minutes", "churn")


TOP_SUBSCRIBERS_BY_DAY_MINUTES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_day_minutes DESC, subscriber_id) AS INTEGER) AS rank,
         subscriber_id, state, total_day_minutes, churn FROM subscribers)
WHERE rank <= 10
"""


def usage_math_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube and inverse of day calls, e to the power of international calls,
    and day minutes rounded half up."""
    calls = F.col("total_day_calls")
    return _subs(spark, data_dir).select(
        "subscriber_id",
        (calls * calls * calls).cast("long").alias("calls_cubed"),
        F.try_divide(F.lit(1.0), calls.cast("double")).alias("inv_calls"),
        F.exp(F.col("total_intl_calls").cast("double")).alias("exp_intl"),
        F.round(F.col("total_day_minutes"), 0).alias("day_minutes_rounded"))


USAGE_MATH_COLUMNS_SQL = """
SELECT subscriber_id, total_day_calls * total_day_calls * total_day_calls AS calls_cubed,
       CASE WHEN total_day_calls = 0 THEN NULL ELSE 1.0 / total_day_calls END AS inv_calls,
       exp(total_intl_calls) AS exp_intl,
       round(total_day_minutes, 0) AS day_minutes_rounded
FROM subscribers
"""


def usage_matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the subscriber-by-period minutes matrix into ``(j, i, value)``."""
    subs = _subs(spark, data_dir).select("subscriber_id", *[f"total_{p}_minutes" for p in PERIODS])
    indexed = with_ordinal(subs, [F.col("subscriber_id")], "row_i")
    return A.transpose_long(indexed, "row_i", [f"total_{p}_minutes" for p in PERIODS])


USAGE_MATRIX_TRANSPOSE_SQL = """
WITH m AS (SELECT row_number() OVER (ORDER BY subscriber_id) - 1 AS i, * FROM subscribers)
SELECT 0 AS j, i, total_day_minutes AS value FROM m
UNION ALL SELECT 1, i, total_eve_minutes FROM m
UNION ALL SELECT 2, i, total_night_minutes FROM m
UNION ALL SELECT 3, i, total_intl_minutes FROM m
"""


def hashed_uniform(seed: int, salt: str, key: Column) -> Column:
    """A uniform value in [0, 1) from a hash of the seed, a salt and a row key.

    Unlike ``rand(seed)``, the value does not depend on how rows are split
    into partitions, so reruns and recomputed tasks give the same numbers.
    """
    bits = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return F.shiftrightunsigned(bits, 11).cast("double") / float(1 << 53)


def random_usage_columns(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Each subscriber with a seeded uniform and a standard-normal column.

    The normal value uses the Box-Muller transform of two hashed uniforms.
    """
    subs = _subs(spark, data_dir)
    key = F.col("subscriber_id")
    u1 = F.lit(1.0) - hashed_uniform(seed, "n1", key)  # in (0, 1]: log is finite
    u2 = hashed_uniform(seed, "n2", key)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return subs.withColumn("uniform", hashed_uniform(seed, "u", key)).withColumn("normal", normal)


CALL_MEASURES = ["total_day_calls", "total_eve_calls", "total_night_calls"]


def calls_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean day, evening and night calls per area code (a pivot table with
    one index and several measures)."""
    return A.pivot_table(_subs(spark, data_dir), ["area_code"], CALL_MEASURES, "mean")


CALLS_BY_AREA_CODE_SQL = """
SELECT area_code, avg(total_day_calls) AS mean_total_day_calls, avg(total_eve_calls) AS mean_total_eve_calls,
       avg(total_night_calls) AS mean_total_night_calls
FROM subscribers GROUP BY area_code
"""


def numeric_columns(df: DataFrame, skip: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in skip]


def subscriber_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric
    subscriber column (the id excluded), one row per column."""
    subs = _subs(spark, data_dir)
    return A.group_stats(subs, [], numeric_columns(subs, ("subscriber_id",)))


def _summary_sql(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM subscribers" for c in columns)


# The numeric columns of the subscribers table, in table order.
SUBSCRIBER_NUMERIC_COLUMNS = [
    "account_length", "area_code", "number_vmail_messages",
    "total_day_minutes", "total_day_calls", "total_day_charge",
    "total_eve_minutes", "total_eve_calls", "total_eve_charge",
    "total_night_minutes", "total_night_calls", "total_night_charge",
    "total_intl_minutes", "total_intl_calls", "total_intl_charge", "customer_service_calls"]
SUBSCRIBER_COLUMN_SUMMARY_SQL = _summary_sql(SUBSCRIBER_NUMERIC_COLUMNS)
