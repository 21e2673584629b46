"""Table analysis operators: profiling, statistics, pivots, ranking, fills.

Each takes and returns DataFrames. Whole-table statistics are one-row
aggregates joined back with a broadcast of that single row, so no step
gathers a column in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _missing(col: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns (NaN marks a missing value)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and each column's name, type and non-null count, per table.

    One aggregation pass per table computes the row count and every
    column's non-null count; the results are unpivoted to one row per column.
    """
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(~_missing(F.col(f.name), f.dataType)).alias(f"_nn{i}")
            for i, f in enumerate(fields)]
        one = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(i).alias("ordinal"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, f in enumerate(fields)]))
        parts.append(one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                                stack.alias("c"))
                     .select("table_name", "c.column_name", "c.data_type", "rows", "c.non_null",
                             "c.ordinal"))
    return reduce(DataFrame.unionByName, parts)


def group_stats(df: DataFrame, keys: list[str], measures: list[str],
                percentiles: tuple = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated percentiles and
    max of each measure per group, as one row per (group, measure).

    The measures are unpivoted first, so one grouped aggregation handles all
    of them. Percentiles are exact (linear interpolation, unlike the
    approximate ``summary``) and come from :func:`exact_percentiles`, which
    never holds a group's values in one task.
    """
    long = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures]) \
        .unpivot(keys, measures, "measure", "value")
    stats = long.groupBy(*keys, "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    names = [_percentile_name(p) for p in percentiles]
    if percentiles:
        pct = exact_percentiles(long, keys + ["measure"], "value", percentiles)
        # Both sides hold one row per (group, measure).
        cond = reduce(lambda a, b: a & b, [stats[k].eqNullSafe(pct[k]) for k in keys + ["measure"]])
        stats = stats.join(pct, cond, "left").select(stats["*"], *[pct[n] for n in names])
    return stats.select(*keys, "measure", "count", "mean", "std", "min", *names, "max")


def _percentile_name(p: float) -> str:
    return f"p{int(round(p * 100))}"


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percentiles: tuple,
                      partitions: int | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated linearly between
    the two nearest ranks (as SQL ``percentile_cont`` and pandas ``quantile``).

    Spark's exact ``percentile`` aggregate keeps every value of a group in
    one task. Here equal values are counted first (map-side combined), the
    distinct (group, value) rows are range partitioned in order, and each
    row learns the span of ranks it covers from a running count inside its
    partition plus the counts of all earlier partitions. Joined to its
    group's start and size (one row per group, so adaptive execution may
    broadcast that side or split a hot group), a row can tell which
    percentile ranks it holds; a final map-side combined aggregation picks
    them up. Nulls are ignored. Returns the keys and one ``p<NN>`` column
    per percentile; groups without values are absent.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    order = [F.col(k) for k in keys] + [F.col("_v")]
    counted = (df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranged = counted.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    running = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
    # Written once, so the range boundaries and running counts cannot change
    # between the steps below when a lost executor's work is recomputed.
    ranged = ranged.withColumn("_run", F.sum("_c").over(running)).checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(F.sum("_c").alias("_t"))
    offsets = totals.select("_pid", F.coalesce(
        F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    # One row per range partition: bounded by the partition count.
    spans = (ranged.join(F.broadcast(offsets), "_pid")
             .select(*keys, "_v", "_c", (F.col("_off") + F.col("_run") - F.col("_c")).alias("_start")))
    sizes = spans.groupBy(*keys).agg(F.min("_start").alias("_g0"), F.sum("_c").alias("_n"))
    sizes = sizes.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_g0", "_n")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    joined = spans.join(sizes, cond)
    rank = F.col("_start") - F.col("_g0")

    def holds(r: Column) -> Column:
        return (rank <= r) & (r < rank + F.col("_c"))

    picks = []
    for p in percentiles:
        h = F.lit(float(p)) * (F.col("_n") - 1)
        name = _percentile_name(p)
        picks.append(F.max(F.when(holds(F.floor(h)), F.col("_v"))).alias(f"{name}_lo"))
        picks.append(F.max(F.when(holds(F.ceil(h)), F.col("_v"))).alias(f"{name}_hi"))
    found = joined.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    out = []
    for p in percentiles:
        name = _percentile_name(p)
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        out.append(F.when(hi == lo, lo).otherwise(lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return found.select(*keys, *out)


def pivot_table(df: DataFrame, index: list[str], values: list[str], agg: str = "mean") -> DataFrame:
    """One row per index value with ``agg`` of each value column (named
    ``<agg>_<column>``); nulls are skipped, as in the pandas pivot table."""
    fn = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "count": F.count}[agg]
    return df.groupBy(*index).agg(*[fn(c).alias(f"{agg}_{c}") for c in values])


def crosstab(df: DataFrame, row: str, col: str, value_name: str = "count") -> DataFrame:
    """Counts for every (row value, column value) pair, 0 for absent pairs.

    Long form: the distinct row values times the distinct column values,
    left-joined to the counts. Both distinct sets are aggregated before the
    product, so the product is only as large as the finished table.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(value_name))
    rows = df.select(row).distinct()
    cols = df.select(col).distinct()
    # Every pair is the requested result: the product of two distinct value sets.
    grid = rows.crossJoin(cols)
    return (grid.join(counts, [grid[row].eqNullSafe(counts[row]), grid[col].eqNullSafe(counts[col])], "left")
            .select(grid[row], grid[col], F.coalesce(counts[value_name], F.lit(0)).alias(value_name)))


def two_way_counts(df: DataFrame, row: str, flag: Column, false_name: str, true_name: str) -> DataFrame:
    """Contingency table of a key against a boolean, one column per flag value."""
    return df.groupBy(row).agg(F.count_if(~flag).alias(false_name), F.count_if(flag).alias(true_name))


def rate_by_group(df: DataFrame, keys: list[str], flag: Column, total_name: str = "rows",
                  true_name: str = "flagged", pct_name: str = "pct") -> DataFrame:
    """Rows, flagged rows and their percentage rounded half up to one decimal."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total_name), F.count_if(flag).alias(true_name))
            .withColumn(pct_name, F.round(F.col(true_name).cast("decimal(38,6)") * 100
                                          / F.col(total_name), 1).cast("double")))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), F.asc(col)))


def top_k(df: DataFrame, by: list, k: int, rank_name: str = "rank") -> DataFrame:
    """The ``k`` first rows in the order ``by`` (fewer if short), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition, never a full sort.
    """
    top = df.orderBy(*by).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*by)).cast("int"))


def slice_rows(df: DataFrame, order: list, start: int, stop: int, position: str = "position") -> DataFrame:
    """Rows at zero-based positions ``start``..``stop-1`` in ``order``."""
    page = df.orderBy(*order).offset(start).limit(max(stop - start, 0))
    return page.withColumn(position, (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("long"))


def table_stat(df: DataFrame, col: str, stat: str):
    """A whole-table statistic of ``col`` (min, max, mean) as a Python scalar.

    The aggregate runs distributed (partial, then final); only the single
    resulting value reaches the driver, like a scalar subquery.
    """
    fn = {"min": F.min, "max": F.max, "mean": F.avg}[stat]
    return df.agg(fn(col).alias("v")).first()["v"]


def fill_statistic(df: DataFrame, col: str, stat: str, out: str) -> DataFrame:
    """``col`` with missing values replaced by its min or mean over known values."""
    value = table_stat(df, col, stat)
    return df.withColumn(out, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def adjust_by_mean(df: DataFrame, col: str, factor: float) -> DataFrame:
    """``col + mean(col) * factor``, with the mean taken before the change."""
    mean = table_stat(df, col, "mean")
    if mean is None:
        return df
    return df.withColumn(col, F.col(col) + F.lit(mean * factor))


def flag_extremes(df: DataFrame, col: str, out: str = "extreme") -> DataFrame:
    """Rows holding the column's maximum or minimum (ties kept); max wins."""
    bounds = df.agg(F.max(col).alias("hi"), F.min(col).alias("lo")).first()
    hi, lo = F.lit(bounds["hi"]), F.lit(bounds["lo"])
    return (df.filter((F.col(col) == hi) | (F.col(col) == lo))
            .withColumn(out, F.when(F.col(col) == hi, "max").otherwise("min")))


def map_values(col: Column, mapping: dict) -> Column:
    """Recode through a fixed mapping; unmapped values become null."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), col)


def flag_value(col: Column) -> Column:
    """``missing`` when null, ``negative`` below 0, else ``ok``."""
    return F.when(col.isNull(), "missing").when(col < 0, "negative").otherwise("ok")


def row_total(cols: list[str]) -> Column:
    """Sum of several columns; null if any is null."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def case_when(branches: list[tuple], default) -> Column:
    """Conditional value from (condition, value) pairs."""
    out = None
    for cond, value in branches:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default)


def changed(old: list[Column], new: list[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    return reduce(lambda a, b: a | b, [~o.eqNullSafe(n) for o, n in zip(old, new)])


def transpose_long(df: DataFrame, row_index: str, columns: list[str]) -> DataFrame:
    """Transpose a matrix held as rows: one ``(j, i, value)`` row per cell.

    Row ``i`` of the input becomes column ``i`` of the result; keeping the
    result long means no task ever holds a whole transposed row.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col(c).alias("value"))
                                for j, c in enumerate(columns)]))
    return df.select(F.col(row_index).alias("i"), cells.alias("c")).select(
        F.col("c.j").cast("int").alias("j"), "i", "c.value")


def update_where(df: DataFrame, predicate: Column, values: dict) -> DataFrame:
    """Set columns to new values on rows matching ``predicate`` only."""
    return df.withColumns({c: F.when(predicate, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
                           for c, v in values.items()})


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key in ``order``.

    Spark plans the rank-1 filter as a window group limit, so each task
    keeps one row per key while it sorts. For keys that can hold a large
    share of all rows, prefer the chained aggregations the warehouse loaders
    use.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def apply_values(df: DataFrame, cols: list[str], fn, return_type: str = "double") -> DataFrame:
    """Apply a user's vectorized function (pandas Series -> Series) to columns.

    Runs as an Arrow-batched pandas UDF; prefer built-in expressions when
    the function can be written with them.
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumns({c: udf(F.col(c)) for c in cols})


def apply_to_each_value(df: DataFrame, cols: list[str], fn) -> DataFrame:
    """Replace each value of ``cols`` by ``fn(value)`` as a double.

    ``fn`` is any function of one value. Nulls stay null and never reach it. If
    it fails on a value, the job fails. Values travel in Arrow batches.
    """
    each = F.udf(lambda value: None if value is None else float(fn(value)), "double", useArrow=True)
    return df.withColumns({c: each(F.col(c)) for c in cols})


# Types that a column of text can have, from the strictest on.
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"


def text_type(value: Column) -> Column:
    """Aggregate: the type that all values of a column written as text have; nulls don't count.

    ``bigint``, ``double`` or ``boolean``; ``string`` for all else and for a column without values.
    """
    whole = F.when(value.isNotNull(), value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull())
    return (F.when(F.bool_and(whole), "bigint").when(F.bool_and(value.rlike(_NUMBER)), "double")
            .when(F.bool_and(value.isin("true", "false")), "boolean").otherwise("string"))


def compare_copies(table: DataFrame, copies: dict[str, DataFrame]) -> DataFrame:
    """``copy, column, text_type, rows, nulls, distinct_values, lost`` for each copy of a table.

    All tables come as ``column, value`` with values as text. ``lost`` counts the
    table's values, repeats and nulls included, that a copy's column lacks. Equal
    values are counted before they meet, and all copies share one shuffle.
    """
    marked = [df.select("column", "value", F.lit(name).alias("of")) for name, df in {"": table, **copies}.items()]
    n = {name: F.count_if(F.col("of") == name).alias(f"n{i}") for i, name in enumerate(["", *copies])}
    values = reduce(DataFrame.unionAll, marked).groupBy("column", "value").agg(*n.values())

    def of(i: int, name: str) -> Column:
        held = F.col(f"n{i}")
        value = F.when(held > 0, F.col("value"))
        return F.struct(
            F.lit(name).alias("copy"), text_type(value).alias("text_type"), F.sum(held).alias("rows"),
            F.sum(F.when(F.col("value").isNull(), held).otherwise(0)).alias("nulls"), F.count(value).alias("distinct_values"),
            F.sum(F.greatest(F.col("n0") - held, F.lit(0))).alias("lost"))

    found = values.groupBy("column").agg(F.array(*[of(i, name) for i, name in enumerate(copies, 1)]).alias("copies"))
    return found.select("column", F.explode("copies").alias("c")).select("c.copy", "column", "c.text_type", "c.rows", "c.nulls", "c.distinct_values", "c.lost")
