"""Reports straight off the raw sales feeds, before any warehouse load.

Channel totals, per-file lateness and redelivery, price histories, text
measure checks, a column-spec quality report with a quarantine side table,
and positional jobs that follow the files' storage order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, parse_date, try_parse_date
from starloom.functions.text import amount_text, parse_amount, strict_int, try_amount
from starloom.operators.ordinal import with_ordinal
from starloom.operators.sequences import pair_to_target
from starloom.session import new_work_dir
from starloom.sources import feeds as FD
from starloom.sources.tables import read_table, with_storage_position


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw feed table (all text, with ``feed_file``)."""
    return read_table(spark, data_dir, f"{name}_feed")


def both_feeds(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Selected columns of both feeds stacked, tagged with ``feed``."""
    return reduce(DataFrame.unionByName, [
        feed(spark, data_dir, name).select(F.lit(name).alias("feed"), *columns)
        for name in ("offline", "online")])


def content_key(columns: list[str]) -> Column:
    """A 256-bit digest of a row's values, nulls and empty strings kept apart.

    Rows are compared by this digest instead of by all their text columns,
    so shuffles carry 32 bytes per row instead of the whole row.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


# --- channel totals --------------------------------------------------------

def merge_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles per item in each channel and in total, over every item of
    either feed (0 where a channel does not sell it)."""
    rows = both_feeds(spark, data_dir, ["item_id", "bottles_sold"]).select(
        "feed", F.trim("item_id").alias("item_id"), strict_int(F.col("bottles_sold")).alias("b"))
    return (rows.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(F.col("feed") == "offline", F.col("b"))), F.lit(0)).cast("long")
        .alias("offline_bottles"),
        F.coalesce(F.sum(F.when(F.col("feed") == "online", F.col("b"))), F.lit(0)).cast("long")
        .alias("online_bottles"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("total")))


MERGE_CHANNEL_TOTALS_SQL = """
WITH r AS (
  SELECT 'offline' AS feed, trim(item_id) AS item_id, CAST(trim(bottles_sold) AS BIGINT) AS b FROM offline_feed
  UNION ALL
  SELECT 'online', trim(item_id), CAST(trim(bottles_sold) AS BIGINT) FROM online_feed)
SELECT item_id, coalesce(sum(b) FILTER (WHERE feed = 'offline'), 0) AS offline_bottles,
       coalesce(sum(b) FILTER (WHERE feed = 'online'), 0) AS online_bottles,
       coalesce(sum(b), 0) AS total
FROM r WHERE item_id IS NOT NULL GROUP BY item_id
"""


def monthly_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sale month for each channel side by side, and the total."""
    rows = both_feeds(spark, data_dir, ["date", "sale_dollars"]).select(
        "feed", month_start(parse_date(F.col("date"))).alias("month"),
        parse_amount(F.col("sale_dollars"), 18, 2).alias("amt"))
    money = "decimal(20,2)"
    return (rows.filter(F.col("month").isNotNull()).groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("feed") == "offline", F.col("amt"))), F.lit(0)).cast(money)
        .alias("offline_revenue"),
        F.coalesce(F.sum(F.when(F.col("feed") == "online", F.col("amt"))), F.lit(0)).cast(money)
        .alias("online_revenue"),
        F.sum("amt").cast(money).alias("total_revenue")))


MONTHLY_REVENUE_BY_CHANNEL_SQL = """
WITH r AS (
  SELECT 'offline' AS feed, date, sale_dollars FROM offline_feed
  UNION ALL SELECT 'online', date, sale_dollars FROM online_feed),
c AS (
  SELECT feed, date_trunc('month', CAST(trim(date) AS DATE)) AS month,
         coalesce(CAST(CASE WHEN trim(sale_dollars) IN ('', '#VALUE!') THEN NULL
                            ELSE replace(trim(sale_dollars), ',', '') END AS DECIMAL(18,2)), 0) AS amt
  FROM r)
SELECT CAST(month AS DATE) AS month,
       CAST(coalesce(sum(amt) FILTER (WHERE feed = 'offline'), 0) AS DECIMAL(20,2)) AS offline_revenue,
       CAST(coalesce(sum(amt) FILTER (WHERE feed = 'online'), 0) AS DECIMAL(20,2)) AS online_revenue,
       CAST(sum(amt) AS DECIMAL(20,2)) AS total_revenue
FROM c WHERE month IS NOT NULL GROUP BY month
"""


def store_type_channel_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offline store type paired with each channel, concatenated."""
    types = feed(spark, data_dir, "offline").select("store_type").filter(
        F.col("store_type").isNotNull()).distinct()
    channels = F.explode(F.array(F.lit("offline"), F.lit("online")))
    return (types.select("store_type", channels.alias("channel"))
            .select(F.concat("store_type", "channel").alias("combo")))


STORE_TYPE_CHANNEL_COMBINATIONS_SQL = """
SELECT t.store_type || c.channel AS combo
FROM (SELECT DISTINCT store_type FROM offline_feed WHERE store_type IS NOT NULL) t
CROSS JOIN (VALUES ('offline'), ('online')) c(channel)
"""


# --- per-file reports ------------------------------------------------------

def late_sales_report(spark: SparkSession, data_dir: str, late_days: int = 28) -> DataFrame:
    """Rows, late rows (sale date more than ``late_days`` before the file
    date) and the oldest sale, per feed file."""
    rows = both_feeds(spark, data_dir, ["date", "feed_file"]).withColumn(
        "d", parse_date(F.col("date"))).withColumn("fd", FD.file_date(F.col("feed_file")))
    return rows.groupBy("feed", "feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.datediff("fd", "d") > late_days).alias("late_rows"),
        F.min("d").alias("oldest_sale"))


LATE_SALES_REPORT_SQL = """
WITH r AS (
  SELECT 'offline' AS feed, feed_file, CAST(trim(date) AS DATE) AS d FROM offline_feed
  UNION ALL SELECT 'online', feed_file, CAST(trim(date) AS DATE) FROM online_feed)
SELECT feed, feed_file, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', d, strptime(regexp_extract(feed_file, '(\\d{8})', 1), '%Y%m%d')::DATE) > 28) AS late_rows,
       min(d) AS oldest_sale
FROM r GROUP BY feed, feed_file
"""


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: rows, rows repeating an identical row of the same file,
    and distinct rows already delivered in an earlier file."""
    parts = []
    for name, spec in FD.FEEDS.items():
        df = feed(spark, data_dir, name)
        parts.append(df.select(F.lit(name).alias("feed"), "feed_file",
                               content_key(spec.names).alias("k")))
    rows = reduce(DataFrame.unionByName, parts).withColumn("fd", FD.file_date(F.col("feed_file")))
    per_file = rows.groupBy("feed", "k", "feed_file", "fd").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct("fd", "feed_file")).over(Window.partitionBy("feed", "k"))
    flagged = per_file.withColumn("earlier", first["feed_file"] != F.col("feed_file"))
    return flagged.groupBy("feed", "feed_file").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated_in_file"),
        F.count_if("earlier").alias("redelivered"))


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct retail prices, how often the price changed along
    (sale date, price) order, and the first and last sale dates.

    Rows without a date come last in that order; rows without a price are
    passed over. Adjacent equal (date, price) rows never change the price, so
    the rows reduce to distinct (item, date, price) first; changes are the
    distinct prices within each date minus one, plus one wherever a date's
    lowest price differs from the last price before it.
    """
    rows = both_feeds(spark, data_dir, ["item_id", "date", "state_bottle_retail"]).select(
        F.trim("item_id").alias("item_id"), parse_date(F.col("date")).alias("d"),
        parse_amount(F.col("state_bottle_retail"), 10, 2, default=None).alias("p"))
    per_day = rows.filter(F.col("item_id").isNotNull()).groupBy("item_id", "d").agg(
        F.count_distinct("p").alias("k"), F.min("p").alias("lo"), F.max("p").alias("hi"),
        F.collect_set("p").alias("ps"))
    # One row per (item, sale day): a window over an item's days is bounded
    # by the calendar, not by the item's row count.
    before = Window.partitionBy("item_id").orderBy(F.col("d").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    moved = F.last("hi", ignorenulls=True).over(before) != F.col("lo")
    steps = per_day.withColumn("step", F.greatest(F.col("k") - 1, F.lit(0)) + F.when(moved, 1).otherwise(0))
    return steps.groupBy("item_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ps")))).alias("prices"),
        F.sum("step").cast("long").alias("changes"),
        F.min("d").alias("first_sale"), F.max("d").alias("last_sale"))


ITEM_PRICE_CHANGES_SQL = """
WITH r AS (
  SELECT trim(item_id) AS item_id, CAST(trim(date) AS DATE) AS d,
         CAST(replace(trim(state_bottle_retail), ',', '') AS DECIMAL(10,2)) AS p FROM offline_feed
  UNION ALL
  SELECT trim(item_id), CAST(trim(date) AS DATE),
         CAST(replace(trim(state_bottle_retail), ',', '') AS DECIMAL(10,2)) FROM online_feed),
o AS (SELECT item_id, p, lag(p) OVER (PARTITION BY item_id ORDER BY d NULLS LAST, p) AS prev
      FROM r WHERE p IS NOT NULL),
c AS (SELECT item_id, list(DISTINCT p ORDER BY p) AS prices, count(*) FILTER (WHERE prev <> p) AS changes
      FROM o GROUP BY item_id)
SELECT item_id, coalesce(any_value(prices), []) AS prices, coalesce(any_value(changes), 0) AS changes,
       min(d) AS first_sale, max(d) AS last_sale
FROM r LEFT JOIN c USING (item_id) WHERE item_id IS NOT NULL GROUP BY item_id
"""


def sum_volume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per offline store from the text volume column; values that
    are not numbers are counted in ``bad_values`` instead of added."""
    rows = feed(spark, data_dir, "offline").select(
        "store_id", F.col("volume_sold_liters").alias("v"),
        F.trim("volume_sold_liters").try_cast("decimal(38,6)").alias("x"))
    return rows.groupBy("store_id").agg(
        F.coalesce(F.sum("x"), F.lit(0)).cast("double").alias("liters"),
        F.count_if(F.col("v").isNotNull() & F.col("x").isNull()).alias("bad_values"))


SUM_VOLUME_TEXT_SQL = """
SELECT store_id,
       CAST(coalesce(sum(TRY_CAST(trim(volume_sold_liters) AS DECIMAL(38,6))), 0) AS DOUBLE) AS liters,
       count(*) FILTER (WHERE volume_sold_liters IS NOT NULL
                        AND TRY_CAST(trim(volume_sold_liters) AS DECIMAL(38,6)) IS NULL) AS bad_values
FROM offline_feed GROUP BY store_id
"""


# --- positional jobs (storage order) --------------------------------------

def positioned(df: DataFrame, name: str = "line") -> DataFrame:
    """Rows with a zero-based position by feed file, then storage order."""
    stored = with_storage_position(df)
    return with_ordinal(stored, [F.col("feed_file"), F.col("_file"), F.col("_row")], name) \
        .drop("_file", "_row")


def checked_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offline row (by file, then storage order): price per bottle from
    the text amounts, with ``ok``, ``zero_divisor`` or ``bad_input``."""
    rows = positioned(feed(spark, data_dir, "offline").select("feed_file", "sale_dollars", "bottles_sold"))
    a = try_amount(F.trim("sale_dollars"))
    b = F.trim("bottles_sold").try_cast("decimal(38,6)")
    status = (F.when(a.isNull() | b.isNull(), "bad_input").when(b == 0, "zero_divisor").otherwise("ok"))
    return rows.select("line", F.when(status == "ok", a.cast("double") / b.cast("double"))
                       .alias("unit_price"), status.alias("status"))


def sales_pair_to_target(spark: SparkSession, data_dir: str, target: int = 24) -> DataFrame:
    """Per offline file, the first two rows (by storage position) whose
    bottle counts add up to ``target``."""
    rows = positioned(feed(spark, data_dir, "offline").select("feed_file", "bottles_sold"), "_line")
    starts = rows.groupBy("feed_file").agg(F.min("_line").alias("_start"))
    pos = rows.join(starts, "feed_file").select(
        "feed_file", (F.col("_line") - F.col("_start")).alias("pos"),
        F.trim("bottles_sold").try_cast("long").alias("value"))
    return pair_to_target(pos, "feed_file", "pos", "value", target)


# --- column-spec validation -----------------------------------------------

def _bad_value(col: Column, kind: str | None) -> Column:
    """True for a non-blank value that does not parse as its column's kind."""
    if kind is None:
        return F.lit(False)
    if kind == "date":
        parsed = try_parse_date(col)
    elif kind == "integer":
        parsed = F.trim(col).try_cast("long")
    else:
        parsed = try_amount(F.trim(col))
    return (F.trim(col) != "") & parsed.isNull()


def feed_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nulls, over-long values and unparsable values per column of each feed.

    Rows whose measures or date do not parse go to a quarantine table,
    written under ``out_dir`` with their file and the reason.
    """
    out_dir = out_dir or new_work_dir(spark, "feed-quality")
    reports = []
    for name, spec in FD.FEEDS.items():
        df = feed(spark, data_dir, name)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, (c, max_len) in enumerate(spec.columns):
            col = F.col(c)
            aggs += [F.count_if(col.isNull() | (F.trim(col) == "")).alias(f"_n{i}"),
                     F.count_if(F.length(col) > max_len).alias(f"_l{i}"),
                     F.count_if(col.isNotNull() & _bad_value(col, FD.COLUMN_KINDS.get(c))).alias(f"_b{i}")]
        one = df.agg(*aggs)
        cells = F.explode(F.array(*[
            F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").alias("nulls"), F.col(f"_l{i}").alias("too_long"),
                     F.col(f"_b{i}").alias("bad_values"))
            for i, (c, _) in enumerate(spec.columns)]))
        reports.append(one.select(F.lit(name).alias("feed"), F.col("_rows").alias("rows"), cells.alias("x"))
                       .select("feed", "x.column_name", "rows", "x.nulls", "x.too_long", "x.bad_values"))
        checked = ["date", "bottles_sold", "sale_dollars", "volume_sold_liters",
                   "state_bottle_cost", "state_bottle_retail"]
        reasons = F.array_compact(F.array(*[
            F.when(F.col(c).isNotNull() & _bad_value(F.col(c), FD.COLUMN_KINDS[c]), F.lit(f"bad {c}"))
            for c in checked]))
        quarantine = (df.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
                      .select(F.lit(name).alias("feed"), "feed_file",
                              F.array_join("reasons", "; ").alias("reason"), *spec.names))
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{name}")
    return reduce(DataFrame.unionByName, reports)
