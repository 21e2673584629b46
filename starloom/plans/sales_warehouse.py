"""Liquor-sales warehouse jobs over the two weekly feeds.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``offline_feed``
and ``online_feed`` with one row per delivered sale line and its
``feed_file``. Loading jobs build a warehouse under a fresh folder below the
session's shared checkpoint folder (or under ``root``). Within one session a
warehouse built from the same input folder is reused by later jobs, as a
team would load once and query many times.

Two load modes exist. *Batch by batch*: every delivered file is a batch,
loaded in file-date order (done set-based, equal to loading them one at a
time). *Single load*: all rows of both feeds load once, as of the last file
date; this is how each core entity's own job runs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import UNKNOWN_DATE, parse_date
from starloom.functions.text import UNKNOWN_TEXT, parse_amount, street_name, strict_int
from starloom.operators.analysis import top_k
from starloom.operators.quality import check_references, check_unique
from starloom.session import new_work_dir
from starloom.sources.feeds import FEEDS, file_date
from starloom.sources.tables import read_table
from starloom.warehouse import core as C
from starloom.warehouse import mart as M
from starloom.warehouse.pipeline import Warehouse
from starloom.warehouse.staging import new_staged_rows, prepare_batch_rows

_BUILT: dict = {}


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both raw feeds (all text, with ``feed_file``)."""
    return {name: read_table(spark, data_dir, f"{name}_feed").select(*FEEDS[name].names, "feed_file")
            for name in FEEDS}


def last_file_date(feeds: dict[str, DataFrame]) -> dt.date:
    """The newest delivery date among the feeds' files."""
    dates = [df.select(F.max(file_date(F.col("feed_file")))).first()[0] for df in feeds.values()]
    return max(d for d in dates if d is not None)


def _cache_key(spark, data_dir, kind):
    """Names a built warehouse by its input files, so a new delivery is never missed."""
    files = tuple(sorted(f for df in read_feeds(spark, data_dir).values() for f in df.inputFiles()))
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), kind, files)


def batchwise_warehouse(spark: SparkSession, data_dir: str, root: str | None = None,
                        with_mart: bool = True) -> tuple[Warehouse, dict]:
    """Stage every delivered file, load the core batch by batch and, if
    asked, the mart as of the last file date. Returns the warehouse and the
    run's logs."""
    key = _cache_key(spark, data_dir, "batchwise")
    feeds = read_feeds(spark, data_dir)
    if root is None and key in _BUILT:
        wh, logs = _BUILT[key]
        if with_mart and logs.get("mart") is None:
            logs["mart"] = wh.load_mart(last_file_date(feeds))
        return wh, logs
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse"))
    logs = {"staging": wh.stage(feeds), "core": wh.load_core()}
    logs["mart"] = wh.load_mart(last_file_date(feeds)) if with_mart else None
    if root is None:
        _BUILT[key] = (wh, logs)
    return wh, logs


def single_load_rows(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """All raw rows of both feeds as one load batch as of ``as_of``."""
    feeds = read_feeds(spark, data_dir)
    as_of = as_of or last_file_date(feeds)
    prepared = {n: prepare_batch_rows(df, FEEDS[n]) for n, df in feeds.items()}
    return C.sales_rows(prepared, as_of)


def single_load_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """Core entities loaded once from all rows of both feeds."""
    key = _cache_key(spark, data_dir, "single")
    if root is None and key in _BUILT:
        return _BUILT[key]
    wh = Warehouse(spark, root or new_work_dir(spark, "warehouse-single"))
    wh.load_core(rows=single_load_rows(spark, data_dir))
    if root is None:
        _BUILT[key] = wh
    return wh


def _core_entity(entity: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return single_load_warehouse(spark, data_dir).core_table(entity)
    job.__name__ = f"load_core_{entity}"
    job.__doc__ = (f"Core {entity} loaded once from all rows of both feeds, with the unknown member; "
                   "a rerun adds nothing.")
    return job


load_core_dates = _core_entity("dates")
load_core_counties = _core_entity("counties")
load_core_cities = _core_entity("cities")
load_core_streets = _core_entity("streets")
load_core_addresses = _core_entity("addresses")
load_core_stores = _core_entity("stores")
load_core_vendors = _core_entity("vendors")
load_core_categories = _core_entity("categories")
load_core_promotions = _core_entity("promotions")


# --- staging and the key map ------------------------------------------------

def _stage_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = Warehouse(spark, new_work_dir(spark, f"staging-{name}"))
    wh.stage({name: read_feeds(spark, data_dir)[name]})
    return wh.staged(name).select(*FEEDS[name].names, "batch")


def stage_offline_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the offline files batch by batch into an append-only text table."""
    return _stage_one(spark, data_dir, "offline")


def stage_online_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the online files batch by batch into an append-only text table."""
    return _stage_one(spark, data_dir, "online")


def conform_store_keys(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cross-feed store key map from all rows of both feeds, written as a table.

    Stores whose names match after trimming and upper-casing share one id;
    ids are dense in name order. Later runs keep ids and give new names
    higher ones.
    """
    wh = Warehouse(spark, root or new_work_dir(spark, "keymap"))
    km = C.update_keymap(wh.keymap(), C.number_loads(single_load_rows(spark, data_dir))[0]).select(*C.KEYMAP_COLUMNS)
    return wh.store.write("core/keymap", km)


def load_core_keymap_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cross-feed store key map as it stands after each delivered file, written as a table.

    Entries never change once they are in the map, so one pass finds the file
    that brought each of them, and each file's map holds those of all files up
    to it.
    """
    feeds = read_feeds(spark, data_dir)
    rows, loads = C.number_loads(C.sales_rows({n: prepare_batch_rows(df, FEEDS[n]) for n, df in feeds.items()}))
    # One row for each delivered file.
    numbered = spark.createDataFrame([(name, i) for i, (_, name) in enumerate(loads)], "batch string, number int")
    since = C.update_keymap(None, rows).select(
        "source_system", "store_src_id", "store_name", "store_id", F.explode(F.sequence("load_batch", F.lit(len(loads) - 1))).alias("number"))
    store = Warehouse(spark, root or new_work_dir(spark, "keymap-history")).store
    columns = ["batch", "source_system", "store_src_id", "store_name", "store_id"]
    return store.write("core/keymap_history", since.join(numbered, "number").select(columns))


# --- batch-by-batch core and the mart ------------------------------------------

def load_core_items_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core item history after loading every file batch by batch."""
    wh, _ = batchwise_warehouse(spark, data_dir, with_mart=False)
    return wh.core_table("items")


def load_core_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core sales after loading every file batch by batch."""
    wh, _ = batchwise_warehouse(spark, data_dir, with_mart=False)
    return wh.core_sales().select(*C.SALES_COLUMNS)


def load_core_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core load log: one row per (batch, step) in run order."""
    _, logs = batchwise_warehouse(spark, data_dir, with_mart=False)
    return logs["core"].select("log_id", "log_ts", "batch", "step", "rows_affected", "outcome")


def load_mart_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart load log of the first full mart load, one row per step."""
    _, logs = batchwise_warehouse(spark, data_dir)
    return logs["mart"].select("log_id", "log_ts", "step", "rows_affected", "outcome")


def _mart_dim(entity: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        wh, _ = batchwise_warehouse(spark, data_dir)
        return wh.mart_table(entity)
    return job


load_calendar = _mart_dim("calendar")
load_calendar.__doc__ = "Mart calendar: one row per day of the default range, with the unknown day."
load_dim_vendors = _mart_dim("vendors")
load_dim_vendors.__doc__ = "Mart vendor dimension (type 1) after the full load."
load_dim_promotions = _mart_dim("promotions")
load_dim_promotions.__doc__ = "Mart promotion dimension (type 1) after the full load."
load_dim_stores = _mart_dim("stores")
load_dim_stores.__doc__ = "Mart store dimension (type 1, flattened) after the full load."
load_dim_items_scd = _mart_dim("items")
load_dim_items_scd.__doc__ = "Mart item dimension mirroring every core item version."


def load_daily_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart daily sales fact after the full load."""
    wh, _ = batchwise_warehouse(spark, data_dir)
    return wh.mart_fact().select(*M.FACT_COLUMNS)


def fact_month_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which months of the daily fact each file's sales change, with the month's totals before and after.

    The core keeps every sale with its file, so the state after each of
    them is a running total: one pass instead of a load for each file.
    """
    wh, _ = batchwise_warehouse(spark, data_dir)
    per_file = (wh.core_sales().groupBy("source", "batch", "load_as_of", F.coalesce("sale_month", F.lit(UNKNOWN_DATE)).alias("sale_month"))
                .agg(F.count(F.lit(1)).alias("new_sales"), F.coalesce(F.sum("bottles_sold"), F.lit(0)).cast("long").alias("bottles"),
                     F.sum("sale_dollars").cast("decimal(20,3)").alias("amount")))
    # A month has at most one row for each file.
    so_far = Window.partitionBy("sale_month").orderBy("load_as_of", "source", "batch").rowsBetween(Window.unboundedPreceding, 0)
    after = lambda c: F.sum(c).over(so_far)
    amount = lambda c: c.cast("decimal(20,3)")
    return per_file.select(
        "batch", "sale_month", "new_sales", (after("bottles") - F.col("bottles")).alias("bottles_before"), after("bottles").alias("bottles_after"),
        amount(after("amount") - F.col("amount")).alias("amount_before"), amount(after("amount")).alias("amount_after"))


def most_sold_item(feeds: dict[str, DataFrame]) -> str:
    """The trimmed item id with the most bottles over both feeds."""
    rows = reduce(DataFrame.unionByName, [
        df.select(F.trim("item_id").alias("item_id"), strict_int(F.col("bottles_sold")).alias("b"))
        for df in feeds.values()])
    top = (rows.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.sum("b").alias("b"))
           .orderBy(F.desc("b"), "item_id").first())
    return top["item_id"]


def item_price_history(spark: SparkSession, data_dir: str, item_src_id: str | None = None) -> DataFrame:
    """All core versions of one item (either source) by start date, and
    whether a mart row mirrors each version."""
    wh, _ = batchwise_warehouse(spark, data_dir)
    item_src_id = item_src_id or most_sold_item(read_feeds(spark, data_dir))
    versions = wh.core_table("items").filter((F.col("item_src_id") == item_src_id) & (F.col("item_id") > 0))
    mart = wh.mart_table("items").select(F.col("item_src_id").alias("_core_key")).distinct()
    return (versions.join(mart, F.col("item_id").cast("string") == F.col("_core_key"), "left")
            .select("ta_source_system", "item_src_id", "ta_start_dt", "ta_end_dt", "ta_is_active",
                    "state_bottle_retail", "state_bottle_cost", F.col("_core_key").isNotNull().alias("in_mart"))
            .orderBy("ta_start_dt", "ta_source_system"))


# --- reconciliation ---------------------------------------------------------------

def reconcile_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of both feeds against rows in the core sales fact."""
    wh, _ = batchwise_warehouse(spark, data_dir, with_mart=False)
    staged = sum(wh.staged(n).count() for n in FEEDS)
    core = wh.core_sales().count()
    return spark.createDataFrame([(staged, core, staged - core)],
                                 "staged_rows bigint, core_rows bigint, difference bigint")


def reconcile_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores, vendors, promotions and active items in core and mart (no -1)."""
    wh, _ = batchwise_warehouse(spark, data_dir)
    pairs = [("stores", "stores", "store_id", "store_surr_id"),
             ("vendors", "vendors", "vendor_id", "vendor_surr_id"),
             ("promotions", "promotions", "promo_id", "promo_surr_id"),
             ("items", "items", "item_id", "item_surr_id")]
    parts = []
    for name, entity, ck, mk in pairs:
        core = wh.core_table(entity).filter(F.col(ck) > 0)
        mart = wh.mart_table(entity).filter(F.col(mk) > 0)
        if entity == "items":
            core = core.filter(F.col("ta_is_active") == "Y")
            mart = mart.filter(F.col("ta_is_active") == "Y")
        parts.append((name, core.count(), mart.count()))
    return spark.createDataFrame([(n, c, m, c - m) for n, c, m in parts],
                                 "entity string, core_count bigint, mart_count bigint, difference bigint")


def reconcile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and bottles per sale date and in total, core against mart."""
    wh, _ = batchwise_warehouse(spark, data_dir)
    dates = wh.core_table("dates").select("date_id", F.col("date_dt").alias("sale_date"))
    core = (wh.core_sales().join(dates, "date_id", "left").groupBy("sale_date")
            .agg(F.sum("sale_dollars").alias("cr"), F.sum("bottles_sold").cast("long").alias("core_bottles")))
    mart = (wh.mart_fact().groupBy(F.col("event_dt").alias("sale_date"))
            .agg(F.sum("fct_sale_amt_usd").alias("mr"), F.sum("fct_bottles_sold_qty").cast("long").alias("mart_bottles")))
    per_day = core.join(mart, "sale_date", "full")
    total = per_day.agg(F.sum("cr").alias("cr"), F.sum("core_bottles").alias("core_bottles"),
                        F.sum("mr").alias("mr"), F.sum("mart_bottles").alias("mart_bottles")) \
        .withColumn("sale_date", F.lit(None).cast("date"))
    money = "decimal(20,2)"
    both = per_day.unionByName(total)
    return both.select(
        "sale_date", F.round(F.coalesce("cr", F.lit(0)), 2).cast(money).alias("core_revenue"),
        F.round(F.coalesce("mr", F.lit(0)), 2).cast(money).alias("mart_revenue"),
        F.coalesce("core_bottles", F.lit(0)).cast("long").alias("core_bottles"),
        F.coalesce("mart_bottles", F.lit(0)).cast("long").alias("mart_bottles")) \
        .withColumn("revenue_diff", (F.col("core_revenue") - F.col("mart_revenue")).cast(money)) \
        .withColumn("bottles_diff", F.col("core_bottles") - F.col("mart_bottles"))


def reconcile_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged natural keys per (feed, entity) against those loaded."""
    wh, _ = batchwise_warehouse(spark, data_dir, with_mart=False)
    km = wh.keymap()
    stores = wh.core_table("stores").filter(F.col("store_id") > 0).select(F.col("store_id").cast("int").alias("_sid"))
    loaded_store_ids = km.join(stores, km["store_id"] == stores["_sid"], "left_semi")
    parts = []
    for name, spec in FEEDS.items():
        st = wh.staged(name)
        sys_ = spec.source_system
        keys = {
            "dates": (st.select(parse_date(F.col("date")).alias("k")),
                      wh.core_table("dates").filter(F.col("date_id") > 0).select(F.col("date_dt").alias("k"))),
            "stores": (st.select(strict_int(F.col("store_id")).alias("k")),
                       loaded_store_ids.filter(F.col("source_system") == sys_).select(F.col("store_src_id").alias("k"))),
            "vendors": (st.select(F.trim("vendor_id").alias("k")),
                        wh.core_table("vendors").filter(F.col("vendor_id") > 0).select(F.col("vendor_src_id").alias("k"))),
            "categories": (st.select(F.trim("category_id").alias("k")),
                           wh.core_table("categories").filter((F.col("category_id") > 0)
                                                              & (F.col("ta_source_system") == sys_))
                           .select(F.col("category_src_id").alias("k"))),
            "promotions": (st.select(F.trim("promo_id").alias("k")),
                           wh.core_table("promotions").filter(F.col("promo_id") > 0)
                           .select(F.col("promo_src_id").alias("k"))),
            "items": (st.select(F.trim("item_id").alias("k")),
                      wh.core_table("items").filter((F.col("item_id") > 0) & (F.col("ta_source_system") == sys_))
                      .select(F.col("item_src_id").alias("k"))),
        }
        if name == "offline":
            keys.update({
                "counties": (st.select(F.trim("county_id").alias("k")).filter(F.col("k") != ""),
                             wh.core_table("counties").filter(F.col("county_id") > 0)
                             .select(F.col("county_src_id").alias("k"))),
                "cities": (st.select(F.trim("city_id").alias("k")),
                           wh.core_table("cities").filter(F.col("city_id") > 0).select(F.col("city_src_id").alias("k"))),
                "streets": (st.filter(F.col("address").isNotNull()).select(street_name(F.col("address")).alias("k"))
                            .filter(F.col("k") != UNKNOWN_TEXT),
                            wh.core_table("streets").filter(F.col("street_id") > 0)
                            .select(F.col("street_src_id").alias("k"))),
                "addresses": (st.select(F.col("address").alias("k")),
                              wh.core_table("addresses").filter(F.col("address_id") > 0)
                              .select(F.col("address_src_id").alias("k"))),
            })
        for entity, (src, loaded) in keys.items():
            distinct = src.filter(F.col("k").isNotNull()).distinct()
            hit = distinct.join(loaded.distinct(), "k", "left_semi")
            flagged = distinct.join(hit.withColumn("_hit", F.lit(1)), "k", "left")
            counts = flagged.agg(F.count(F.lit(1)).alias("s"), F.count("_hit").alias("l")).first()
            parts.append((name, entity, counts["s"], counts["l"], counts["s"] - counts["l"]))
    return spark.createDataFrame(parts, "source string, entity string, source_count bigint, "
                                        "loaded_count bigint, difference bigint")


# --- reports from staged rows ----------------------------------------------------

def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as staging would keep them (no writes), in one shape."""
    feeds = read_feeds(spark, data_dir)
    staged = {n: new_staged_rows(None, df, FEEDS[n]) for n, df in feeds.items()}
    return C.sales_rows(staged)


def sales_by_year_quarter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottles, revenue and profit by year, quarter and category, both channels.

    Rows are the staged rows of both feeds; amounts drop thousands commas and
    count 0 when missing or ``#VALUE!``; profit uses each row's bottle cost.
    Sums are exact decimals.
    """
    rows = staged_rows(spark, data_dir).select(
        parse_date(F.col("date")).alias("d"),
        F.coalesce(F.trim("category_name"), F.lit(UNKNOWN_TEXT)).alias("category_name"),
        strict_int(F.col("bottles_sold")).alias("b"),
        parse_amount(F.col("sale_dollars"), 15, 3).alias("amt"),
        parse_amount(F.col("state_bottle_cost"), 10, 2).alias("cost"))
    money = "decimal(20,3)"
    return rows.groupBy(F.year("d").alias("year"), F.quarter("d").alias("quarter"), "category_name").agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bottles"),
        F.sum("amt").cast(money).alias("revenue"),
        F.sum(F.col("amt") - F.col("cost") * F.coalesce("b", F.lit(0))).cast(money).alias("profit"))


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline bottles, revenue and active stores by year, county and city, with subtotals.

    A city's county is the greatest one that any row of the feed gives it. Sales
    are summed per store and city first, so the levels are made from few rows
    and a store still counts once at each.
    """
    feed = read_feeds(spark, data_dir)["offline"]
    unknown = F.lit(UNKNOWN_TEXT)
    county = feed.groupBy(F.trim("city_id").alias("city_id")).agg(F.max(F.trim("county_id")).alias("county_id")).filter("city_id is not null")
    sales = new_staged_rows(None, feed, FEEDS["offline"]).groupBy(
        F.coalesce(F.year(parse_date(F.col("date"))), F.lit(-1)).alias("year"), F.trim("city_id").alias("city_id"), F.trim("store_id").alias("store")).agg(
        F.coalesce(F.sum(strict_int(F.col("bottles_sold"))), F.lit(0)).alias("bottles"), F.sum(parse_amount(F.col("sale_dollars"), 15, 3)).alias("revenue"))
    placed = sales.join(county, "city_id", "left").withColumns({c: F.coalesce(c, unknown) for c in ("county_id", "city_id")})
    # The grouping id has a bit for each column that a level sums over.
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "city", 1, "county", 3, "year", 7, "total")]), F.grouping_id().cast("int"))
    return placed.rollup("year", "county_id", "city_id").agg(
        level.alias("level"), F.sum("bottles").cast("long").alias("bottles"), F.sum("revenue").cast("decimal(20,3)").alias("revenue"),
        F.count_distinct("store").alias("stores")).select("level", "year", "county_id", "city_id", "bottles", "revenue", "stores")


def top_stores_by_revenue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` conformed stores (same name after trim and upper-casing)
    with the highest revenue over the staged rows of both feeds."""
    rows = staged_rows(spark, data_dir).select(
        F.upper(F.trim("store_name")).alias("store_name"), parse_amount(F.col("sale_dollars"), 15, 3).alias("amt"))
    per = rows.groupBy("store_name").agg(F.sum("amt").cast("decimal(20,2)").alias("revenue"),
                                         F.count(F.lit(1)).alias("rows"))
    return top_k(per, [F.desc("revenue"), F.asc("store_name")], k).select("rank", "store_name", "revenue", "rows")


def _staged_sql(feed: str, columns: list[str]) -> str:
    """DuckDB form of staging: distinct rows per file, then the first file
    (by file date, then name) of each seven-value key keeps its rows."""
    cols = ", ".join(columns)
    return f"""(SELECT * FROM (
      SELECT *, dense_rank() OVER (PARTITION BY date, store_id, item_id, vendor_id, promo_id, bottles_sold,
                                   sale_dollars ORDER BY fd, feed_file) AS _r
      FROM (SELECT DISTINCT {cols}, feed_file,
                   strptime(regexp_extract(feed_file, '(\\d{{8}})', 1), '%Y%m%d') AS fd FROM {feed}))
    WHERE _r = 1)"""


def _amount_sql(col: str, dec: str) -> str:
    return (f"coalesce(CAST(CASE WHEN trim({col}) IN ('', '#VALUE!') THEN NULL "
            f"ELSE replace(trim({col}), ',', '') END AS {dec}), 0)")


_STAGED_COLUMNS = ("date, category_name, bottles_sold, sale_dollars, volume_sold_liters, state_bottle_cost, "
                   "store_name, item_id, promo_id, feed_file")
_STAGED_BOTH = f"""(
  SELECT {_STAGED_COLUMNS}
  FROM {_staged_sql('offline_feed', FEEDS['offline'].names)}
  UNION ALL
  SELECT {_STAGED_COLUMNS}
  FROM {_staged_sql('online_feed', FEEDS['online'].names)})"""

SALES_BY_GEOGRAPHY_SQL = f"""
WITH county AS (SELECT trim(city_id) AS city, max(trim(county_id)) AS county FROM offline_feed WHERE city_id IS NOT NULL GROUP BY 1),
s AS (SELECT coalesce(year(TRY_CAST(trim(date) AS DATE)), -1) AS year, coalesce(county, 'n.a.') AS county_id, coalesce(trim(city_id), 'n.a.') AS city_id,
             trim(store_id) AS store, coalesce(CAST(trim(bottles_sold) AS INTEGER), 0) AS b, {_amount_sql('sale_dollars', 'DECIMAL(15,3)')} AS a
      FROM {_staged_sql('offline_feed', FEEDS['offline'].names)} LEFT JOIN county ON trim(city_id) = city)
SELECT CASE GROUPING(year, county_id, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       CAST(year AS INTEGER) AS year, county_id, city_id, CAST(sum(b) AS BIGINT) AS bottles, CAST(sum(a) AS DECIMAL(20,3)) AS revenue,
       count(DISTINCT store) AS stores
FROM s GROUP BY ROLLUP (year, county_id, city_id)
"""

DAILY_ITEM_SALES_SQL = f"""
SELECT coalesce(TRY_CAST(trim(date) AS DATE), DATE '1900-01-01') AS event_dt, coalesce(trim(item_id), 'n.a.') AS item_src_id,
       coalesce(trim(promo_id), 'n.a.') AS promo_src_id, CAST(coalesce(sum(CAST(trim(bottles_sold) AS INTEGER)), 0) AS BIGINT) AS bottles_sold,
       CAST(sum({_amount_sql('sale_dollars', 'DECIMAL(15,3)')}) AS DECIMAL(20,3)) AS sale_amt_usd,
       CAST(sum({_amount_sql('volume_sold_liters', 'DECIMAL(12,3)')}) AS DECIMAL(20,3)) AS volume_sold_ltr
FROM {_STAGED_BOTH} GROUP BY 1, 2, 3
"""

FACT_MONTH_REWRITES_SQL = f"""
WITH per_file AS (
  SELECT feed_file AS batch, regexp_extract(feed_file, '[0-9]{{8}}') AS day, coalesce(date_trunc('month', TRY_CAST(trim(date) AS DATE)), DATE '1900-01-01') AS sale_month,
         count(*) AS n, coalesce(sum(CAST(trim(bottles_sold) AS INTEGER)), 0) AS b, sum({_amount_sql('sale_dollars', 'DECIMAL(15,3)')}) AS a
  FROM {_STAGED_BOTH} GROUP BY 1, 2, 3)
SELECT batch, CAST(sale_month AS DATE) AS sale_month, CAST(n AS BIGINT) AS new_sales,
       CAST(sum(b) OVER w - b AS BIGINT) AS bottles_before, CAST(sum(b) OVER w AS BIGINT) AS bottles_after,
       CAST(sum(a) OVER w - a AS DECIMAL(20,3)) AS amount_before, CAST(sum(a) OVER w AS DECIMAL(20,3)) AS amount_after
FROM per_file WINDOW w AS (PARTITION BY sale_month ORDER BY day, batch ROWS UNBOUNDED PRECEDING)
"""

SALES_BY_YEAR_QUARTER_CATEGORY_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, category_name,
       CAST(coalesce(sum(b), 0) AS BIGINT) AS bottles, CAST(sum(amt) AS DECIMAL(20,3)) AS revenue,
       CAST(sum(amt - cost * coalesce(b, 0)) AS DECIMAL(20,3)) AS profit
FROM (SELECT CAST(trim(date) AS DATE) AS d, coalesce(trim(category_name), 'n.a.') AS category_name,
             CAST(trim(bottles_sold) AS INTEGER) AS b,
             {_amount_sql('sale_dollars', 'DECIMAL(15,3)')} AS amt,
             {_amount_sql('state_bottle_cost', 'DECIMAL(10,2)')} AS cost
      FROM {_STAGED_BOTH})
GROUP BY 1, 2, 3
"""

TOP_STORES_BY_REVENUE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, store_name) AS INTEGER) AS rank, store_name, revenue, rows
  FROM (SELECT upper(trim(store_name)) AS store_name,
               CAST(sum({_amount_sql('sale_dollars', 'DECIMAL(15,3)')}) AS DECIMAL(20,2)) AS revenue,
               count(*) AS rows
        FROM {_STAGED_BOTH} GROUP BY 1))
WHERE rank <= 20
"""


# --- integrity of the loaded layers -----------------------------------------

# (table, key columns) that must identify one row.
UNIQUE_KEYS = [
    ("core.dates", ["date_id"]), ("core.dates", ["date_dt"]), ("core.counties", ["county_id"]),
    ("core.cities", ["city_id"]), ("core.streets", ["street_id"]), ("core.addresses", ["address_id"]),
    ("core.stores", ["store_id"]), ("core.vendors", ["vendor_id"]), ("core.categories", ["category_id"]),
    ("core.promotions", ["promo_id"]), ("core.items", ["item_id"]),
    ("core.items", ["ta_source_system", "item_src_id", "ta_start_dt"]),
    ("core.keymap", ["source_system", "store_src_id"]),
    ("mart.calendar", ["date_id"]), ("mart.vendors", ["vendor_surr_id"]),
    ("mart.promotions", ["promo_surr_id"]), ("mart.stores", ["store_surr_id"]),
    ("mart.items", ["item_surr_id"]), ("mart.fact", list(M.FACT_KEY)),
]
# (child table, child column, parent table, parent column).
REFERENCES = [
    ("core.cities", "county_id", "core.counties", "county_id"),
    ("core.addresses", "street_id", "core.streets", "street_id"),
    ("core.addresses", "city_id", "core.cities", "city_id"),
    ("core.stores", "address_id", "core.addresses", "address_id"),
    ("core.items", "category_id", "core.categories", "category_id"),
    ("core.items", "vendor_id", "core.vendors", "vendor_id"),
    ("core.sales", "date_id", "core.dates", "date_id"),
    ("core.sales", "store_id", "core.stores", "store_id"),
    ("core.sales", "item_id", "core.items", "item_id"),
    ("core.sales", "promo_id", "core.promotions", "promo_id"),
    ("mart.fact", "date_id", "mart.calendar", "date_id"),
    ("mart.fact", "store_surr_id", "mart.stores", "store_surr_id"),
    ("mart.fact", "vendor_surr_id", "mart.vendors", "vendor_surr_id"),
    ("mart.fact", "item_surr_id", "mart.items", "item_surr_id"),
    ("mart.fact", "promo_surr_id", "mart.promotions", "promo_surr_id"),
]


def _layer_table(wh: Warehouse, name: str) -> DataFrame:
    layer, entity = name.split(".")
    if name == "core.sales":
        return wh.core_sales()
    if name == "core.keymap":
        return wh.keymap()
    if name == "mart.fact":
        return wh.mart_fact()
    return wh.core_table(entity) if layer == "core" else wh.mart_table(entity)


def integrity_checks(wh: Warehouse) -> DataFrame:
    """Key and reference violations of a loaded warehouse, one row per check.

    ``unique`` counts key values held by more than one row; ``reference``
    counts child rows whose (non-null) key has no parent row. Every check is
    a grouped count or an anti join followed by a one-row count, and all of
    them run as one job.
    """
    spark = wh.spark
    parts = []
    for table, keys in UNIQUE_KEYS:
        dup = check_unique(_layer_table(wh, table), keys)
        parts.append(dup.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
            F.lit(",".join(keys)).alias("columns"), F.lit(None).cast("string").alias("parent_table"),
            "violations"))
    for child, ccol, parent, pcol in REFERENCES:
        orphans = check_references(_layer_table(wh, child).select(ccol), _layer_table(wh, parent), ccol, pcol)
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit("reference").alias("check_name"),
            F.lit(ccol).alias("columns"), F.lit(parent).alias("parent_table"), "violations"))
    return reduce(DataFrame.unionByName, parts).withColumn("violations", F.col("violations").cast("long"))


def warehouse_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique keys and references of the core and mart tables after the
    batch-by-batch load of both feeds; every count should be 0."""
    wh, _ = batchwise_warehouse(spark, data_dir)
    return integrity_checks(wh)
