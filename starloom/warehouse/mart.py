"""Mart (star schema) layer: calendar, type-1 dimensions, item history, fact.

A mart dimension's natural key is the core surrogate key as text. Type-1
dimensions insert new keys and overwrite changed attributes in place (a new
table version); the item dimension mirrors core item versions; the daily
fact is rebuilt only for months that received new core sales, and only
months whose totals actually changed are rewritten.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import (OPEN_END_DATE, UNKNOWN_DATE, date_key, date_parts, day_name,
                                      is_weekend, month_start)
from starloom.functions.text import UNKNOWN_TEXT
from starloom.operators.analysis import changed
from starloom.operators.ordinal import assign_keys
from starloom.sources.tables import constant_row

MANUAL = "MANUAL"
CORE_SYSTEM = "core"
MART_STEPS = ["calendar", "vendors", "promotions", "stores", "items", "fact"]

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
PRICE = T.DecimalType(10, 2)
LINEAGE = [("ta_insert_dt", D), ("ta_update_dt", D), ("ta_source_system", S), ("ta_source_entity", S)]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "calendar": _schema([("date_id", L), ("date_dt", D), ("day", I), ("day_of_week", S), ("is_weekend", B),
                         ("month", I), ("quarter", I), ("year", I)]),
    "vendors": _schema([("vendor_surr_id", L), ("vendor_src_id", S), ("vendor_name", S)] + LINEAGE),
    "promotions": _schema([("promo_surr_id", L), ("promo_src_id", S), ("promo_name", S), ("discount_pct", I)]
                          + LINEAGE),
    "stores": _schema([("store_surr_id", L), ("store_src_id", S), ("store_name", S), ("store_type", S),
                       ("house_number", I), ("city_name", S), ("zip_code", S), ("county_name", S)] + LINEAGE),
    "items": _schema([("item_surr_id", L), ("item_src_id", S), ("item_name", S), ("pack", I),
                      ("bottle_volume_ml", I), ("state_bottle_retail", PRICE), ("state_bottle_cost", PRICE),
                      ("item_category_id", L), ("item_category_name", S), ("ta_start_dt", D), ("ta_end_dt", D),
                      ("ta_is_active", S), ("ta_insert_dt", D), ("ta_source_system", S), ("ta_source_entity", S)]),
}
FACT_COLUMNS = ["event_dt", "date_id", "store_surr_id", "vendor_surr_id", "item_surr_id", "promo_surr_id",
                "fct_bottles_sold_qty", "fct_sale_amt_usd", "fct_volume_sold_ltr", "fct_profit_amt_usd",
                "ta_insert_dt"]
FACT_KEY = ["event_dt", "store_surr_id", "vendor_surr_id", "item_surr_id", "promo_surr_id"]


def unknown_member(spark: SparkSession, entity: str) -> DataFrame:
    values = []
    for f in SCHEMAS[entity].fields:
        if f.name == "ta_end_dt":
            values.append(OPEN_END_DATE)
        elif f.name == "ta_is_active":
            values.append("Y")
        elif f.name in ("ta_source_system", "ta_source_entity"):
            values.append(MANUAL)
        elif isinstance(f.dataType, T.StringType):
            values.append(UNKNOWN_TEXT)
        elif isinstance(f.dataType, T.DateType):
            values.append(UNKNOWN_DATE)
        elif isinstance(f.dataType, T.BooleanType):
            values.append(False)
        elif isinstance(f.dataType, T.DecimalType):
            values.append(None)
        else:
            values.append(-1)
    return constant_row(spark, values, SCHEMAS[entity])


def seeded(spark: SparkSession, entity: str, existing: DataFrame | None) -> DataFrame:
    key = SCHEMAS[entity].fields[0].name
    seed = unknown_member(spark, entity)
    if existing is None:
        return seed
    return existing.unionByName(seed.join(existing.select(key), key, "left_anti"))


# --- calendar --------------------------------------------------------------

def calendar_days(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = spark.range(0, (end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_dt"))
    parts = date_parts(F.col("date_dt"))
    return days.select(date_key(F.col("date_dt")).alias("date_id"), "date_dt", parts["day"].alias("day"),
                       day_name(F.col("date_dt")).alias("day_of_week"), is_weekend(F.col("date_dt")).alias("is_weekend"),
                       parts["month"].alias("month"), parts["quarter"].alias("quarter"), parts["year"].alias("year"))


def load_calendar(existing: DataFrame, spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Days of the range missing from the calendar."""
    return calendar_days(spark, start, end).join(existing.select("date_dt"), "date_dt", "left_anti") \
        .select(*[f.name for f in SCHEMAS["calendar"].fields])


# --- type-1 dimensions -----------------------------------------------------

def scd1_upsert(existing: DataFrame, source: DataFrame, key: str, natural: str, attrs: list[str],
                as_of: dt.date, entity: str, lineage: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """Insert new natural keys; overwrite attributes that differ (null-safe).

    Keys and insert dates never change and nothing is deleted. Returns the
    existing rows after updates (with a ``_chg`` flag on overwritten rows)
    and the inserted rows.
    """
    cols = [f.name for f in SCHEMAS[entity].fields]
    src = source.select(F.col(natural).alias("_nat"), *[F.col(a).alias(f"_n_{a}") for a in attrs],
                        F.lit(True).alias("_in_src"))
    joined = existing.join(src, existing[natural] == src["_nat"], "left")
    chg = (F.coalesce(F.col("_in_src"), F.lit(False)) & (F.col(key) > 0)
           & changed([F.col(a) for a in attrs], [F.col(f"_n_{a}") for a in attrs]))
    flagged = joined.withColumn("_chg", chg)
    updated = flagged.select(*[
        F.when(F.col("_chg"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in attrs
        else F.when(F.col("_chg"), F.lit(as_of)).otherwise(F.col(c)).alias(c) if c == "ta_update_dt"
        else F.col(c) for c in cols], "_chg")
    new = source.join(existing.select(natural), natural, "left_anti")
    keyed = assign_keys(new, existing.filter(F.col(key) > 0).select(key), key, [F.col(natural)])
    fill = {"ta_insert_dt": F.lit(as_of), "ta_update_dt": F.lit(as_of),
            "ta_source_system": F.lit(lineage[0]), "ta_source_entity": F.lit(lineage[1])}
    inserted = keyed.select(*[fill[c].alias(c) if c in fill else F.col(c) for c in cols])
    return updated, inserted


def vendor_source(core_vendors: DataFrame) -> DataFrame:
    return core_vendors.filter(F.col("vendor_id") > 0).select(
        F.col("vendor_id").cast("string").alias("vendor_src_id"), "vendor_name")


def promotion_source(core_promotions: DataFrame) -> DataFrame:
    return core_promotions.filter(F.col("promo_id") > 0).select(
        F.col("promo_id").cast("string").alias("promo_src_id"), "promo_name",
        F.coalesce("discount_pct", F.lit(-1)).alias("discount_pct"))


def store_source(stores: DataFrame, addresses: DataFrame, cities: DataFrame, counties: DataFrame) -> DataFrame:
    """Stores flattened with their address, city and county (street dropped)."""
    a = addresses.filter(F.col("address_id") > 0).select(
        F.col("address_id").alias("_a"), "house_number", F.col("city_id").alias("_city"))
    c = cities.filter(F.col("city_id") > 0).select(
        F.col("city_id").alias("_c"), "city_name", "zip_code", F.col("county_id").alias("_county"))
    k = counties.filter(F.col("county_id") > 0).select(F.col("county_id").alias("_k"), "county_name")
    s = stores.filter(F.col("store_id") > 0)
    flat = (s.join(a, s["address_id"] == a["_a"], "left")
            .join(c, F.col("_city") == c["_c"], "left")
            .join(k, F.col("_county") == k["_k"], "left"))
    return flat.select(
        F.col("store_id").cast("string").alias("store_src_id"), "store_name", "store_type",
        F.coalesce("house_number", F.lit(-1)).alias("house_number"),
        F.coalesce("city_name", F.lit(UNKNOWN_TEXT)).alias("city_name"),
        F.coalesce("zip_code", F.lit(UNKNOWN_TEXT)).alias("zip_code"),
        F.coalesce("county_name", F.lit(UNKNOWN_TEXT)).alias("county_name"))


# --- item versions -----------------------------------------------------------

def mirror_items(existing: DataFrame, core_items: DataFrame, categories: DataFrame,
                 as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Mirror core item versions: close mart rows whose core version closed
    (core end date, flag ``N``, insert date kept) and add missing versions.

    Returns the existing rows after closing (``_chg`` marks closed rows) and
    the inserted rows.
    """
    cols = [f.name for f in SCHEMAS["items"].fields]
    cat = categories.filter(F.col("category_id") > 0).select(
        F.col("category_id").alias("_cat"), F.col("category_name").alias("item_category_name"))
    core = core_items.filter(F.col("item_id") > 0)
    src = (core.join(cat, core["category_id"] == cat["_cat"], "left")
           .select(F.col("item_id").cast("string").alias("item_src_id"), "item_name", "pack", "bottle_volume_ml",
                   "state_bottle_retail", "state_bottle_cost", F.col("category_id").alias("item_category_id"),
                   F.coalesce("item_category_name", F.lit(UNKNOWN_TEXT)).alias("item_category_name"),
                   "ta_start_dt", "ta_end_dt", "ta_is_active"))
    state = src.select(F.col("item_src_id").alias("_nat"), F.col("ta_end_dt").alias("_end"),
                       F.col("ta_is_active").alias("_act"))
    joined = existing.join(state, existing["item_src_id"] == state["_nat"], "left")
    chg = (F.col("item_surr_id") > 0) & (F.col("ta_is_active") == "Y") & F.coalesce(F.col("_act") == "N", F.lit(False))
    flagged = joined.withColumn("_chg", chg)
    updated = flagged.select(*[
        F.when(F.col("_chg"), F.col("_end")).otherwise(F.col(c)).alias(c) if c == "ta_end_dt"
        else F.when(F.col("_chg"), F.lit("N")).otherwise(F.col(c)).alias(c) if c == "ta_is_active"
        else F.col(c) for c in cols], "_chg")
    new = src.join(existing.select("item_src_id"), "item_src_id", "left_anti")
    keyed = assign_keys(new, existing.filter(F.col("item_surr_id") > 0).select("item_surr_id"), "item_surr_id",
                        [F.col("item_src_id").cast("long")])
    fill = {"ta_insert_dt": F.lit(as_of), "ta_source_system": F.lit(CORE_SYSTEM),
            "ta_source_entity": F.lit("items")}
    inserted = keyed.select(*[fill[c].alias(c) if c in fill else F.col(c) for c in cols])
    return updated, inserted


# --- daily fact --------------------------------------------------------------

def fact_rows(sales: DataFrame, dates: DataFrame, core_items: DataFrame, mart_items: DataFrame,
              mart_vendors: DataFrame, mart_stores: DataFrame, mart_promotions: DataFrame,
              as_of: dt.date) -> DataFrame:
    """Daily totals per (sale date, store, item version's vendor, item
    version, promotion) with profit = amount - cost x bottles.

    The dimensions are first folded into small core-key -> mart-key maps,
    so the fact meets four equi-joins instead of ten.
    """
    # try_cast: the unknown members' keys are no numbers, and the filter may come after the cast.
    iv = core_items.filter(F.col("item_id") > 0).select(
        F.col("item_id").alias("_ci"), F.col("vendor_id").alias("_cv"), F.col("state_bottle_cost").alias("_cost"))
    mi = mart_items.filter(F.col("item_surr_id") > 0).select(
        F.col("item_src_id").try_cast("long").alias("_ci2"), "item_surr_id")
    mv = mart_vendors.filter(F.col("vendor_surr_id") > 0).select(
        F.col("vendor_src_id").try_cast("long").alias("_cv2"), "vendor_surr_id")
    item_map = (iv.join(mi, iv["_ci"] == mi["_ci2"], "left").join(mv, F.col("_cv") == mv["_cv2"], "left")
                .select("_ci", "_cost", F.coalesce("item_surr_id", F.lit(-1).cast("long")).alias("item_surr_id"),
                        F.coalesce("vendor_surr_id", F.lit(-1).cast("long")).alias("vendor_surr_id")))
    store_map = mart_stores.filter(F.col("store_surr_id") > 0).select(
        F.col("store_src_id").try_cast("long").alias("_cs"), "store_surr_id")
    promo_map = mart_promotions.filter(F.col("promo_surr_id") > 0).select(
        F.col("promo_src_id").try_cast("long").alias("_cp"), "promo_surr_id")
    date_map = dates.filter(F.col("date_id") > 0).select(F.col("date_id").alias("_cd"),
                                                          F.col("date_dt").alias("event_dt"))
    f = (sales.join(date_map, sales["date_id"] == date_map["_cd"], "left")
         .join(item_map, sales["item_id"] == item_map["_ci"], "left")
         .join(store_map, sales["store_id"] == store_map["_cs"], "left")
         .join(promo_map, sales["promo_id"] == promo_map["_cp"], "left"))
    neg = F.lit(-1).cast("long")
    f = f.select(F.coalesce("event_dt", F.lit(UNKNOWN_DATE)).alias("event_dt"),
                 F.coalesce("store_surr_id", neg).alias("store_surr_id"),
                 F.coalesce("vendor_surr_id", neg).alias("vendor_surr_id"),
                 F.coalesce("item_surr_id", neg).alias("item_surr_id"),
                 F.coalesce("promo_surr_id", neg).alias("promo_surr_id"),
                 F.coalesce("bottles_sold", F.lit(0)).alias("bottles_sold"), "sale_dollars", "volume_sold_liters",
                 (F.col("sale_dollars") - F.coalesce("_cost", F.lit(0)) * F.coalesce("bottles_sold", F.lit(0))).alias("_profit"))
    agg = f.groupBy(*FACT_KEY).agg(
        F.sum("bottles_sold").cast("int").alias("fct_bottles_sold_qty"),
        F.sum("sale_dollars").cast("decimal(15,3)").alias("fct_sale_amt_usd"),
        F.sum("volume_sold_liters").cast("decimal(12,3)").alias("fct_volume_sold_ltr"),
        F.sum("_profit").cast("decimal(15,3)").alias("fct_profit_amt_usd"))
    day = F.when(F.col("event_dt") == F.lit(UNKNOWN_DATE), neg).otherwise(date_key(F.col("event_dt")))
    return agg.select("event_dt", day.alias("date_id"), *FACT_KEY[1:],
                      "fct_bottles_sold_qty", "fct_sale_amt_usd", "fct_volume_sold_ltr", "fct_profit_amt_usd",
                      F.lit(as_of).alias("ta_insert_dt"), month_start(F.col("event_dt")).alias("sale_month"))


MEASURES = ["fct_bottles_sold_qty", "fct_sale_amt_usd", "fct_volume_sold_ltr", "fct_profit_amt_usd"]


def add_to_groups(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Fact groups after the totals of ``new`` sales are added to the stored ones.

    ``changed`` marks new groups and those whose totals change; the others keep
    their insert date.
    """
    adds = reduce(lambda a, b: a | b, [F.coalesce(F.col(m), F.lit(0)) != 0 for m in MEASURES])
    rows = new.select(*FACT_COLUMNS, "sale_month", F.lit(None).cast("date").alias("_since"), adds.alias("_adds"))
    if stored is not None:
        rows = rows.unionByName(stored.select(
            *FACT_COLUMNS, "sale_month", F.col("ta_insert_dt").alias("_since"), F.lit(False).alias("_adds")))
    types = {f.name: f.dataType for f in new.schema}
    total = rows.groupBy(*FACT_KEY, "date_id", "sale_month").agg(
        *[F.sum(m).cast(types[m]).alias(m) for m in MEASURES], F.max("ta_insert_dt").alias("_now"),
        F.max("_since").alias("_since"), F.bool_or("_adds").alias("_adds"))
    differs = F.col("_since").isNull() | F.col("_adds")
    return (total.withColumn("ta_insert_dt", F.when(differs, F.col("_now")).otherwise(F.col("_since")))
            .select(*FACT_COLUMNS, "sale_month", differs.alias("changed")))
