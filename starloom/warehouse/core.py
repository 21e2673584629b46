"""Core (normalized) layer: entities with surrogate keys, item history, sales.

Every loader takes staged rows of one or more *load batches*, numbered by
:func:`number_loads`, and returns what changes in its table. Rows carry ``load_as_of`` and ``load_batch``:
loading several delivered files at once puts each file in its own load
batch and gives the same tables as loading them one after the other. A
single load of everything uses one load batch for all rows.

Insert-only entities keep a row once written. A new natural key takes its
attributes from the first load batch that holds it; per-key choices are
made with aggregations (map-side combined), never with a window over a
whole key, so a key holding a third of all rows is still split across tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import OPEN_END_DATE, UNKNOWN_DATE, date_parts, month_start, parse_date, try_parse_date
from starloom.functions.text import UNKNOWN_TEXT, amount_text, house_number, parse_amount, street_name, strict_int
from starloom.operators.ordinal import assign_keys
from starloom.sources.feeds import FEEDS, OFFLINE, ONLINE
from starloom.sources.tables import constant_row

MANUAL = "MANUAL"
ALL_COLUMNS = [c for c, _ in OFFLINE.columns]

# Load steps of the core layer, in run order.
CORE_STEPS = ["dates", "counties", "categories", "vendors", "promotions", "streets",
              "cities", "addresses", "items", "stores", "sales"]

LINEAGE = [("ta_insert_dt", T.DateType()), ("ta_update_dt", T.DateType()),
           ("ta_source_system", T.StringType()), ("ta_source_entity", T.StringType())]


def _schema(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
PRICE = T.DecimalType(10, 2)

SCHEMAS = {
    "dates": _schema([("date_id", L), ("date_dt", D), ("day", I), ("month", I), ("quarter", I), ("year", I)]),
    "counties": _schema([("county_id", L), ("county_src_id", S), ("county_name", S)] + LINEAGE),
    "cities": _schema([("city_id", L), ("city_src_id", S), ("city_name", S), ("zip_code", S),
                       ("county_id", L)] + LINEAGE),
    "streets": _schema([("street_id", L), ("street_src_id", S)] + LINEAGE),
    "addresses": _schema([("address_id", L), ("address_src_id", S), ("house_number", I),
                          ("street_id", L), ("city_id", L)] + LINEAGE),
    "stores": _schema([("store_id", L), ("store_src_id", S), ("store_name", S), ("store_type", S),
                       ("address_id", L)] + LINEAGE),
    "vendors": _schema([("vendor_id", L), ("vendor_src_id", S), ("vendor_name", S)] + LINEAGE),
    "categories": _schema([("category_id", L), ("category_src_id", S), ("category_name", S)] + LINEAGE),
    "promotions": _schema([("promo_id", L), ("promo_src_id", S), ("promo_name", S), ("discount_pct", I)]
                          + LINEAGE),
    "items": _schema([("item_id", L), ("item_src_id", S), ("item_name", S), ("pack", I),
                      ("bottle_volume_ml", I), ("state_bottle_retail", PRICE), ("state_bottle_cost", PRICE),
                      ("category_id", L), ("vendor_id", L), ("ta_start_dt", D), ("ta_end_dt", D),
                      ("ta_is_active", S), ("ta_insert_dt", D), ("ta_source_system", S),
                      ("ta_source_entity", S)]),
}
SALES_COLUMNS = ["date_id", "store_id", "item_id", "promo_id", "bottles_sold", "sale_dollars",
                 "volume_sold_liters", "sale_month"]
KEYMAP_COLUMNS = ["store_id", "store_name", "store_src_id", "source_system", "source_table"]


def unknown_member(spark, entity: str) -> DataFrame:
    """The ``-1`` row: text ``n.a.``, numbers -1, dates 1900-01-01, source MANUAL."""
    schema = SCHEMAS[entity]
    values = []
    for f in schema.fields:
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
        elif isinstance(f.dataType, T.DecimalType):
            values.append(None)
        else:
            values.append(-1)
    return constant_row(spark, values, schema)


def seeded(spark, entity: str, existing: DataFrame | None) -> DataFrame:
    """The table with its unknown member present exactly once."""
    key = SCHEMAS[entity].fields[0].name
    seed = unknown_member(spark, entity)
    if existing is None:
        return seed
    return existing.unionByName(seed.join(existing.select(key), key, "left_anti"))


# --- unified staged rows ---------------------------------------------------

def sales_rows(staged: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Staged rows of both feeds in one shape, with load batch columns.

    ``as_of=None`` makes every delivered file its own load batch (dated by
    the file); a date makes all rows one load batch on that date.
    """
    parts = []
    for name, df in staged.items():
        spec = FEEDS[name]
        cols = [F.col(c) if c in spec.names else F.lit(None).cast("string").alias(c) for c in ALL_COLUMNS]
        parts.append(df.select(F.lit(name).alias("source"), F.lit(spec.source_system).alias("src_sys"),
                               F.lit(spec.source_entity).alias("src_ent"),
                               F.lit(0 if name == "offline" else 1).alias("src_rank"),
                               "batch", F.col("as_of").alias("file_date"), "row_key", *cols))
    rows = reduce(DataFrame.unionByName, parts)
    if as_of is None:
        return rows.withColumn("load_as_of", F.col("file_date")).withColumn("load_batch", F.col("batch"))
    return rows.withColumn("load_as_of", F.lit(as_of)).withColumn("load_batch", F.lit(""))


LOAD = ["load_as_of", "load_batch"]

# Places of loads and files, and ages in days, fit in so many bits each.
_PLACE_BITS, _AGE_BITS = 20, 22
_LAST_DAY = 2_932_896  # 9999-12-31


def number_loads(rows: DataFrame) -> tuple[DataFrame, list[tuple[dt.date, str]]]:
    """``rows`` with each load batch's place in load order for its name, and the batches' dates and names.

    ``file_place`` is the place of the row's file. Spark keeps the smallest
    number of a group in a hash table, but sorts all rows to find the smallest text.
    """
    found = rows.select(*LOAD, "file_date", "batch").distinct().collect()  # one row for each file
    day = lambda d: d or dt.date.min
    loads = sorted({(r["load_as_of"], r["load_batch"]) for r in found}, key=lambda x: (day(x[0]), x[1]))
    places = {load: i for i, load in enumerate(loads)}
    files = sorted(found, key=lambda r: (day(r["file_date"]), r["batch"]))
    numbers = rows.sparkSession.createDataFrame(
        [(r["batch"], places[r["load_as_of"], r["load_batch"]], i) for i, r in enumerate(files)], "batch string, load_batch int, file_place int")
    return rows.drop("load_batch").join(F.broadcast(numbers), "batch"), loads


def _combinations(r: DataFrame) -> DataFrame:
    """Each distinct combination of the other columns with the first load batch that has it.

    What a key's first load batch holds is all there: its values have no earlier one.
    """
    # Batches are numbered in order of their dates, so both minima are of the same one.
    return r.groupBy(*[c for c in r.columns if c not in LOAD]).agg(*[F.min(c).alias(c) for c in LOAD])


# Columns of the feeds that describe a sale's day and promotion, its place, and its goods.
_FEED = ["source", "src_rank", "src_sys", "src_ent"]
MEMBER_COLUMNS = {
    "days": ["date", "promo_id", "promo_name", "discount_pct"],
    "places": ["store_id", "store_name", "store_type", "address", "city_id", "city_name", "zip_code", "county_id", "county_name"],
    "goods": ["category_id", "category_name", "vendor_id", "vendor_name"],
}
# What each entity is made from; items and sales need all rows.
MEMBERS_OF = {"dates": "days", "promotions": "days", "counties": "places", "streets": "places", "cities": "places",
              "addresses": "places", "stores": "places", "categories": "goods", "vendors": "goods"}


def members(rows: DataFrame, kind: str) -> DataFrame:
    """The distinct values that numbered rows have in one of the ``MEMBER_COLUMNS``, each with its first load batch.

    They are far fewer than the rows, and give each entity made from them the
    same members. ``row_place`` is the smallest number of their rows in the
    order of load batch, latest sale date and latest delivered file.
    """
    age = F.coalesce(_LAST_DAY - F.unix_date(parse_date(F.col("date"))), F.lit((1 << _AGE_BITS) - 1)).cast("long")
    place = F.shiftleft(F.shiftleft(F.col("load_batch").cast("long"), _AGE_BITS) + age, _PLACE_BITS) - F.col("file_place")
    return rows.groupBy(*_FEED, *MEMBER_COLUMNS[kind]).agg(F.min(place).alias("row_place"), *[F.min(c).alias(c) for c in LOAD])


def first_unreadable_batch(rows: DataFrame) -> tuple[dt.date, str] | None:
    """Date and name of the first load batch with a value that the load can't read as its type."""
    amounts = {"sale_dollars": "decimal(15,3)", "volume_sold_liters": "decimal(12,3)",
               "state_bottle_retail": "decimal(10,2)", "state_bottle_cost": "decimal(10,2)"}
    readings = [(F.col("date"), try_parse_date(F.col("date")))]
    readings += [(F.col(c), F.trim(c).try_cast("int")) for c in ("store_id", "bottles_sold")]
    readings += [(amount_text(F.col(c)), amount_text(F.col(c)).try_cast(t)) for c, t in amounts.items()]
    unreadable = reduce(lambda a, b: a | b, [text.isNotNull() & value.isNull() for text, value in readings])
    first = rows.filter(unreadable).agg(F.min(F.struct(*LOAD)).alias("first")).first()["first"]
    return tuple(first) if first else None


def _first_load(per_load: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Per key, the attributes computed for its first load batch."""
    order = F.struct(*[F.col(c) for c in LOAD])
    picked = per_load.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in LOAD + attrs]), order).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in LOAD + attrs])


def _lineage(sys_col: Column, ent_col: Column) -> list[Column]:
    return [F.col("load_as_of").alias("ta_insert_dt"), F.col("load_as_of").alias("ta_update_dt"),
            sys_col.alias("ta_source_system"), ent_col.alias("ta_source_entity")]


def _insert(existing: DataFrame, candidates: DataFrame, natural: list[str], entity: str) -> DataFrame:
    """New members (natural key absent from ``existing``) with fresh keys.

    Keys follow (load batch, natural key), so a backlog gives the same keys
    as loading its batches in order.
    """
    key = SCHEMAS[entity].fields[0].name
    new = candidates.join(existing.select(*natural), natural, "left_anti")
    keyed = assign_keys(new, existing.filter(F.col(key) > 0), key,
                        [F.col("load_as_of"), F.col("load_batch"), *[F.col(c) for c in natural]])
    return keyed


def _lookup(df: DataFrame, dim: DataFrame, on: dict[str, str], key: str, out: str) -> DataFrame:
    """Natural key to surrogate key; -1 when there is no match."""
    right = dim.select(*[F.col(d).alias(f"_lk_{d}") for d in on.values()], F.col(key).alias(f"_lk_{out}"))
    cond = reduce(lambda a, b: a & b, [df[s] == right[f"_lk_{d}"] for s, d in on.items()])
    return (df.join(right, cond, "left")
            .withColumn(out, F.coalesce(F.col(f"_lk_{out}"), F.lit(-1).cast("long")))
            .drop(*[f"_lk_{d}" for d in on.values()], f"_lk_{out}"))


# --- entities --------------------------------------------------------------

def load_dates(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """New dates of both feeds with keys and their day, month, quarter and year."""
    d = _combinations(rows.select("date", *LOAD)).select(parse_date(F.col("date")).alias("date_dt"), *LOAD).filter(F.col("date_dt").isNotNull())
    cand = d.groupBy("date_dt").agg(F.min(F.struct(*LOAD)).alias("_l")).select("date_dt", "_l.*")
    new = _insert(existing, cand, ["date_dt"], "dates")
    parts = date_parts(F.col("date_dt"))
    return new.select("date_id", "date_dt", *[parts[p].alias(p) for p in ("day", "month", "quarter", "year")],
                      *LOAD)


def load_counties(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Counties of offline rows: greatest trimmed name per trimmed id."""
    off = rows.filter(F.col("source") == "offline").select(
        F.trim("county_id").alias("county_src_id"), F.trim("county_name").alias("n"), *LOAD)
    off = off.filter(F.col("county_src_id").isNotNull() & (F.col("county_src_id") != ""))
    per = _combinations(off).groupBy("county_src_id", *LOAD).agg(F.max("n").alias("county_name"))
    cand = _first_load(per, ["county_src_id"], ["county_name"])
    new = _insert(existing, cand, ["county_src_id"], "counties")
    return new.select("county_id", "county_src_id", F.coalesce("county_name", F.lit(UNKNOWN_TEXT))
                      .alias("county_name"), *_lineage(F.lit(OFFLINE.source_system),
                                                       F.lit(OFFLINE.source_entity)), *LOAD)


def load_categories(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Categories per (source, trimmed id): greatest trimmed name."""
    r = rows.select(F.col("src_sys").alias("ta_source_system"), "src_ent",
                    F.trim("category_id").alias("category_src_id"), F.trim("category_name").alias("n"), *LOAD)
    r = r.filter(F.col("category_src_id").isNotNull())
    per = _combinations(r).groupBy("ta_source_system", "src_ent", "category_src_id", *LOAD).agg(F.max("n").alias("category_name"))
    cand = _first_load(per, ["ta_source_system", "src_ent", "category_src_id"], ["category_name"])
    new = _insert(existing, cand, ["ta_source_system", "category_src_id"], "categories")
    return new.select("category_id", "category_src_id",
                      F.coalesce("category_name", F.lit(UNKNOWN_TEXT)).alias("category_name"),
                      *_lineage(F.col("ta_source_system"), F.col("src_ent")), *LOAD)


def load_vendors(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """One vendor per trimmed id over both feeds; offline wins, greatest name."""
    r = rows.select("src_rank", "src_sys", "src_ent", F.trim("vendor_id").alias("vendor_src_id"),
                    F.trim("vendor_name").alias("n"), *LOAD).filter(F.col("vendor_src_id").isNotNull())
    per_src = _combinations(r).groupBy("vendor_src_id", *LOAD, "src_rank", "src_sys", "src_ent").agg(
        F.max("n").alias("vendor_name"))
    per = per_src.groupBy("vendor_src_id", *LOAD).agg(
        F.min_by(F.struct("src_sys", "src_ent", "vendor_name"), F.col("src_rank")).alias("_w")) \
        .select("vendor_src_id", *LOAD, "_w.*")
    cand = _first_load(per, ["vendor_src_id"], ["src_sys", "src_ent", "vendor_name"])
    new = _insert(existing, cand, ["vendor_src_id"], "vendors")
    return new.select("vendor_id", "vendor_src_id", F.coalesce("vendor_name", F.lit(UNKNOWN_TEXT))
                      .alias("vendor_name"), *_lineage(F.col("src_sys"), F.col("src_ent")), *LOAD)


def _representative(r: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """Per key, of its first load batch: offline first, then the row with the
    latest sale date, then latest delivered file, then smallest attributes.

    ``row_place`` has load, date and file in one number. Its minimum per
    distinct combination of attributes is map-side combined, so a hot key never
    sits whole in one task, and only those few combinations are compared.
    """
    made = r.groupBy(*keys, "src_rank", "src_sys", "src_ent", *attrs).agg(F.min("row_place").alias("row_place"), *[F.min(c).alias(c) for c in LOAD])
    best = F.min(F.struct("load_batch", "src_rank", "row_place", *attrs, "src_sys", "src_ent", "load_as_of")).alias("_w")
    return made.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*LOAD, "src_sys", "src_ent", *attrs]])


def load_promotions(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """One promotion per trimmed id; offline wins; name and integer discount. ``rows`` are :func:`members`."""
    r = rows.select("src_rank", "src_sys", "src_ent", "row_place", *LOAD, F.trim("promo_id").alias("promo_src_id"),
                    F.trim("promo_name").alias("promo_name"),
                    F.trim("discount_pct").try_cast("int").alias("discount_pct"))
    r = r.filter(F.col("promo_src_id").isNotNull())
    cand = _representative(r, ["promo_src_id"], ["promo_name", "discount_pct"])
    new = _insert(existing, cand, ["promo_src_id"], "promotions")
    return new.select("promo_id", "promo_src_id", F.coalesce("promo_name", F.lit(UNKNOWN_TEXT)).alias("promo_name"),
                      F.coalesce("discount_pct", F.lit(-1)).alias("discount_pct"),
                      *_lineage(F.col("src_sys"), F.col("src_ent")), *LOAD)


def load_streets(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct street names parsed from offline addresses (``n.a.`` is the
    unknown member)."""
    r = _combinations(rows.filter((F.col("source") == "offline") & F.col("address").isNotNull()).select("address", *LOAD)).select(
        street_name(F.col("address")).alias("street_src_id"), *LOAD)
    cand = (r.filter(F.col("street_src_id") != UNKNOWN_TEXT).groupBy("street_src_id")
            .agg(F.min(F.struct(*LOAD)).alias("_l")).select("street_src_id", "_l.*"))
    new = _insert(existing, cand, ["street_src_id"], "streets")
    return new.select("street_id", "street_src_id",
                      *_lineage(F.lit(OFFLINE.source_system), F.lit(OFFLINE.source_entity)), *LOAD)


def load_cities(existing: DataFrame, rows: DataFrame, counties: DataFrame) -> DataFrame:
    """Cities per trimmed id: greatest name, zip and county id, separately."""
    r = rows.filter(F.col("source") == "offline").select(
        F.trim("city_id").alias("city_src_id"), F.trim("city_name").alias("n"),
        F.trim("zip_code").alias("z"), F.trim("county_id").alias("c"), *LOAD)
    r = r.filter(F.col("city_src_id").isNotNull())
    per = _combinations(r).groupBy("city_src_id", *LOAD).agg(F.max("n").alias("city_name"), F.max("z").alias("zip_code"),
                                              F.max("c").alias("county_src"))
    cand = _first_load(per, ["city_src_id"], ["city_name", "zip_code", "county_src"])
    new = _insert(existing, cand, ["city_src_id"], "cities")
    new = _lookup(new, counties.filter(F.col("county_id") > 0), {"county_src": "county_src_id"},
                  "county_id", "county_id")
    return new.select("city_id", "city_src_id", F.coalesce("city_name", F.lit(UNKNOWN_TEXT)).alias("city_name"),
                      F.coalesce("zip_code", F.lit(UNKNOWN_TEXT)).alias("zip_code"), "county_id",
                      *_lineage(F.lit(OFFLINE.source_system), F.lit(OFFLINE.source_entity)), *LOAD)


def load_addresses(existing: DataFrame, rows: DataFrame, streets: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per raw offline address: house number, street key, lowest city key."""
    r = rows.filter((F.col("source") == "offline") & F.col("address").isNotNull()).select(
        F.col("address").alias("address_src_id"), F.trim("city_id").alias("city_src"), *LOAD)
    r = _lookup(_combinations(r), cities.filter(F.col("city_id") > 0), {"city_src": "city_src_id"}, "city_id", "_city")
    per = r.groupBy("address_src_id", *LOAD).agg(
        F.min(F.when(F.col("_city") > 0, F.col("_city"))).alias("city_id"))
    cand = _first_load(per, ["address_src_id"], ["city_id"])
    new = _insert(existing, cand, ["address_src_id"], "addresses")
    new = new.withColumn("_street", street_name(F.col("address_src_id")))
    new = _lookup(new, streets, {"_street": "street_src_id"}, "street_id", "street_id")
    return new.select("address_id", "address_src_id", house_number(F.col("address_src_id")).alias("house_number"),
                      "street_id", F.coalesce("city_id", F.lit(-1).cast("long")).alias("city_id"),
                      *_lineage(F.lit(OFFLINE.source_system), F.lit(OFFLINE.source_entity)), *LOAD)


def update_keymap(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Cross-feed store key map after the load batches in ``rows``.

    One row per (source, integer store id) with its smallest trimmed name.
    Stores whose names are equal after trimming and upper-casing share a
    conformed id. Known names keep their id; new names get ids above the
    highest, in order of first load batch, then name. In one load of
    everything this is a dense ranking of the names from 1. Rows without a
    name map nothing.
    """
    r = rows.filter(F.col("store_id").isNotNull() & F.col("store_name").isNotNull()).select(
        F.col("src_sys").alias("source_system"), F.col("src_ent").alias("source_table"),
        strict_int(F.col("store_id")).alias("store_src_id"), F.trim("store_name").alias("n"), *LOAD)
    per = _combinations(r).groupBy("source_system", "source_table", "store_src_id", *LOAD).agg(F.min("n").alias("store_name"))
    cand = _first_load(per, ["source_system", "source_table", "store_src_id"], ["store_name"])
    if existing is not None:
        cand = cand.join(existing.select("source_system", "store_src_id"), ["source_system", "store_src_id"],
                         "left_anti")
    cand = cand.withColumn("_name", F.upper("store_name"))
    known = (existing.select(F.upper("store_name").alias("_name"), F.col("store_id").alias("_known"))
             .groupBy("_name").agg(F.min("_known").alias("_known"))) if existing is not None else None
    if known is not None:
        cand = cand.join(known, "_name", "left")
    else:
        cand = cand.withColumn("_known", F.lit(None).cast("int"))
    fresh_names = (cand.filter(F.col("_known").isNull()).groupBy("_name")
                   .agg(F.min(F.struct(*LOAD)).alias("_l")).select("_name", "_l.*"))
    base = existing.select(F.col("store_id").cast("long").alias("store_id")) if existing is not None else None
    fresh = assign_keys(fresh_names, base, "store_id",
                        [F.col("load_as_of"), F.col("load_batch"), F.col("_name")]) \
        .select("_name", F.col("store_id").alias("_fresh"))
    out = cand.join(fresh, "_name", "left").select(
        F.coalesce("_known", "_fresh").cast("int").alias("store_id"), "store_name",
        "store_src_id", "source_system", "source_table", *LOAD)
    return out


def load_stores(existing: DataFrame, rows: DataFrame, keymap: DataFrame, addresses: DataFrame) -> DataFrame:
    """One store per conformed id (which is also its key); offline wins. ``rows`` are :func:`members`."""
    r = rows.filter(F.col("store_id").isNotNull()).select(
        "src_rank", "src_sys", "src_ent", "row_place", *LOAD,
        strict_int(F.col("store_id")).alias("_sid"), F.trim("store_id").alias("store_src_id"),
        F.trim("store_name").alias("store_name"), F.col("store_type"),
        F.when(F.col("src_rank") == 0, F.col("address")).alias("address"))
    km = keymap.select(F.col("source_system").alias("_ks"), F.col("store_src_id").alias("_kid"),
                       F.col("store_id").cast("long").alias("conformed"))
    r = r.join(km, (r["src_sys"] == km["_ks"]) & (r["_sid"] == km["_kid"])).drop("_ks", "_kid")
    cand = _representative(r, ["conformed"], ["store_src_id", "store_name", "store_type", "address"]).withColumnRenamed("conformed", "store_id")
    new = cand.join(existing.select("store_id"), "store_id", "left_anti")
    new = _lookup(new, addresses.filter(F.col("address_id") > 0), {"address": "address_src_id"},
                  "address_id", "address_id")
    return new.select("store_id", "store_src_id", "store_name", "store_type", "address_id",
                      *_lineage(F.col("src_sys"), F.col("src_ent")), *LOAD)


ITEM_VALUES = ["item_name", "pack", "bottle_volume_ml", "state_bottle_retail", "state_bottle_cost", "category_id", "vendor_id"]
# Items of a load batch, with three short keys each.
_BROADCAST_ITEMS = 2_000_000


def _current_rows(rows: DataFrame) -> DataFrame:
    """Per item and load batch, the item values (``_row``) of the row with the latest sale date, then the smallest remaining text.

    Nearly always all rows of the latest date have the same values, and the
    remaining text, most of a row, decides nothing. It is read only for the others.
    """
    # Rows that are equal up to the last column used here give the same version; later columns decide nothing.
    text = [c for c in ALL_COLUMNS[:max(ALL_COLUMNS.index(c) for c in ITEM_VALUES) + 1] if c != "date"]
    # The latest date has the smallest number; rows without a date come last, but count.
    age = F.coalesce(-F.unix_date(parse_date(F.col("date"))), F.lit(2**31 - 1))
    keys = ["src_sys", "src_ent", "item_src_id", *LOAD]
    # Spark keeps the smallest number of a group in a hash table, but would sort all sales to find the smallest text.
    alike = rows.groupBy(*keys, *ITEM_VALUES).agg(F.min(age).alias("_age"))
    # An item has a row for each load batch, and rarely more.
    in_turn = Window.partitionBy("src_sys", "item_src_id").orderBy("load_batch", "_age")
    found = alike.withColumns({"_before": F.lag("load_batch").over(in_turn), "_after": F.lead(F.struct("load_batch", "_age")).over(in_turn)})
    values = lambda row: F.struct(*[F.col(f"{row}{c}").alias(c) for c in ITEM_VALUES]).alias("_row")
    found = found.filter("not _before <=> load_batch").select(
        *keys, values(""), (~F.col("_after").eqNullSafe(F.struct("load_batch", "_age"))).alias("_alike")).checkpoint()
    mixed = found.filter("not _alike").select("src_sys", "item_src_id", "load_batch")
    n = mixed.count()
    if not n:
        return found.drop("_alike")
    mixed = F.broadcast(mixed) if n <= _BROADCAST_ITEMS else mixed
    compared = rows.join(mixed, mixed.columns, "left_semi").groupBy(*keys).agg(F.min(F.struct(age.alias("_age"), *text)).alias("_row"))
    return found.filter("_alike").drop("_alike").unionByName(compared.select(*keys, values("_row.")))


def load_items(existing: DataFrame, rows: DataFrame, categories: DataFrame,
               vendors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-2 item history per (source, trimmed item id).

    Per load batch an item's current row is its row with the latest sale
    date, then the smallest remaining text. Along the load batches, a run
    of equal (retail, cost) is one version: it opens on the as-of date of
    the batch that starts it and closes the day before the next run starts.
    The open version of an item already loaded leads its sequence, so a
    backlog and batch-by-batch loading agree, and batches at or before the
    open version's start (already applied) change nothing.

    Returns (new versions, versions to close with their end date and the
    load batch that closes them). A new version that a later batch of the
    same run closes carries that batch in ``closed_by``.
    """
    cur = _current_rows(rows.filter(F.col("item_id").isNotNull()).withColumn("item_src_id", F.trim("item_id")))
    cur = cur.select(
        F.col("src_sys").alias("ta_source_system"), F.col("src_ent").alias("ta_source_entity"),
        "item_src_id", *LOAD,
        F.col("_row.item_name").alias("item_name"), F.trim("_row.pack").try_cast("int").alias("pack"),
        F.trim("_row.bottle_volume_ml").try_cast("int").alias("bottle_volume_ml"),
        parse_amount(F.col("_row.state_bottle_retail"), 10, 2, default=None).alias("state_bottle_retail"),
        parse_amount(F.col("_row.state_bottle_cost"), 10, 2, default=None).alias("state_bottle_cost"),
        F.trim("_row.category_id").alias("category_src"), F.trim("_row.vendor_id").alias("vendor_src"),
        F.lit(False).alias("_existing"), F.lit(None).cast("long").alias("item_id"))
    key = ["ta_source_system", "item_src_id"]
    active = existing.filter((F.col("ta_is_active") == "Y") & (F.col("item_id") > 0))
    # Skip load batches already reflected in the open version.
    cur = (cur.join(active.select(*key, F.col("ta_start_dt").alias("_open")), key, "left")
           .filter(F.col("_open").isNull() | (F.col("load_as_of") > F.col("_open"))).drop("_open"))
    lead_in = active.select(
        "ta_source_system", "ta_source_entity", "item_src_id", F.col("ta_start_dt").alias("load_as_of"),
        F.lit(None).alias("load_batch"), "item_name", "pack", "bottle_volume_ml", "state_bottle_retail",
        "state_bottle_cost", F.lit(None).cast("string").alias("category_src"),
        F.lit(None).cast("string").alias("vendor_src"), F.lit(True).alias("_existing"), "item_id")
    seq = cur.unionByName(lead_in)
    # One row per (item, load batch): each window holds at most the number
    # of batches, however many sale rows an item has.
    w = Window.partitionBy(*key).orderBy(F.desc("_existing"), "load_as_of", "load_batch")
    prev = F.lag(F.struct("state_bottle_retail", "state_bottle_cost")).over(w)
    starts = seq.withColumn("_prev", prev).filter(
        F.col("_prev").isNull()
        | ~(F.col("_prev.state_bottle_retail").eqNullSafe(F.col("state_bottle_retail"))
            & F.col("_prev.state_bottle_cost").eqNullSafe(F.col("state_bottle_cost"))))
    nxt = F.lead(F.struct("load_as_of", "load_batch")).over(
        Window.partitionBy(*key).orderBy(F.desc("_existing"), "load_as_of", "load_batch"))
    starts = starts.withColumn("_next", nxt).withColumn(
        "ta_end_dt", F.coalesce(F.date_sub(F.col("_next.load_as_of"), 1), F.lit(OPEN_END_DATE)))
    # Both results come from these few rows; without this each would go through all sales.
    starts = starts.checkpoint()
    closes = starts.filter(F.col("_existing") & F.col("_next").isNotNull()).select(
        "item_id", "ta_end_dt", F.col("_next.load_as_of").alias("load_as_of"),
        F.col("_next.load_batch").alias("load_batch"))
    opened = starts.filter(~F.col("_existing"))
    opened = _lookup(opened, categories.filter(F.col("category_id") > 0),
                     {"ta_source_system": "ta_source_system", "category_src": "category_src_id"},
                     "category_id", "category_id")
    opened = _lookup(opened, vendors.filter(F.col("vendor_id") > 0), {"vendor_src": "vendor_src_id"},
                     "vendor_id", "vendor_id")
    keyed = assign_keys(opened.drop("item_id"), existing.filter(F.col("item_id") > 0), "item_id",
                        [F.col("load_as_of"), F.col("load_batch"), F.col("ta_source_system"),
                         F.col("item_src_id")])
    new = keyed.select(
        "item_id", "item_src_id", "item_name", "pack", "bottle_volume_ml", "state_bottle_retail",
        "state_bottle_cost", "category_id", "vendor_id", F.col("load_as_of").alias("ta_start_dt"), "ta_end_dt",
        F.when(F.col("_next").isNull(), "Y").otherwise("N").alias("ta_is_active"),
        F.col("load_as_of").alias("ta_insert_dt"), "ta_source_system", "ta_source_entity", *LOAD,
        F.col("_next.load_batch").alias("closed_by"))
    return new, closes


def apply_item_closes(existing: DataFrame, closes: DataFrame) -> DataFrame:
    """Close versions: end date and flag ``N``; nothing else changes."""
    c = closes.select("item_id", F.col("ta_end_dt").alias("_end"))
    return (existing.join(c, "item_id", "left")
            .withColumn("ta_end_dt", F.coalesce("_end", "ta_end_dt"))
            .withColumn("ta_is_active", F.when(F.col("_end").isNotNull(), "N").otherwise(F.col("ta_is_active")))
            .drop("_end"))


def load_sales(rows: DataFrame, dates: DataFrame, keymap: DataFrame, items: DataFrame,
               promotions: DataFrame) -> DataFrame:
    """Core sales rows for staged rows: keys looked up, measures cleaned.

    The item key is the version of (source, item id) whose validity covers
    the load batch's date: the version active when the batch loaded.
    """
    r = rows.select("source", "src_sys", "batch", "row_key", *LOAD, parse_date(F.col("date")).alias("_d"),
                    strict_int(F.col("store_id")).alias("_sid"), F.trim("item_id").alias("_item"),
                    F.trim("promo_id").alias("_promo"),
                    strict_int(F.col("bottles_sold")).alias("bottles_sold"),
                    parse_amount(F.col("sale_dollars"), 15, 3).alias("sale_dollars"),
                    parse_amount(F.col("volume_sold_liters"), 12, 3).alias("volume_sold_liters"))
    r = _lookup(r, dates.filter(F.col("date_id") > 0), {"_d": "date_dt"}, "date_id", "date_id")
    km = keymap.select(F.col("source_system").alias("_ks"), F.col("store_src_id").alias("_kid"),
                       F.col("store_id").cast("long").alias("_store"))
    r = (r.join(km, (r["src_sys"] == km["_ks"]) & (r["_sid"] == km["_kid"]), "left")
         .withColumn("store_id", F.coalesce("_store", F.lit(-1).cast("long"))).drop("_ks", "_kid", "_store"))
    iv = items.filter(F.col("item_id") > 0).select(
        F.col("ta_source_system").alias("_is"), F.col("item_src_id").alias("_ii"), F.col("item_id").alias("_iid"),
        F.col("ta_start_dt").alias("_s"), F.col("ta_end_dt").alias("_e"))
    r = (r.join(iv, (r["src_sys"] == iv["_is"]) & (r["_item"] == iv["_ii"])
                & (r["load_as_of"] >= iv["_s"]) & (r["load_as_of"] <= iv["_e"]), "left")
         .withColumn("item_id", F.coalesce("_iid", F.lit(-1).cast("long"))).drop("_is", "_ii", "_iid", "_s", "_e"))
    r = _lookup(r, promotions.filter(F.col("promo_id") > 0), {"_promo": "promo_src_id"}, "promo_id", "promo_id")
    return r.select(*SALES_COLUMNS[:-1], month_start(F.col("_d")).alias("sale_month"),
                    "source", "batch", "row_key", *LOAD)
