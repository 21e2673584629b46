"""The two weekly sales feeds: column specs, readers and batch columns.

A feed arrives as weekly CSV files. Every value is text; columns are bound
by position. Each row knows the file it came in (``feed_file``), and the
file name carries the delivery date (``offline_YYYYMMDD.csv``). A *batch*
is one delivered file; batches are ordered by that date, then by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import try_parse_date

# Offline feed columns in file order, with the maximum text length of each.
OFFLINE_COLUMNS = [
    ("date", 15), ("day", 5), ("month", 5), ("quarter", 5), ("year", 5),
    ("day_of_week", 10), ("is_weekend", 5), ("store_id", 10), ("store_name", 100),
    ("address", 100), ("city_id", 20), ("city_name", 20), ("zip_code", 5),
    ("store_type", 10), ("county_id", 10), ("county_name", 20), ("category_id", 20),
    ("category_name", 50), ("vendor_id", 10), ("vendor_name", 100), ("item_id", 10),
    ("item_name", 100), ("promo_id", 5), ("promo_name", 20), ("discount_pct", 5),
    ("pack", 5), ("bottle_volume_ml", 10), ("state_bottle_cost", 10),
    ("state_bottle_retail", 10), ("bottles_sold", 10), ("sale_dollars", 20),
    ("volume_sold_liters", 10), ("volume_sold_gallons", 10),
]

# Online feed columns in file order: no geography, and promo_name comes
# before promo_id.
ONLINE_COLUMNS = [
    ("date", 15), ("day", 5), ("month", 5), ("quarter", 5), ("year", 5),
    ("day_of_week", 10), ("is_weekend", 5), ("store_id", 10), ("store_name", 100),
    ("store_type", 10), ("category_id", 20), ("category_name", 50), ("vendor_id", 10),
    ("vendor_name", 100), ("item_id", 10), ("item_name", 100), ("promo_name", 20),
    ("promo_id", 5), ("discount_pct", 5), ("pack", 5), ("bottle_volume_ml", 10),
    ("state_bottle_cost", 10), ("state_bottle_retail", 10), ("bottles_sold", 10),
    ("sale_dollars", 20), ("volume_sold_liters", 10), ("volume_sold_gallons", 10),
]

# How each sale column should parse; columns not listed are free text.
COLUMN_KINDS = {
    "date": "date",
    "store_id": "integer", "city_id": "integer", "county_id": "integer",
    "category_id": "integer", "vendor_id": "integer", "item_id": "integer",
    "promo_id": "integer", "pack": "integer", "bottle_volume_ml": "integer",
    "bottles_sold": "integer",
    "state_bottle_cost": "decimal", "state_bottle_retail": "decimal",
    "sale_dollars": "decimal", "volume_sold_liters": "decimal",
    "volume_sold_gallons": "decimal",
}

# The values that identify a sale for staging: a row whose seven values
# were staged by an earlier batch is not staged again.
STAGE_KEY = ["date", "store_id", "item_id", "vendor_id", "promo_id",
             "bottles_sold", "sale_dollars"]

DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class FeedSpec:
    """What distinguishes one feed from the other."""

    name: str               # offline / online
    columns: tuple          # (name, max length) in file order
    source_system: str      # lineage: staging layer name
    source_entity: str      # lineage: source table name

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.names])


OFFLINE = FeedSpec("offline", tuple(OFFLINE_COLUMNS), "sa_offline_sales", "src_offline_sales")
ONLINE = FeedSpec("online", tuple(ONLINE_COLUMNS), "sa_online_sales", "src_online_sales")
FEEDS = {"offline": OFFLINE, "online": ONLINE}


def file_date(feed_file: Column) -> Column:
    """The delivery date carried by a feed file name (``..._YYYYMMDD.csv``)."""
    day = F.regexp_extract(feed_file, r"(\d{8})", 1)
    # Written with dashes a date is read much faster; what is no date still goes by the pattern.
    dashed = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2))
    return F.coalesce(try_parse_date(dashed), F.to_date(day, "yyyyMMdd"))


def with_batch_columns(rows: DataFrame, batch_col: str = "feed_file") -> DataFrame:
    """Add ``batch`` (the delivering file) and ``as_of`` (its date)."""
    return (rows.withColumn("batch", F.col(batch_col))
            .withColumn("as_of", file_date(F.col(batch_col))))


def read_feed_table(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """A feed already collected into a Parquet table with a ``feed_file`` column."""
    df = spark.read.parquet(path)
    return df.select(*spec.names, "feed_file")


# How feed files are written: a header, quotes doubled inside quoted values.
# A line with the wrong number of fields fails the read, whichever columns are selected.
CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "mode": "FAILFAST", "escape": '"', "multiLine": "false",
               "columnPruning": "false"}


def read_feed_files(spark: SparkSession, path: str | list[str], spec: FeedSpec) -> DataFrame:
    """Read weekly CSV files with the fixed all-text schema.

    Columns are bound by position (the header is skipped, not trusted), and
    a line with the wrong number of fields fails the read. The batch name is
    the file's own name, or the ``feed_file=`` folder the file sits in.
    """
    df = spark.read.schema(spec.schema).options(**CSV_OPTIONS).csv(path)
    return df.withColumn("feed_file", batch_name_from_path(F.col("_metadata.file_path")))


def batch_name_from_path(path: Column) -> Column:
    """The delivered file name a row came from, taken from its storage path."""
    folder = F.regexp_extract(path, r"feed_file=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", F.url_decode(folder)).otherwise(
        F.regexp_extract(path, r"([^/]+)$", 1))
