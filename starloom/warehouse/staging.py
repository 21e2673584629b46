"""Staging: append each delivered batch's new rows to a per-feed text table.

Rules, per feed:

* A batch is one delivered file; batches load in order of the file date,
  then the file name.
* Within a batch, rows equal in every sale column count once.
* A batch row is appended unless an earlier batch already staged a row with
  the same date, store, item, vendor, promotion, bottles and amount (null
  equals null). Rows of one batch that share those values but differ
  elsewhere all load.

Loading many batches at once gives the same table as loading them one by
one: a row stages exactly when its batch is the first, among staged and
incoming batches, to hold its seven values. That is one window over the rows
whose values occur more than once, not a loop over batches. Loading a batch again adds nothing, because its
seven values are all staged already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.feeds import STAGE_KEY, FeedSpec, file_date


def digest(columns: list[str]) -> Column:
    """256-bit digest of the given text columns (nulls and '' kept apart)."""
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))")


def short_hash(columns: list[str]) -> Column:
    """64-bit hash of the given text columns (nulls and '' kept apart).

    It takes a small part of a digest's time and room, but among very many
    rows two different ones can share it.
    """
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def prepare_batch_rows(feed_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Delivered rows with batch name, batch date and two hashes.

    ``stage_key`` finds rows that may share their seven staging values; the
    values themselves then decide. ``row_key`` names a row within its batch.
    """
    return (feed_rows.select(*spec.names, F.col("feed_file").alias("batch"))
            .withColumn("as_of", file_date(F.col("batch")))
            .withColumn("stage_key", short_hash(STAGE_KEY))
            .withColumn("row_key", short_hash(spec.names)))


def new_staged_rows(staged: DataFrame | None, feed_rows: DataFrame, spec: FeedSpec,
                    single_batch: bool = False) -> DataFrame:
    """Rows of the incoming batches that staging appends.

    ``staged`` is the current staging table (or ``None`` when empty).
    ``single_batch`` promises that all incoming rows come from one file (as
    in a one-file stream micro-batch); staged rows are then read where they are.
    """
    rows = prepare_batch_rows(feed_rows, spec)
    keys = rows.select("stage_key")
    if single_batch:
        # All in one job: a file's keys are few, and of the staged ones only those that it holds count.
        if staged is not None:
            keys = keys.unionByName(staged.select("stage_key").join(F.broadcast(keys), "stage_key", "left_semi"))
        shared = F.broadcast(keys.groupBy("stage_key").count().filter("count > 1").select("stage_key"))
    else:
        if staged is not None:
            keys = keys.unionByName(staged.select("stage_key"))
        # Most keys are held once. Only rows with one of the others need the rules, so the rest never move.
        shared = keys.groupBy("stage_key").count().filter("count > 1").select("stage_key").checkpoint()
        if shared.count() <= BROADCAST_KEYS:
            shared = F.broadcast(shared)
    single = rows.join(shared, "stage_key", "left_anti")
    # Few rows are left: digests of their values tell apart those that only share a hash.
    compared = rows.join(shared, "stage_key", "left_semi").withColumns({"_values": digest(STAGE_KEY), "_row": digest(spec.names)})
    if staged is not None:
        known = staged.join(shared, "stage_key", "left_semi").select(digest(STAGE_KEY).alias("_values"))
        compared = compared.join(known.distinct(), "_values", "left_anti")
    # Equal rows have equal values, so one sort serves both rules.
    deliveries = Window.partitionBy("_values").orderBy("as_of", "batch", "_row")
    first = (compared.withColumns({"_first": F.first("batch").over(deliveries), "_before": F.lag("_row").over(deliveries)})
             .filter("batch = _first and not _row <=> _before").drop("_first", "_before", "_values", "_row"))
    return single.unionByName(first.hint("rebalance", "batch"))


# Eight bytes each.
BROADCAST_KEYS = 5_000_000


def staging_schema(spec: FeedSpec) -> T.StructType:
    """Stored columns of a staging table (``batch`` is the partition folder)."""
    return T.StructType(spec.schema.fields + [
        T.StructField("as_of", T.DateType()), T.StructField("stage_key", T.LongType()),
        T.StructField("row_key", T.LongType()), T.StructField("batch", T.StringType())])


def stage_feed(store, feed_rows: DataFrame, spec: FeedSpec, single_batch: bool = False) -> DataFrame:
    """Append the incoming batches' new rows to ``staging/<feed>``.

    Returns rows added per incoming batch (``batch``, ``as_of``, ``rows``)
    for the load log. The new rows are computed once, written in one append
    job and counted where they were written, so a failed run adds nothing and a rerun stages exactly what is
    missing. Rows are written where they are read: a batch folder gets a file
    from each task that reads some of the batch.
    """
    name = f"staging/{spec.name}"
    spark = feed_rows.sparkSession
    staged = store.read_appended(name, staging_schema(spec))
    if single_batch:
        # One file, read several times.
        feed_rows = feed_rows.persist()
    new = new_staged_rows(staged, feed_rows, spec, single_batch)
    if single_batch:
        # The write job itself counts the rows; a file that adds none is named by one of its rows.
        written = Observation()
        store.append(name, new.observe(written, F.count(F.lit(1)).alias("rows"), F.max("batch").alias("batch")), partition_by=["batch"])
        batch, rows = written.get["batch"], written.get["rows"]
        if batch is None:
            batch = next((r[0] for r in feed_rows.select("feed_file").limit(1).collect()), None)
        feed_rows.unpersist()
        log = spark.range(1, numPartitions=1).select(F.lit(batch).cast("string").alias("batch"), F.lit(rows).cast("long").alias("rows"))
        return log.filter("batch is not null").select("batch", file_date(F.col("batch")).alias("as_of"), "rows")
    # One row per batch: small by construction.
    per_batch = lambda df: {} if df is None else {r["batch"]: r["count"] for r in df.groupBy("batch").count().collect()}
    before, delivered = per_batch(staged), per_batch(feed_rows.select(F.col("feed_file").alias("batch")))
    # A writer for each batch, so that a task need not sort its rows by batch.
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    kept = spark.conf.get(writers, "0")
    spark.conf.set(writers, len(delivered))
    try:
        store.append(name, new, partition_by=["batch"])
    finally:
        spark.conf.set(writers, kept)
    after = per_batch(store.read_appended(name, staging_schema(spec)))
    added = spark.createDataFrame([(b, after.get(b, 0) - before.get(b, 0)) for b in delivered], "batch string, rows long")
    return added.select("batch", file_date(F.col("batch")).alias("as_of"), "rows")
