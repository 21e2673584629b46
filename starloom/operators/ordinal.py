"""Row positions and surrogate keys without a single-task window.

A global ``row_number()`` over an unpartitioned window pulls every row into
one task. Instead the rows are range partitioned on the ordering key, each
partition numbers its rows locally, and a tiny table of per-partition counts
turns local numbers into global ones. The partitioned rows are checkpointed
first, so the range boundaries are fixed once and a lost executor cannot
make the counts and the local numbers disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def with_ordinal(df: DataFrame, order: list, name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add a zero-based position in the order given by ``order``.

    ``order`` must be a total order (no two rows equal on it) for the result
    to be deterministic. The position is a long.
    """
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def next_key_base(existing: DataFrame | None, key: str) -> Column:
    """Highest key in use (at least 0), as a literal for the next assignment."""
    if existing is None:
        return F.lit(0).cast("long")
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    return F.lit(max(int(top or 0), 0)).cast("long")


def assign_keys(new: DataFrame, existing: DataFrame | None, key: str, order: list,
                partitions: int | None = None) -> DataFrame:
    """Give each new row a key above every existing key, in ``order``.

    Keys start at 1 in an empty table and are never reused.
    """
    base = next_key_base(existing, key)
    return (with_ordinal(new, order, "_ord", partitions)
            .withColumn(key, base + F.col("_ord") + 1).drop("_ord"))


def dense_ids(df: DataFrame, value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Dense rank of ``value`` from 1: equal values share an id.

    Ranks the distinct values once, then joins the ids back, so only the
    distinct values go through the ordering step.
    """
    distinct = df.select(value.alias("_v")).distinct()
    ids = with_ordinal(distinct, [F.col("_v")], "_o", partitions) \
        .select("_v", (F.col("_o") + 1).alias(name))
    return df.withColumn("_v", value).join(ids, "_v", "left").drop("_v")
