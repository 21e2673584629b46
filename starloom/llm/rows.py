"""Row numbers for tables whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def has_own_ids(documents: DataFrame) -> bool:
    """Whether each row has a ``doc_id`` that no other row has."""
    ids = documents.groupBy("doc_id").count()
    return not ids.agg(F.bool_or(F.col("doc_id").isNull() | (F.col("count") > 1))).first()[0]


def free_name(documents: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to differ from every column."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_ids(documents: DataFrame, name: str = "row_id", distinct: bool = False) -> DataFrame:
    """Adds a column ``name``: a number that no other row has, in the order of ``doc_id`` with nulls last.

    It is the doc_id itself if each row has its own. Otherwise the rows are
    numbered and checkpointed, so that every later read sees the same numbers.
    With ``distinct``, only one row of each doc_id and text is left.
    """
    if has_own_ids(documents):
        return documents.withColumn(name, F.col("doc_id"))
    rows = documents.dropDuplicates(["doc_id", "text"]) if distinct else documents
    # The place in the input spreads the rows of a frequent id over many partitions.
    place = free_name(rows, "_place")
    order = [F.col("doc_id").asc_nulls_last(), F.col(place)]
    placed = rows.withColumn(place, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.drop(place).withColumn(name, F.monotonically_increasing_id()).checkpoint()
