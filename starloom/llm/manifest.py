"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves, in parts (say, one for each language) and sorted within them.
Every eight neighbouring digests have the digest of their text as parent, until
a part has one node left; the parts' last nodes have a tree above them in the
same way. Each parent is stored as a record from its digest to its children.

To prove rows, requests go down from the root: the digits of a row's place to
the base eight say which child to follow, and the other children are collected.
Requests travel together as long as their ways agree, so no record is read by
more than the eight ways below it. Read backwards, what a way has collected
rebuilds the root from the row's digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordinal import with_ordinal

#: Children of a record.
FAN_OUT = 8


def row_digest(*values: Column) -> Column:
    """Digest of some values: each is preceded by its number of bytes, and null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _grow(nodes: DataFrame, path: str) -> DataFrame:
    """Writes the levels of records above ``tree, place, digest, n`` (nodes of the tree); returns each tree's last node and its level."""
    spark, level = nodes.sparkSession, 0
    most = nodes.agg(F.max("n")).first()[0] or 0
    nodes = nodes.select("tree", "place", "digest", "n")
    heads = nodes.filter("n = 1").select("tree", "digest", F.lit(0).alias("level"))
    while most > 1 or level == 0:
        level += 1
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        parents = nodes.filter("n > 1").groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place")).agg(
            children.alias("children"), F.expr(f"(max(n) + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"))
        parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
        heads = heads.unionByName(nodes.filter("n = 1").select("tree", "digest", F.lit(level).alias("level")))
        most = -(-most // FAN_OUT)
    return heads


def write_manifest(rows: DataFrame, path: str, part: str, order: list[str], digest: str) -> None:
    """Writes the manifest of ``rows`` to a new folder.

    The column ``part`` names a row's part (null is a part of its own, the first),
    ``order`` the columns that sort a part, ``digest`` the row's digest. Rows that
    are equal on ``order`` follow by digest, so repeated rows are leaves like any
    others. ``path/leaves`` keeps each row whole, as the struct ``row``.
    """
    spark, keys = rows.sparkSession, [f"key{i}" for i in range(len(order))]
    named = rows.select(F.struct(*rows.columns).alias("row"), F.col(part).alias("part"), F.col(digest).alias("digest"), *[F.col(c).alias(k) for c, k in zip(order, keys, strict=True)])
    placed = with_ordinal(named, ["part", *keys, "digest"], "at").drop(*keys)
    sizes = placed.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    with_ordinal(sizes, ["part"], "tree").write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    leaves = placed.join(parts.withColumnRenamed("part", "of"), F.col("part").eqNullSafe(F.col("of")))
    leaves.select("tree", (F.col("at") - F.col("first")).alias("place"), "digest", "n", "row").write.parquet(f"{path}/leaves")
    _grow(spark.read.parquet(f"{path}/leaves"), f"{path}/below").write.parquet(f"{path}/subroots")
    subroots = spark.read.parquet(f"{path}/subroots")
    above = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(parts.count()).alias("n"))
    _grow(above, f"{path}/above").write.parquet(f"{path}/root")


def _descend(nodes: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Follows ``requests`` (``tree, place, ask``) from ``nodes`` (``tree, digest, level, subroot, steps``) down to the leaves.

    Returns ``ask, subroot, steps``. The steps are the digests to the left and
    right of the way on each level, from the top. Each level's nodes are
    checkpointed, so that the plan doesn't grow with the levels.
    """
    nodes = nodes.withColumn("place", F.lit(0).cast("long")).checkpoint()
    side = lambda first, size: F.array_join(F.slice("children", first, size), "")
    for level in range(records.agg(F.max("level")).first()[0] or 1, 0, -1):
        below = FAN_OUT ** (level - 1)
        # The requests of one node: which of its children they want, and at the end also the requests themselves.
        digit = F.expr(f"cast(place div {below} % {FAN_OUT} as int)").alias("digit")
        asked = requests.select("tree", F.expr(f"place div {below * FAN_OUT}").alias("place"), F.struct(digit, *["ask"] * (level == 1)).alias("asked"))
        asked = asked.groupBy("tree", "place").agg((F.collect_list if level == 1 else F.collect_set)("asked").alias("asked"))
        known = records.filter(F.col("level") == level).select("digest", "children").dropDuplicates(["digest"])
        open_nodes = nodes.filter(F.col("level") == level).join(known, "digest").join(asked, ["tree", "place"])
        at = F.col("way.digit")
        step = F.struct(side(F.lit(1), at).alias("left"), side(at + 2, F.lit(FAN_OUT)).alias("right"))
        found = open_nodes.select("*", F.explode("asked").alias("way")).select(
            "tree", F.element_at("children", at + 1).alias("digest"), F.lit(level - 1).alias("level"), "subroot",
            F.array_append("steps", step).alias("steps"), (F.col("place") * FAN_OUT + at).alias("place"), *["way.ask"] * (level == 1))
        if level > 1:
            nodes = nodes.filter(F.col("level") < level).unionByName(found).checkpoint()
    # A tree of a single leaf has no record.
    single = nodes.filter("level = 0").join(requests, ["tree", "place"])
    return found.select("ask", "subroot", "steps").unionByName(single.select("ask", "subroot", "steps"))


def prove(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """``row, subroot, root, proof`` for the rows of the manifest's ``leaves`` table, or for some of them.

    ``proof`` lists, from the leaf up, the digests to the left and to the right
    on each level, joined to one text each.
    """
    table = lambda name: spark.read.parquet(f"{path}/{name}")
    root = table("root").first()
    asked = table("subroots").join(requests.select("tree").distinct(), "tree", "left_semi")
    parts = asked.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.struct("tree", "digest", "level").alias("ask"))
    top = table("root").select("tree", "digest", "level", F.lit(None).cast("string").alias("subroot"), F.array().cast("array<struct<left: string, right: string>>").alias("steps"))
    heads = _descend(top, table("above"), parts).select("ask.*", F.col("ask.digest").alias("subroot"), "steps")
    found = _descend(heads, table("below"), requests.select("tree", "place", F.col("row").alias("ask")))
    return found.select(F.col("ask").alias("row"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), F.reverse("steps").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests that a proof lists."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; the row is as recorded if that is the manifest's root."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))
