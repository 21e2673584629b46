"""Ordered folds and per-group sequence operators that tolerate hot groups.

A key may hold a large share of all rows, so nothing here collects a whole
group into one task. Rows first get a global ordinal in the group's order
(range partitioned, see :mod:`starloom.operators.ordinal`); the ordinal is
cut into fixed-size chunks, each chunk is folded on its own, and the chunk
results are combined in order. That works because the folds used here are
associative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordinal import with_ordinal

CHUNK = 4096          # rows folded together in one array
_FAR = 1 << 40        # stands in for an unbounded clamp before composition


def order_rows(df: DataFrame, keys: list[str], order: list[str], name: str = "_ord") -> DataFrame:
    """Attach a global ordinal following (keys, order); ties must not exist."""
    return with_ordinal(df, [F.col(c) for c in keys + order], name)


# --- clamped running score -------------------------------------------------
#
# One step "add d, then clamp to [lo, hi]" is the function x -> clamp(x + d,
# lo, hi). Functions of the form x -> clamp(x + s, a, b) are closed under
# composition: applying (s1, a1, b1) and then (s2, a2, b2) gives
# (s1 + s2, clamp(a1 + s2, a2, b2), clamp(b1 + s2, a2, b2)). So a long event
# list folds chunk by chunk into one (s, a, b) triple per chunk, and the
# triples compose in order.

def _clamp(x: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(x, lo), hi)


def _compose(acc: Column, nxt: Column) -> Column:
    """Triple for "apply acc, then nxt"."""
    return F.struct(
        (acc["s"] + nxt["s"]).alias("s"),
        _clamp(acc["a"] + nxt["s"], nxt["a"], nxt["b"]).alias("a"),
        _clamp(acc["b"] + nxt["s"], nxt["a"], nxt["b"]).alias("b"))


def _identity() -> Column:
    return F.struct(F.lit(0).cast("long").alias("s"), F.lit(-_FAR).cast("long").alias("a"),
                    F.lit(_FAR).cast("long").alias("b"))


def _fold_sorted(items: Column) -> Column:
    """Compose an array of (ord, s, a, b) structs in ``ord`` order."""
    ordered = F.array_sort(items)
    return F.aggregate(ordered, _identity(),
                       lambda acc, x: _compose(acc, F.struct(x["s"].alias("s"), x["a"].alias("a"),
                                                             x["b"].alias("b"))))


def clamped_fold(events: DataFrame, key: str, ord_col: str, delta: Column,
                 lo: int, hi: int, start: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Final value per key of ``x = clamp(x + delta, lo, hi)`` from ``start``.

    ``events`` carries a global ordinal ``ord_col`` that follows each key's
    order. Returns ``(key, value)``.
    """
    steps = events.select(
        key, F.col(ord_col).alias("_o"),
        F.struct(F.col(ord_col).alias("o"), delta.cast("long").alias("s"),
                 F.lit(lo).cast("long").alias("a"), F.lit(hi).cast("long").alias("b")).alias("t"))
    level = 0
    width = chunk
    while True:
        chunked = (steps.groupBy(key, F.floor(F.col("_o") / width).alias("_c"))
                   .agg(F.min("_o").alias("_o"), F.collect_list("t").alias("_items")))
        folded = chunked.select(key, "_o", F.struct(F.col("_o").alias("o"),
                                                    _fold_sorted(F.col("_items")).alias("f")).alias("t"))
        steps = folded.select(key, "_o", F.struct(F.col("t.o").alias("o"), F.col("t.f.s").alias("s"),
                                                  F.col("t.f.a").alias("a"),
                                                  F.col("t.f.b").alias("b")).alias("t"))
        level += 1
        # Stop once every key has at most ``chunk`` chunk results left.
        widest = steps.groupBy(key).count().agg(F.max("count")).first()[0]
        if widest is None or widest <= chunk:
            break
        width *= chunk
    final = steps.groupBy(key).agg(_fold_sorted(F.collect_list("t")).alias("f"))
    value = _clamp(F.lit(start).cast("long") + F.col("f.s"), F.col("f.a"), F.col("f.b"))
    return final.select(key, value.alias("value"))


def ordered_values(df: DataFrame, key: str, ord_col: str, value: str, chunk: int = CHUNK) -> DataFrame:
    """Values per key in ordinal order, duplicates kept, as an array.

    The result row holds the whole list by definition; it is assembled from
    sorted chunks so no task sorts the full group at once.
    """
    chunks = (df.groupBy(key, F.floor(F.col(ord_col) / chunk).alias("_c"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col(ord_col).alias("o"),
                                                        F.col(value).alias("v")))).alias("_p")))
    return (chunks.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_c"), F.col("_p")))).alias("_parts"))
            .select(key, F.flatten(F.transform("_parts", lambda p: F.transform(p["_p"], lambda x: x["v"])))
                    .alias(value + "s")))


def first_repeat(df: DataFrame, key: str, ord_col: str, value: str) -> DataFrame:
    """Per key, the value whose second occurrence comes first (null if none).

    The first and second occurrence of each (key, value) are aggregates
    (map-side combined), so even a hot key never sits in one task whole.
    """
    firsts = df.groupBy(key, value).agg(F.min(ord_col).alias("_first"))
    seconds = (df.join(firsts, [key, value]).filter(F.col(ord_col) > F.col("_first"))
               .groupBy(key, value).agg(F.min(ord_col).alias("_second")))
    best = seconds.groupBy(key).agg(F.min_by(value, "_second").alias(value))
    keys = df.select(key).distinct()
    return keys.join(best, key, "left")


def pair_to_target(rows: DataFrame, group: str, pos: str, value: str, target: int) -> DataFrame:
    """Per group, the pair (i, j), i < j, with value_i + value_j = target and
    the smallest j, then the smallest i.

    For a given j the best i is the first position holding target - value_j,
    so it suffices to join each row to the first position of its complement.
    """
    vals = rows.filter(F.col(value).isNotNull())
    firsts = vals.groupBy(group, value).agg(F.min(pos).alias("_i"))
    comp = firsts.select(F.col(group).alias("_g"), (F.lit(target) - F.col(value)).alias("_need"),
                         F.col(value).alias("_vi"), "_i")
    pairs = vals.join(comp, (vals[group] == comp["_g"]) & (vals[value] == comp["_need"])) \
        .filter(F.col("_i") < F.col(pos))
    best = pairs.groupBy(group).agg(F.min(F.struct(F.col(pos).alias("j"), F.col("_i").alias("i"),
                                                   F.col(value).alias("vj"),
                                                   F.col("_vi").alias("vi"))).alias("p"))
    return best.select(group, F.col("p.i").alias("first_pos"), F.col("p.j").alias("second_pos"),
                       F.col("p.vi").alias("first_value"), F.col("p.vj").alias("second_value"))
