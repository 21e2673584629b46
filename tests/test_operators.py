"""Ordinals, keys and ordered folds against brute-force versions."""

from __future__ import annotations

import math
import random

from pyspark import StorageLevel
from pyspark.sql import functions as F

from starloom.operators import analysis as A
from starloom.operators import sequences as S
from starloom.operators.ordinal import assign_keys, dense_ids, with_ordinal


def test_ordinal_matches_sorted_position_for_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abcde"), i, rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i long, x double")
    expected = {i: pos for pos, (g, i, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    for parts in (1, 3, 7):
        found = with_ordinal(df.repartition(parts), [F.col("g"), F.col("i")], partitions=parts)
        assert dict(found.dtypes)["ordinal"] == "bigint"
        assert {r.i: r.ordinal for r in found.collect()} == expected


def test_ordinal_leaves_its_input_uncached(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "i long")
    got = [r.ordinal for r in with_ordinal(df, [F.col("i")], partitions=3).orderBy("i").collect()]
    assert got == list(range(50))
    assert df.storageLevel == StorageLevel(False, False, False, False, 1)


def test_assign_keys_continue_above_existing(spark):
    existing = spark.createDataFrame([(1,), (7,), (-1,)], "k long")
    new = spark.createDataFrame([("b",), ("a",)], "name string")
    got = sorted((r.name, r.k) for r in assign_keys(new, existing, "k", [F.col("name")]).collect())
    assert got == [("a", 8), ("b", 9)]


def test_dense_ids_share_equal_values(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), ("a",)], "v string")
    got = sorted((r.v, r.id) for r in dense_ids(df, F.col("v"), "id").collect())
    assert got == [("a", 1), ("x", 2), ("x", 2), ("y", 3)]


def _clamp_fold(deltas):
    score = 0
    for d in deltas:
        score = min(max(score + d, 0), 10)
    return score


def test_clamped_fold_matches_sequential_fold_with_small_chunks(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for key in range(6):
        n = rnd.choice([1, 5, 40, 300])
        deltas = [rnd.choice([1, 2, -1, -2]) for _ in range(n)]
        expected[key] = _clamp_fold(deltas)
        rows += [(key, pos, d) for pos, d in enumerate(deltas)]
    df = spark.createDataFrame(rows, "k long, pos long, d long")
    ordered = S.order_rows(df, ["k"], ["pos"])
    # A chunk of 4 forces several folding levels for the longest keys.
    got = {r.k: r.value for r in S.clamped_fold(ordered, "k", "_ord", F.col("d"), 0, 10, chunk=4).collect()}
    assert got == expected


def test_clamp_is_not_a_clamped_sum(spark):
    df = spark.createDataFrame([(1, 0, -2), (1, 1, 1)], "k long, pos long, d long")
    ordered = S.order_rows(df, ["k"], ["pos"])
    assert S.clamped_fold(ordered, "k", "_ord", F.col("d"), 0, 10).first().value == 1


def test_first_repeat(spark):
    values = [2, 1, 5, 3, 3, 2, 4]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)] + [(2, 0, 9)], "k long, pos long, v long")
    ordered = S.order_rows(df, ["k"], ["pos"])
    got = {r.k: r.v for r in S.first_repeat(ordered, "k", "_ord", "v").collect()}
    assert got == {1: 3, 2: None}


def _pair_brute(values, target):
    best = None
    for j, vj in enumerate(values):
        for i in range(j):
            if values[i] is not None and vj is not None and values[i] + vj == target:
                return (i, j)
    return best


def test_pair_to_target_matches_brute_force(spark):
    rnd = random.Random(5)
    rows, expected = [], {}
    for g in range(20):
        vals = [rnd.choice([None, 1, 2, 3, 4, 5, 6]) for _ in range(rnd.randint(0, 12))]
        rows += [(f"g{g}", p, v) for p, v in enumerate(vals)]
        pair = _pair_brute(vals, 6)
        if pair:
            expected[f"g{g}"] = pair
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    got = {r.g: (r.first_pos, r.second_pos) for r in S.pair_to_target(df, "g", "pos", "v", 6).collect()}
    assert got == expected


def _interpolated(values, p):
    """Percentile by linear interpolation between the nearest ranks."""
    v = sorted(values)
    h = p * (len(v) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_sorted_ranks_with_a_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 40))) for _ in range(900)]          # many repeats
    rows += [("cold", rnd.random() * 100) for _ in range(37)]
    rows += [("one", 5.0), (None, 2.0), (None, 4.0), ("empty", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    ps = (0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0)
    # With more partitions the hot group spreads over several of them.
    for parts in (1, 4, 9):
        got = {r.g: r for r in A.exact_percentiles(df.repartition(3), ["g"], "x", ps, partitions=parts).collect()}
        assert "empty" not in got
        for g in ("hot", "cold", "one", None):
            vals = [x for k, x in rows if k == g and x is not None]
            for p in ps:
                name = f"p{int(round(p * 100))}"
                assert math.isclose(got[g][name], _interpolated(vals, p), rel_tol=1e-12, abs_tol=1e-12)


def test_group_stats_keeps_columns_and_counts_without_percentiles(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, None), ("b", None, 5.0)], "g string, x double, y double")
    got = {(r.g, r.measure): r for r in A.group_stats(df, ["g"], ["x", "y"]).collect()}
    assert A.group_stats(df, ["g"], ["x"], percentiles=()).columns == ["g", "measure", "count", "mean", "std",
                                                                       "min", "max"]
    assert got[("a", "x")].p50 == 2.0 and got[("a", "x")]["count"] == 2
    assert got[("b", "x")]["count"] == 0 and got[("b", "x")].p50 is None


def test_exact_percentiles_with_two_keys_and_null_parts(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([1, 2, None]), float(rnd.randint(-5, 5))) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, h int, x double")
    got = {(r.g, r.h): r.p50 for r in A.exact_percentiles(df, ["g", "h"], "x", (0.5,), partitions=5).collect()}
    groups = {(g, h) for g, h, _ in rows}
    assert set(got) == groups
    for g, h in groups:
        assert got[(g, h)] == _interpolated([x for gg, hh, x in rows if (gg, hh) == (g, h)], 0.5)
