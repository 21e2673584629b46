"""The Merkle manifest against a plain one, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes: list[str], proofs: list[list[str]]) -> str:
    """The last node above ``nodes``; adds to each one's proof the digests that stand beside its way."""
    at = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in at[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, at = [sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in at[i]] for run in runs]
    return nodes[0]


def expected(rows: list[tuple]) -> set[tuple]:
    parts: dict = {}
    for part, key, text in rows:
        parts.setdefault(part, []).append((key, sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)))))
    ordered = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    proofs = {p: [[] for _ in parts[p]] for p in ordered}
    for p in ordered:
        parts[p].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    subroots = [grow([d for _, d in parts[p]], proofs[p]) for p in ordered]
    above = [[] for _ in ordered]
    root = grow(subroots, above)
    return {(p, key, digest, subroots[n], root, sha("".join(proofs[p][i] + above[n])))
            for n, p in enumerate(ordered) for i, (key, digest) in enumerate(parts[p])}


def recorded(spark, rows, path):
    table = spark.createDataFrame(rows, "part string, key long, text string").repartition(3)
    table = table.withColumn("leaf", manifest.row_digest(F.col("key"), F.col("text"))).withColumn("steps", F.lit("own")).withColumn("tree", F.lit(-1))
    manifest.write_manifest(table, path, part="part", order=["key"], digest="leaf")
    return spark.read.parquet(f"{path}/leaves")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {"a": 75, None: 1, "é": 8, "": 17, **{f"p{i}": 2 for i in range(9)}}])
def test_manifest_equals_a_plain_one(spark, tmp_root, sizes):
    rows = [(part, i * 2**40, f"text É {i}") for part, n in sizes.items() for i in range(n)]
    if len(sizes) > 1:
        rows += [("a", None, None), ("a", 2**40, None), ("a", 2**41, "text É 2"), (None, None, "")]
    leaves = recorded(spark, rows, f"{tmp_root}/m")
    proved = manifest.prove(spark, f"{tmp_root}/m", leaves).withColumn("digest", manifest.proof_digest(F.col("proof"))).withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("proof"))).select("row.*", "subroot", "root", "digest", "folded").collect()
    assert len(proved) == len(rows) and all(r.folded == r.root and r.steps == "own" for r in proved)
    assert {(r.part, r.key, r.leaf, r.subroot, r.root, r.digest) for r in proved} == expected(rows)


def test_a_changed_row_is_found_out_and_some_rows_can_be_proved_alone(spark, tmp_root):
    rows = [("a", i, f"text {i}") for i in range(70)] + [("b", 1, "only")]
    leaves = recorded(spark, rows, f"{tmp_root}/m")
    proved = manifest.prove(spark, f"{tmp_root}/m", leaves.filter("row.key in (1, 65)"))
    now = manifest.row_digest(F.col("row.key"), F.when(F.col("row.key") == 65, "changed").otherwise(F.col("row.text")))
    proved = proved.select("row.*", "root", manifest.fold(now, F.col("proof")).alias("folded")).collect()
    assert {(r.part, r.key, r.folded == r.root) for r in proved} == {("a", 1, True), ("a", 65, False), ("b", 1, True)}


def test_manifest_of_no_rows(spark, tmp_root):
    leaves = recorded(spark, [], f"{tmp_root}/m")
    assert manifest.prove(spark, f"{tmp_root}/m", leaves).count() == 0
