"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has its own codebook; a vector's two nearest codes name
its cell in the grid of all code pairs. A search visits cells from the nearest
on, in the order of the two distances' sum, as many as the target recall takes.
All vectors met there are then compared by their cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.graph import connected
from starloom.llm.runs import map_groups

#: Vectors that the codebooks are fitted on at most, and codes of a half.
MOST_SAMPLED, CODES = 20_000, 16
#: Vectors whose links among all rows set the number of visited cells, and how many links tell enough.
_QUERIES, _ENOUGH_LINKS = 1500, 1000
#: Cells that a search visits at least.
_LEAST_VISITS = 4
_BLOCK = 2048


def nearest_cells(one: np.ndarray, other: np.ndarray, count: int) -> list[int]:
    """The ``count`` cells with the smallest sums of distances, nearest first.

    Multi-sequence traversal: a cell is queued once its predecessors in both
    halves' orders have been visited.
    """
    by_one, by_other = np.argsort(one, kind="stable"), np.argsort(other, kind="stable")
    queue, visited, out = [(one[by_one[0]] + other[by_other[0]], 0, 0)], set(), []
    while queue and len(out) < count:
        _, i, j = heapq.heappop(queue)
        visited.add((i, j))
        out.append(int(by_one[i]) * len(other) + int(by_other[j]))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(one) and b < len(other) and (a == 0 or (a - 1, b) in visited) and (b == 0 or (a, b - 1) in visited):
                heapq.heappush(queue, (one[by_one[a]] + other[by_other[b]], a, b))
    return out


def _distances(vectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ codes.T + (codes**2).sum(1)


def _codebook(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    draw = np.random.default_rng(3)
    codes = vectors[draw.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(vectors, codes).argmin(1)
        codes = np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else codes[k] for k in range(len(codes))])
    return codes


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how many cells a search visits."""

    one: np.ndarray
    other: np.ndarray
    visits: int = _LEAST_VISITS

    @classmethod
    def fit(cls, sample: np.ndarray, codes: int = CODES) -> MultiIndex:
        """``sample`` has unit vectors."""
        half = sample.shape[1] // 2
        return cls(_codebook(sample[:, :half], codes), _codebook(sample[:, half:], codes))

    def ranks(self, vectors: np.ndarray) -> np.ndarray:
        """For each unit vector and cell, how many cells a search from there visits before."""
        return np.argsort(self.cells(vectors, len(self.one) * len(self.other)), 1).astype(np.int16)

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """For each unit vector, its nearest cells; the first is its own."""
        half = vectors.shape[1] // 2
        one, other = _distances(vectors[:, :half], self.one), _distances(vectors[:, half:], self.other)
        if count == 1:
            return (one.argmin(1) * len(self.other) + other.argmin(1))[:, None]
        return np.array([nearest_cells(a, b, count) for a, b in zip(one, other, strict=True)], np.int64)


def _unit(data: pd.Series) -> np.ndarray:
    vectors = np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
    return vectors / np.sqrt((vectors**2).sum(1))[:, None]


def _at_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, another one at this cosine in a random direction."""
    aside = np.random.default_rng(6).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(1)[:, None] * vectors
    aside /= np.maximum(np.sqrt((aside**2).sum(1)), 1e-9)[:, None]
    return cosine * vectors + np.sqrt(max(1 - cosine**2, 0)) * aside


def needed_visits(distinct: DataFrame, index: MultiIndex, queries: pd.DataFrame, least_cosine: float, recall: float) -> int:
    """How many cells a search visits to meet that share of the links that the queries have among all rows.

    If those are too few to tell, made-up links at ``least_cosine``, the hardest
    to meet, have to be met as well.
    """
    ids, vectors = queries["vec_id"].to_numpy(), _unit(queries["vector"])
    ranks = index.ranks(vectors)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = np.zeros(ranks.shape[1], np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch[start : start + 1000]
                others = _unit(part["vector"])
                row, query = np.nonzero((others @ vectors.T >= least_cosine) & (part["vec_id"].to_numpy()[:, None] != ids))
                links += np.bincount(ranks[query, index.cells(others, 1)[row, 0]], minlength=len(links))
        met = np.flatnonzero(links)
        yield pd.DataFrame({"rank": met, "links": links[met]})

    def visits(links: np.ndarray) -> int:
        return int(np.searchsorted(np.cumsum(links), recall * links.sum())) + 1

    links = np.zeros(ranks.shape[1], np.int64)
    for row in distinct.select("vec_id", "vector").mapInPandas(count, "rank long, links long").groupBy("rank").agg(F.sum("links").alias("links")).collect():
        links[row["rank"]] = row["links"]
    needed = visits(links)
    if links.sum() < _ENOUGH_LINKS:
        homes = index.cells(_at_cosine(vectors, least_cosine), 1)[:, 0]
        needed = max(needed, visits(np.bincount(ranks[np.arange(len(homes)), homes], minlength=len(links))))
    return min(max(needed, _LEAST_VISITS), len(links))


def _as_binary(vectors: DataFrame) -> DataFrame:
    """``vec_id, size, vector`` as 64-bit floats; null for vectors that can't be compared."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch["embedding"]:
                values = np.array(() if row is None else row, np.float64)
                norm = np.sqrt((values**2).sum())
                out.append(values.tobytes() if len(values) and np.isfinite(norm) and norm > 0 else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": pd.Series(out, dtype=object)})

    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.mapInPandas(run, "vec_id long, vector binary")


def _links_of_length(rows: DataFrame, least_cosine: float, recall: float) -> DataFrame:
    """``vector, n_links, component_id`` for each distinct vector of ``vec_id, vector``, which all have one length."""
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MOST_SAMPLED + _QUERIES).select("vec_id", "vector").toPandas()
    index = MultiIndex.fit(_unit(sample["vector"][:MOST_SAMPLED]))
    # Vectors that shaped the codebooks lie closer to them than others, so the last ones are asked.
    index.visits = needed_visits(distinct, index, sample[-_QUERIES:], least_cosine, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch[start : start + 1000]
                cells = index.cells(_unit(part["vector"]), index.visits)
                packed = [c.astype("<i4").tobytes() for c in cells]
                yield part.assign(home=cells[:, 0], cells=packed, cell=list(cells))

    def compare(group: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        out = []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            rows = group[start:end]
            stays = rows["stays"].to_numpy()
            members, guests = rows[stays], rows[~stays]
            if not len(members) or not len(guests):
                continue
            ids, guest_ids = members["vec_id"].to_numpy(), guests["vec_id"].to_numpy()
            visits = np.frombuffer(b"".join(members["cells"]), "<i4").reshape(len(members), -1)
            close = _unit(guests["vector"]) @ _unit(members["vector"]).T >= least_cosine
            close &= guest_ids[:, None] != ids
            # A member that visits the guest's own cell finds the link there.
            finds = (visits[None] == guests["home"].to_numpy()[:, None, None]).any(2) if visits.shape[1] * close.size < 5e7 else np.stack([(visits == h).any(1) for h in guests["home"]])
            out.append(pd.DataFrame({"a": guest_ids, "b": guest_ids, "n": close @ members["copies"].to_numpy()}))
            out.append(pd.DataFrame({"a": ids, "b": ids, "n": guests["copies"].to_numpy() @ (close & ~finds)}))
            # A guest's links connect members. One link to each tree of members keeps all of them connected.
            tree = np.arange(len(ids))
            for i in np.flatnonzero(close.any(1)):
                at = np.flatnonzero(close[i])
                trees, first = np.unique(tree[at], return_index=True)
                out.append(pd.DataFrame({"a": guest_ids[i], "b": ids[at[first]], "n": 0}))
                if len(trees) > 1:
                    tree[np.isin(tree, trees)] = trees[0]
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")

    searched = distinct.mapInPandas(visit, "vector binary, vec_id long, copies long, home long, cells binary, cell array<long>").checkpoint()
    homes = searched.select(F.col("home").alias("cell"), "vec_id", "copies", "vector", "home", "cells")
    guests = searched.withColumn("cell", F.explode("cell")).select(homes.columns)
    # Both sides of a busy cell are dealt to blocks, and each block of one meets each block of the other.
    sizes = guests.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    own, all_blocks = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = homes.join(sizes, "cell").select("*", own.alias("one"), all_blocks.alias("other"), F.lit(True).alias("stays"))
    met = members.unionByName(guests.join(sizes, "cell").select("*", own.alias("other"), all_blocks.alias("one"), F.lit(False).alias("stays"))).drop("blocks")
    found = map_groups(met, ["cell", "one", "other"], compare, "a long, b long, n long").checkpoint()
    counts = found.filter("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    components = connected(found.filter("a != b").select("a", "b")).withColumnRenamed("node", "first_id")
    classes = distinct.withColumnRenamed("vec_id", "first_id").join(counts, "first_id", "left").join(components, "first_id", "left")
    return classes.select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))


def embedding_duplicates(vectors: DataFrame, least_cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Vectors are linked from ``least_cosine`` on. A component is named by its
    smallest vec_id, and that vector is the one kept. Vectors that are null, zero
    or hold a null or non-finite number stand alone, and so do rows without a vec_id,
    whose component_id is null. Only vectors of one length are compared, and each
    length has its own index. Equal vectors are searched once.
    """
    unnamed = vectors.filter("vec_id is null").select(F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    # A null would turn a batch's ids into floats, which can't hold large ones.
    rows = _as_binary(vectors.filter("vec_id is not null")).checkpoint()
    size = F.octet_length("vector")
    sizes = [r["size"] for r in rows.filter("vector is not null").select(size.alias("size")).distinct().orderBy("size").collect()]
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")).union(unnamed)
    classes = reduce(DataFrame.unionByName, [_links_of_length(rows.filter(size == n), least_cosine, recall) for n in sizes])
    result = rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")).union(unnamed)
