"""Near-duplicate texts by a multi-index Hamming join of MinHash signatures.

A text's set holds its distinct five-word shingles. Of each of 48 hash orders,
the signature keeps 16 bits of the smallest shingle. Two sets that share 85% of
their shingles differ in more than 21 places with a chance of about one in a
million. Cut into 11 chunks, two signatures with up to 21 differing places have a
chunk with one at most. So each chunk is indexed once for every place left out,
and all pairs under the distance meet in some index entry.

From there on no step writes out the pairs of a group. Equal sets count as one.
An index entry yields a spanning forest of its close signatures. The forests join
into families, whose full sets are compared in blocks, and each pair of blocks
yields a spanning forest of the confirmed links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bpe import gather, slices
from starloom.llm.graph import connected
from starloom.llm.runs import map_groups
from starloom.llm.words import Words, mix

SHINGLE_WORDS = 5
PLACES, MOST_DIFFERENT, CHUNKS = 48, 21, 11
_FACTORS = np.random.default_rng(4).integers(1, 1 << 63, PLACES, dtype=np.uint64) | np.uint64(1)
#: Members of an index entry, and shingles of a family, that one task compares with as many others.
_ENTRY_BLOCK, _FAMILY_BLOCK = 2048, 100_000


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A to Z count as lower case.

    A text of fewer than five words has its whole word sequence as the only
    shingle. A text without words, or null, has an empty set.
    """
    words = Words.of(texts, lower=True)
    runs, at = words.windows(SHINGLE_WORDS)
    ends = np.searchsorted(words.text[at], np.arange(len(texts) + 1))
    firsts = np.concatenate([[0], np.cumsum(words.per_text)])
    out = []
    for i, count in enumerate(words.per_text):
        if 0 < count < SHINGLE_WORDS:
            key = np.array([count], np.uint64)
            for h in words.hashes[firsts[i] : firsts[i + 1]]:
                key = mix(key * np.uint64(3) ^ h)
            out.append(key)
        else:
            out.append(np.unique(runs[ends[i] : ends[i + 1]]))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.array([(shingles * f).min() for f in _FACTORS], np.uint64)
    return (mix(least) >> np.uint64(48)).astype("<u2")


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a 64-bit key for every chunk and place left out of it."""
    keys = []
    for chunk, places in enumerate(np.array_split(np.arange(PLACES), CHUNKS)):
        for left_out in places:
            key = np.full(len(signatures), int(left_out) + PLACES * chunk, np.uint64)
            for place in places[places != left_out]:
                key = mix(key * np.uint64(31) + signatures[:, place])
            keys.append(key)
    return np.stack(keys, 1)


def sketch(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_1, set_2, signature``; the two numbers identify a set. Empty sets and rows without a doc_id have nulls."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, named = batch["text"].tolist(), batch["doc_id"].to_numpy(), batch["named"].to_numpy()
            for a, b in slices(texts):
                rows = []
                for i, has_id, s in zip(ids[a:b], named[a:b], shingle_sets(texts[a:b]), strict=True):
                    own = (int(s.sum(dtype=np.uint64).astype(np.int64)), int(mix(s).sum(dtype=np.uint64).astype(np.int64)), signature(s).tobytes()) if len(s) and has_id else (None,) * 3
                    rows.append((i, has_id, len(s), *own))
                yield pd.DataFrame(rows, columns=["doc_id", "named", "n_shingles", "set_1", "set_2", "signature"]).astype({"set_1": "Int64", "set_2": "Int64"})

    # A null would turn a batch's ids into floats, which can't hold large ones.
    rows = documents.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    found = rows.mapInPandas(run, "doc_id long, named boolean, n_shingles long, set_1 long, set_2 long, signature binary")
    return found.withColumn("doc_id", F.when(F.col("named"), F.col("doc_id"))).drop("named")


def blocks(rows: DataFrame, key: str, weight: str, limit: int) -> DataFrame:
    """Deals the rows of each key to pairs of blocks, so that any two rows meet.

    ``weight`` is an expression summed over a key; a key of up to ``limit`` has
    a single block. Adds ``one`` and ``other``, the pair of blocks, and
    ``block``, the row's own.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.expr(f"sum({weight})") / limit).cast("int").alias("_blocks"), F.count("*").alias("_rows")).filter("_rows > 1")
    own = rows.join(sizes.drop("_rows"), key).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
    return own.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        *rows.columns, "block", F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("other"))


def _close(signs: np.ndarray, one: np.ndarray | int, other: np.ndarray) -> np.ndarray:
    return (signs[one] != signs[other]).sum(1) <= MOST_DIFFERENT


def _forest_of_group(size: int, sides: np.ndarray | None, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect all linked members of a group.

    ``linked(i, others)`` tells which others are linked with i. Members that
    are connected already are not compared. With ``sides``, only members of
    different sides are.
    """
    tree, edges = np.arange(size), []
    for i in range(size - 1):
        others = np.flatnonzero(tree[i + 1 :] != tree[i]) + i + 1
        if sides is not None:
            others = others[sides[others] != sides[i]]
        for j in others[linked(i, others)] if len(others) else ():
            if tree[i] != tree[j]:
                edges.append((i, int(j)))
                tree[tree == tree[j]] = tree[i]
    return edges


def close_signatures(sketches: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all sketches within the signature distance."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 5000):
                part = batch[start : start + 5000]
                keys = index_keys(np.frombuffer(b"".join(part["signature"]), "<u2").reshape(-1, PLACES))
                yield pd.DataFrame({"key": keys.ravel().astype(np.int64), "doc_id": np.repeat(part["doc_id"].to_numpy(), keys.shape[1])})

    def compare(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        signs = np.frombuffer(b"".join(rows["signature"]), "<u2").reshape(-1, PLACES)
        ids, side, sizes = rows["doc_id"].to_numpy(), rows["block"].to_numpy(), np.diff(starts)
        whole = (rows["one"] == rows["other"]).to_numpy()
        twos = starts[:-1][(sizes == 2) & whole[starts[:-1]]]
        twos = twos[_close(signs, twos, twos + 1)]
        edges = [np.stack([ids[twos], ids[twos + 1]], 1)]
        for start, size in zip(starts[:-1], sizes, strict=True):
            if size > 2 or not whole[start]:
                own = signs[start : start + size]
                found = _forest_of_group(size, None if whole[start] else side[start : start + size], lambda i, others, own=own: _close(own, i, others))
                edges.append(ids[start + np.array(found, np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.unique(np.concatenate(edges), axis=0), columns=["a", "b"])

    keys = sketches.select("doc_id", "signature").mapInPandas(index, "key long, doc_id long")
    met = blocks(keys, "key", "1", _ENTRY_BLOCK).join(sketches.select("doc_id", "signature"), "doc_id")
    return map_groups(met, ["key", "one", "other"], compare, "a long, b long")


def confirmed_links(documents: DataFrame, families: DataFrame, least_percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all texts of a family whose full sets are similar enough.

    ``families`` has ``doc_id, n_shingles, family``.
    """

    def add_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            for a, b in slices(texts):
                yield batch[a:b].assign(shingles=[s.tobytes() for s in shingle_sets(texts[a:b])])

    def compare(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        ids, side, edges = rows["doc_id"].to_numpy(), rows["block"].to_numpy(), []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"][start:end]]
            counts = np.array([len(s) for s in sets])
            values, places = np.unique(np.concatenate(sets), return_inverse=True)
            firsts, held = np.cumsum(counts) - counts, np.zeros(len(values), bool)

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                fits = 100 * np.minimum(counts[others], counts[i]) >= least_percent * np.maximum(counts[others], counts[i])
                near = others[fits]
                if len(near):
                    held[:] = False
                    held[places[firsts[i] : firsts[i] + counts[i]]] = True
                    shared = np.add.reduceat(held[gather(places, firsts, counts, near)], np.cumsum(counts[near]) - counts[near], dtype=np.int64)
                    fits[fits] = 100 * shared >= least_percent * (counts[near] + counts[i] - shared)
                return fits

            one_block = rows["one"].iloc[start] == rows["other"].iloc[start]
            found = _forest_of_group(end - start, None if one_block else side[start:end], linked)
            edges.append(ids[start + np.array(found, np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.concatenate(edges), columns=["a", "b"])

    dealt = blocks(families, "family", "n_shingles", _FAMILY_BLOCK)
    texts = documents.select("doc_id", "text").join(families.select("doc_id"), "doc_id")
    sets = texts.mapInPandas(add_sets, "doc_id long, shingles binary")
    return map_groups(dealt.join(sets, "doc_id"), ["family", "one", "other"], compare, "a long, b long")


def near_duplicates(documents: DataFrame, least_percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    Texts are linked if their sets' intersection is at least ``least_percent``
    of their union. A pair at 85% is missed with a chance of about 4 in 10
    million, a pair at 80% with one of 5 in 100,000. A component
    is named by its smallest doc_id, and that document is the one kept. Null
    and empty texts stand alone. So do rows without a doc_id: they are kept, and
    their component_id is null. The texts are read twice.
    """
    sketches = sketch(documents).checkpoint()
    one_of_each = sketches.filter("set_1 is not null").groupBy("set_1", "set_2").agg(F.min_by(F.struct("doc_id", "n_shingles", "signature"), "doc_id").alias("r")).select("set_1", "set_2", "r.*").checkpoint()
    families = connected(close_signatures(one_of_each)).withColumnsRenamed({"node": "doc_id", "component": "family"})
    families = families.join(one_of_each.select("doc_id", "n_shingles"), "doc_id").checkpoint()
    components = connected(confirmed_links(documents, families, least_percent)).withColumnRenamed("node", "doc_id")
    named = one_of_each.select("set_1", "set_2", "doc_id").join(components, "doc_id", "left").select("set_1", "set_2", F.coalesce("component", "doc_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "set_1", "set_2").join(named, ["set_1", "set_2"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
