"""Token ids of a corpus in wavelet matrices, one compressed file for each shard.

A wavelet matrix keeps the bits of all ids plane by plane, from the highest bit
down; after each plane, ids with a zero come before ids with a one, in their
order. With the number of ones before every 512 bits, it answers which token
stands at a place, how often a token comes before a place, and where its k-th
occurrence is, without unpacking the rest.

A shard is a Parquet file with one row: its number, the documents' ids and lengths, and the
planes with their counts of ones. Documents without an id come last; they have a length only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.bpe import BpeTables, RankEncoder, slices

_BLOCK = 512
SHARD = "shard long, n_tokens long, doc_ids binary, lengths binary, planes array<binary>, ones binary"


class WaveletMatrix:
    """Rank, select and access over the planes of ``size`` ids."""

    def __init__(self, size: int, planes: list[bytes], ones: bytes):
        self.size, self.planes = size, [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = np.frombuffer(ones, "<u4").reshape(len(planes), -1)

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        kind = np.uint16 if bits <= 16 else np.uint32
        ids = ids.astype(kind)
        for bit in range(bits - 1, -1, -1):
            has = (ids & kind(1 << bit)) != 0
            packed = np.packbits(has)
            planes.append(packed.tobytes())
            padded = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
            per_block = np.bitwise_count(padded.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(1)
            ones.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4"))
            ids = np.concatenate([ids[~has], ids[has]])
        return cls(len(ids), planes, np.array(ones, "<u4").tobytes())

    def _ones_before(self, plane: int, place: int) -> int:
        block = place // _BLOCK
        rest = np.unpackbits(self.planes[plane][block * _BLOCK // 8 : -(-place // 8)], count=place - block * _BLOCK)
        return int(self.ones[plane, block]) + int(rest.sum())

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ones[plane, -1])

    def token_at(self, place: int) -> int:
        token = 0
        for plane, bits in enumerate(self.planes):
            bit = bits[place // 8] >> (7 - place % 8) & 1
            before = self._ones_before(plane, place)
            place = self._zeros(plane) + before if bit else place - before
            token = token << 1 | int(bit)
        return token

    def _range(self, token: int, place: int) -> tuple[int, int]:
        """Where the token's occurrences before ``place`` stand after the last plane."""
        start, end = 0, place
        for plane in range(len(self.planes)):
            before_start, before_end = self._ones_before(plane, start), self._ones_before(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                start, end = self._zeros(plane) + before_start, self._zeros(plane) + before_end
            else:
                start, end = start - before_start, end - before_end
        return start, end

    def count(self, token: int, place: int | None = None) -> int:
        """Occurrences of a token before a place, by default anywhere."""
        if token < 0 or token >> len(self.planes):
            return 0
        start, end = self._range(token, self.size if place is None else place)
        return end - start

    def find(self, token: int, k: int) -> int:
        """The place of the k-th occurrence, from 0; -1 if there are fewer."""
        if k >= self.count(token):
            return -1
        place = self._range(token, self.size)[0] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            one = bool(token >> (len(self.planes) - 1 - plane) & 1)
            rank = place - self._zeros(plane) if one else place
            # The block that holds the bit of this rank, then the bit inside it.
            starts = self.ones[plane].astype(np.int64)
            before = starts if one else np.minimum(np.arange(len(starts)) * _BLOCK, self.size) - starts
            block = int(np.searchsorted(before, rank, side="right")) - 1
            bits = np.unpackbits(self.planes[plane][block * _BLOCK // 8 : (block + 1) * _BLOCK // 8])
            place = block * _BLOCK + int(np.flatnonzero(bits == one)[rank - int(before[block])])
        return place

    def tokens(self) -> np.ndarray:
        """All ids, from the last plane back to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for plane in range(len(self.planes) - 1, -1, -1):
            has = np.unpackbits(self.planes[plane], count=self.size).view(bool)
            before, zeros = np.empty_like(ids), self._zeros(plane)
            before[~has] = ids[:zeros]
            before[has] = ids[zeros:] | kind(1 << (len(self.planes) - 1 - plane))
            ids = before
        return ids


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = 1 << 22) -> None:
    """Encodes ``doc_id, text`` and writes the shards, in ascending doc_id order with nulls last, to a new folder.

    ``end_id`` follows each document's ids; a null text has only that. A shard
    ends with the document that fills it to ``shard_tokens``.
    """
    tables = BpeTables.from_file(tokenizer_file)
    bits = int(len(tables.names) - 1).bit_length()

    def shard(number: int, doc_ids: list[np.ndarray], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pd.DataFrame:
        docs, tokens = np.concatenate(doc_ids), np.concatenate(ids)
        matrix = WaveletMatrix.build(tokens, bits)
        return pd.DataFrame({
            "shard": [number], "n_tokens": len(tokens), "doc_ids": [docs.astype("<i8").tobytes()], "lengths": [np.concatenate(lengths).astype("<u4").tobytes()],
            "planes": [[p.tobytes() for p in matrix.planes]], "ones": [matrix.ones.tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, parts, size = RankEncoder(tables), ([], [], []), 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, doc_ids = batch["text"].tolist(), batch["doc_id"].to_numpy()[batch["has_id"]]
            for a, b in slices(texts):
                ids, counts = encoder.encode(texts[a:b])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                for part, new in zip(parts, (doc_ids[a:b], counts + 1, ids.astype(np.uint32)), strict=True):
                    part.append(new)
                size += len(ids)
                if size >= shard_tokens:
                    yield shard(number, *parts)
                    parts, size, number = ([], [], []), 0, number + 1
        if size:
            yield shard(number, *parts)

    # A null would turn a batch's ids into floats, which can't hold large ones. A hash spreads the texts without an id.
    order = [F.col("has_id").desc(), F.col("doc_id")]
    rows = documents.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), F.col("doc_id").isNotNull().alias("has_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInPandas(run, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document, null ids included; ``start`` counts the ids of all documents before it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data = WaveletMatrix(row.n_tokens, row.planes, row.ones).tokens().astype("<u4").tobytes()
                ends = np.cumsum(np.frombuffer(row.lengths, "<u4").astype(np.int64))
                starts = np.concatenate([[0], ends[:-1]])
                known = np.frombuffer(row.doc_ids, "<i8")
                doc_ids = np.pad(known, (0, len(ends) - len(known)))
                has_id = np.arange(len(ends)) < len(known)
                for k in range(0, len(ends), 2000):
                    own = slice(k, k + 2000)
                    yield pd.DataFrame({"doc_id": doc_ids[own], "has_id": has_id[own], "start": row.base + starts[own], "ids": [data[4 * s : 4 * e] for s, e in zip(starts[own], ends[own], strict=True)]})

    shards = spark.read.schema(SHARD).parquet(path)
    # One row for each shard passes through the window and is sent out: 16 bytes for about four million tokens.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    found = shards.join(F.broadcast(bases), "shard").mapInPandas(run, "doc_id long, has_id boolean, start long, ids binary")
    return found.select(F.when(F.col("has_id"), F.col("doc_id")).alias("doc_id"), "start", "ids")
