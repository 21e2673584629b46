"""Packs documents into token sequences of a fixed greatest length.

Bounded-space best fit: each task keeps a fixed number of open sequences. A
bitset has a bit for each amount of free space that some open sequence has, so
the tightest fit is found by its lowest bit above a piece's length. If none fits
and no more may be open, the fullest one closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.bpe import BpeTables, RankEncoder, slices


class OpenSequences:
    """Sequences that still take pieces, by their free space."""

    def __init__(self, capacity: int, most_open: int, first_id: int = 0):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = self.open = 0

    def _take(self, least: int) -> tuple[int, int] | None:
        """Removes the fullest open sequence with so much space."""
        fits = self.spaces >> least
        if not fits:
            return None
        space = least + (fits & -fits).bit_length() - 1
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        found = self._take(length)
        if found is None:
            if self.open == self.most_open:
                self._take(0)
            found, self.next_id = (self.next_id, self.capacity), self.next_id + 1
        sequence, space = found
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack(documents: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048, most_open: int = 4096) -> DataFrame:
    """``doc_id, piece, start, length, sequence_id, offset, ids`` for each piece of ``doc_id, text``.

    Each document's ids end with ``end_id``; a null text has only that. Only
    documents longer than ``capacity`` are cut, into pieces of that length and a
    last one. ``ids`` are little-endian unsigned 32-bit integers. Longer pieces of
    a batch are placed first, which leaves fewer gaps. Rows that share a doc_id, or
    have none, are documents of their own.
    """
    tables = BpeTables.from_file(tokenizer_file)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = RankEncoder(tables)
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts, doc_ids, rows = batch["text"].tolist(), list(zip(batch["doc_id"], batch["has_id"], strict=True)), []
            for a, b in slices(texts):
                ids, counts = encoder.encode(texts[a:b])
                data, at = ids.astype("<u4").tobytes(), 0
                for doc_id, n in zip(doc_ids[a:b], counts.tolist(), strict=True):
                    own = data[at : at + 4 * n] + end_id.to_bytes(4, "little")
                    at += 4 * n
                    rows += [(*doc_id, k, start, min(capacity, n + 1 - start), own[4 * start : 4 * (start + capacity)]) for k, start in enumerate(range(0, n + 1, capacity))]
            out = pd.DataFrame(rows, columns=["doc_id", "has_id", "piece", "start", "length", "ids"])
            out = out.iloc[np.argsort(-out["length"].to_numpy(), kind="stable")]
            places = np.array([sequences.place(n) for n in out["length"].tolist()], np.int64).reshape(-1, 2)
            yield out.assign(sequence_id=places[:, 0], offset=places[:, 1])[["doc_id", "has_id", "piece", "start", "length", "sequence_id", "offset", "ids"]]

    # A null would turn a batch's ids into floats, which can't hold large ones.
    rows = documents.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("has_id"), "text")
    pieces = rows.mapInPandas(run, "doc_id long, has_id boolean, piece int, start long, length long, sequence_id long, offset long, ids binary")
    return pieces.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).drop("has_id")
