"""Token counts from a tokenizer compiled into a finite-state transducer.

The transducer reads a word byte by byte, and each transition says by how much
the number of tokens changes. A state holds the tokens that may still be growing:
how far each has come, which token ends where it begins, and how many tokens came
since. Whether a grown token may follow the one before it is settled by the merge
ranks, so exactly one token can end at each byte.

States are compiled as words reach them. Those of example texts are compiled once
and sent to all tasks; a task adds what it still lacks.

Between pieces of a text every state goes back to the start. So the state map of
a piece is a constant with a count, maps compose by adding, and a prefix sum over
all pieces gives the counts of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.bpe import BpeTables, Pieces, TextEncoder, slices

#: States that a task adds at most before it drops its own again.
_MOST_ADDED = 300_000


class CountingTransducer:
    """Transitions are packed integers: state and byte lead to the next state and the change of the count."""

    def __init__(self, tables: BpeTables, compiled: tuple[np.ndarray, ...] | None = None):
        if tables.word_ends:
            raise ValueError("tokens that differ at the end of a word can't be counted byte by byte")
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for token in np.flatnonzero(tables.stable).tolist():
            node = 0
            for byte in tables.names[token].encode("latin-1"):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = token
        self.rank = dict(zip(tables.pairs.tolist(), tables.pair_rank.tolist(), strict=True))
        self.made, self.left, self.right = tables.made.tolist(), tables.left.tolist(), tables.right.tolist()
        self.compiled = compiled or (np.zeros(0, np.int64), np.zeros(0, np.int64), np.array([0, 1]), np.array([[0, -1, 0]]))
        self._restart()

    def _restart(self) -> None:
        keys, values, ends, _ = self.compiled
        self.next = dict(zip(keys.tolist(), values.tolist(), strict=True))
        self.shared = len(ends) - 1
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.apart: dict[int, bool] = {}

    def export(self) -> tuple[np.ndarray, ...]:
        """All transitions and states so far, as arrays for ``compiled``."""
        states = [self._state(i) for i in range(self.shared + len(self.states))]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in states])])
        parts = np.array([part for state in states for part in state], np.int64)
        return np.array(list(self.next), np.int64), np.array(list(self.next.values()), np.int64), ends, parts

    def _state(self, number: int) -> tuple:
        if number >= self.shared:
            return self.states[number - self.shared]
        _, _, ends, parts = self.compiled
        return tuple(map(tuple, parts[ends[number] : ends[number + 1]].tolist()))

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether no merge crosses from token a to token b; undoes their merges from the last to the first."""
        pair, limit = a << 20 | b, 1 << 40
        if pair not in self.apart:
            while (crossing := self.rank.get(a << 20 | b, limit)) >= limit and max(self.made[a], self.made[b]) >= 0:
                if self.made[a] > self.made[b]:
                    limit, a = self.made[a], self.right[a]
                else:
                    limit, b = self.made[b] + 1, self.left[b]
            self.apart[pair] = crossing >= limit
        return self.apart[pair]

    def _compile(self, state: int, byte: int) -> int:
        growing, ended = [], None
        for node, before, count in self._state(state):
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if ended is None and token >= 0 and (before < 0 or self._stay_apart(before, token)):
                ended = token, count + 1
            if self.children[node]:
                growing.append((node, before, count))
        token, change = ended
        reached = (*((node, before, count - change) for node, before, count in growing), (0, token, 0))
        if reached not in self.number:
            self.number[reached] = self.shared + len(self.states)
            self.states.append(reached)
        self.next[state << 8 | byte] = packed = self.number[reached] << 8 | change + 128
        return packed

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word, written one character a byte; and a one for each."""
        if len(self.states) > _MOST_ADDED:
            self._restart()
        known, counts = self.next.get, []
        for word in words:
            state = total = 0
            for byte in word.encode("latin-1"):
                packed = known(state << 8 | byte)
                if packed is None:
                    packed = self._compile(state, byte)
                state = packed >> 8
                total += (packed & 255) - 128
            counts.append(total)
        return np.array(counts, np.int64), np.ones(len(words), np.int64)


def compile_examples(tables: BpeTables, examples: list[str]) -> tuple[np.ndarray, ...]:
    """States and transitions that the words of the examples reach."""
    pieces, transducer = Pieces(tables), CountingTransducer(tables)
    found = {p for text in examples for p in pieces.cut(text) if isinstance(p, str)}
    transducer.encode(list(dict.fromkeys(pieces.words(sorted(found))[0])))
    return transducer.export()


def count_tokens(text: Column, tokenizer_file: str, examples: list[str] | None = None) -> Column:
    """Tokens of each text as the tokenizers library counts them; a null text has none.

    ``examples`` only save time: what their words need is compiled once.
    """
    tables = BpeTables.from_file(tokenizer_file)
    compiled = compile_examples(tables, examples or [])

    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TextEncoder(tables, CountingTransducer(tables, compiled), of_whole=lambda ids: [len(ids)])
        for batch in batches:
            texts, out = batch.tolist(), [np.zeros(0, np.int64)]
            for a, b in slices(texts):
                counts, pieces = counter.encode(texts[a:b])
                total = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                ends = np.cumsum(pieces)
                out.append(total[ends] - total[ends - pieces])
            yield pd.Series(np.concatenate(out))

    return run(text)
