"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than the space and the ASCII controls from tab
to carriage return. Word hashes come from prefix sums over the bytes of a whole
batch, so no Python object is made for a word. Different words share a hash
with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
_IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of a batch: hash, and the number of the text each stands in.

    ``data`` holds the bytes of all texts, each after a line feed; text i has
    the bytes from ``starts[i]`` up to ``starts[i + 1] - 1``.
    """

    hashes: np.ndarray
    text: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], lower: bool = False) -> Words:
        """``lower`` turns A to Z into lower case first; null counts as empty."""
        parts = [(t or "").encode() for t in texts]
        joined = b"\n" + b"\n".join(parts) + b"\n"
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        starts = np.concatenate([[1], 1 + np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
        blank = _IS_BLANK[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        first, end = edges[::2], edges[1::2]
        sums = np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), dtype=np.uint64)
        # Dividing by the power at the word's first byte makes the hash independent of its place.
        hashes = mix((sums[end - 1] - sums[first - 1]) * _powers(_INVERSE, len(data))[first])
        text = np.searchsorted(starts, first, side="right") - 1
        return cls(hashes, text, data, starts, np.bincount(text, minlength=len(texts)))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words of one text, and where each begins."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = (total + self.hashes[k : k + n]) * np.uint64(_BASE)
        at = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return mix(total[at]), at
