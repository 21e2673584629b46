"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a classifier on hashed
letter trigrams tells the languages with a one from those with a zero. A text's
margins are compared with all codewords by a loss, and the nearest codeword
wins. If the second is nearly as near, the answer is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of trigrams.
BUCKETS = 1 << 16
#: Bytes of a text that are turned into trigrams at a time.
_SPAN = 1 << 20
#: ASCII characters other than letters count as a space.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte trigrams of a lower-cased text, a span at a time."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS_ONLY) + b" ", np.uint8)
    for start in range(0, len(data) - 2, _SPAN):
        part = data[start : start + _SPAN + 2].astype(np.uint32)
        key = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        yield (key[key != 0x202020] * np.uint32(0x9E3779B1)) >> np.uint32(16)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 for each language.

    Up to five languages get every way of splitting them in two. More get the
    random code with the largest least distance out of 64 drawn ones.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 5:
        columns = [c for c in product((1, -1), repeat=languages) if c[0] == 1 and -1 in c]
        return np.array(columns, float).T
    bits, draw = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(7)
    codes = [draw.choice((-1.0, 1.0), (languages, bits)) for _ in range(64)]
    codes = [c[:, np.abs(c.sum(0)) < languages] for c in codes]
    return max(codes, key=lambda c: ((c.shape[1] - c @ c.T) / 2 + 1e9 * np.eye(languages)).min())


@dataclass
class LanguageModel:
    """``weights``: for each trigram bucket and bit, in units where +1 and -1 are the usual margins."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """``counts``: a row of trigram counts for each language."""
        codes = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        weights, offsets = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1])
        for bit, side in enumerate(codes.T):
            one, zero = share[side > 0], share[side < 0]
            ratio = np.log(one.mean(0)) - np.log(zero.mean(0))
            high, low = (one @ ratio).mean(), (zero @ ratio).mean()
            weights[:, bit] = 2 * ratio / (high - low)
            offsets[bit] = (high + low) / (high - low)
        return cls(languages, codes, weights, offsets)

    def margins(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.offsets)), 0
        for buckets in trigrams(text):
            total += np.ones(len(buckets), np.float32) @ self.weights[buckets]
            n += len(buckets)
        return total / max(n, 1) - self.offsets

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        """The nearest codeword's language, its share of the belief, and whether another is nearly as near."""
        losses = (np.maximum(0, 1 - self.codes * margins) ** 2).sum(1)
        order = np.argsort(losses, kind="stable")
        belief = 1 / np.exp(np.clip(losses[order[0]] - losses, -50, 0)).sum()
        return self.languages[order[0]], float(belief), bool(len(order) > 1 and losses[order[1]] - losses[order[0]] < 1)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Counts the trigrams of every labelled text; rows without a text or language are left out.

    The driver gets one row for each language and bucket that occurs.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, name in zip(batch["text"], batch["lang"], strict=True):
                own = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for buckets in trigrams(words):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for name, own in totals.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": own[at]})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    found = rows.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, found["lang"]) if languages else [], found["bucket"]] = found["n"]
    return LanguageModel.from_counts(languages, counts)


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of lang, score (0 to 1) and ambiguous for each text.

    Null texts and texts without any letter, and all texts if no language was
    learned, get ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(series: pd.Series) -> pd.DataFrame:
        rows = [model.decode(model.margins(t)) if t and model.languages and any(map(str.isalpha, t)) else (UNKNOWN, 0.0, False) for t in series]
        return pd.DataFrame(rows, columns=["lang", "score", "ambiguous"])

    return predict(text)
