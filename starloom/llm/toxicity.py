"""Toxic text detection: a linear classifier on character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio, the log of how much
larger a share of toxic than of clean texts holds it. A logistic regression on
the scaled n-grams gives the score. Only n-grams whose ratio stands out from
chance are kept, so long texts do not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (4, 6)
#: Texts of each label that the classifier is fitted on at most, and their greatest length.
MOST_EXAMPLES = 2000
MOST_CHARS = 10_000
#: An n-gram is kept if so many toxic texts hold it, and their share exceeds that of clean texts by so many standard errors.
_LEAST_TEXTS, _STANDS_OUT = 5, 5.5
#: The n-grams that stand out most are kept, at most so many.
_MOST_NGRAMS = 600
_BUCKETS = 1 << 18


def ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """All runs of ``size`` bytes as integers, marked with their size."""
    n = max(len(data) - size + 1, 0)
    keys = np.full(n, size, np.uint64)
    for k in range(size):
        keys = keys << np.uint64(8) | data[k : k + n]
    return keys


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(b" " + b" ".join(text.lower().encode().split()) + b" ", np.uint8).astype(np.uint64)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)


@dataclass
class ToxicityModel:
    """``keys``: the kept n-grams; ``weights``: their log-count ratios times the regression's weights."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        order = np.argsort(self.keys)
        self.keys, self.weights = self.keys[order], self.weights[order]
        self.known = np.zeros(_BUCKETS, bool)
        self.known[_bucket(self.keys)] = True

    def features(self, text: str) -> np.ndarray:
        """Numbers of the kept n-grams in a text, each once."""
        if not len(self.keys):
            return np.zeros(0, np.int64)
        data, found = _bytes(text), []
        for size in SIZES:
            for start in range(0, len(data), 1 << 20):
                keys = ngrams(data[start : start + (1 << 20) + size - 1], size)
                keys = keys[self.known[_bucket(keys)]]
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                found.append(at[self.keys[at] == keys])
        return np.unique(np.concatenate(found))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.features(text or "")].sum())))

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray) -> ToxicityModel:
        """With one label only, every text gets that label's share."""
        toxic = np.asarray(toxic, bool)
        bias = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5)))
        if toxic.all() or not toxic.any():
            return cls(np.zeros(0, np.uint64), np.zeros(0), bias)
        distinct = lambda text: np.unique(np.concatenate([ngrams(_bytes(text), n) for n in SIZES]))
        keys, n_toxic = np.unique(np.concatenate([distinct(t) for t, y in zip(texts, toxic, strict=True) if y]), return_counts=True)
        keys, n_toxic = keys[n_toxic >= _LEAST_TEXTS], n_toxic[n_toxic >= _LEAST_TEXTS]
        n_clean = np.zeros(len(keys), np.int64)
        for text in (t for t, y in zip(texts, toxic, strict=True) if not y and len(keys)):
            found = distinct(text)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            n_clean[at[keys[at] == found]] += 1
        if not len(keys):
            return cls(keys, np.zeros(0), bias)
        all_toxic, all_clean = toxic.sum(), (~toxic).sum()
        ratio = np.log((n_toxic + 0.5) / (all_toxic + 1)) - np.log((n_clean + 0.5) / (all_clean + 1))
        share = (n_toxic + n_clean) / len(toxic)
        error = np.sqrt(share * (1 - share) * (1 / all_toxic + 1 / all_clean)).clip(1e-9)
        excess = (n_toxic / all_toxic - n_clean / all_clean) / error
        kept = excess > max(_STANDS_OUT, 0.0, *np.sort(excess)[::-1][_MOST_NGRAMS : _MOST_NGRAMS + 1])
        strict = cls(keys[kept], ratio[kept], bias)
        if not kept.any():
            return strict
        rows = np.zeros((len(texts), kept.sum() + 1))
        rows[:, -1] = 1
        for row, text in zip(rows, texts, strict=True):
            at = strict.features(text)
            row[at] = strict.weights[at]
        weights = _regress(rows, toxic)
        return cls(strict.keys, strict.weights * weights[:-1], float(weights[-1]))


def _regress(rows: np.ndarray, label: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton steps; the last column, the bias, has next to no penalty."""
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + np.diag(ridge), rows.T @ (label - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES, most_chars: int = MOST_CHARS) -> ToxicityModel:
    """Fits on at most ``most_examples`` texts of each label, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1; others are left out). Texts that
    are null or longer than ``most_chars`` are left out of the fit.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = [rows.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples) for y in (0, 1)]
    texts = documents.select("doc_id", "text").filter(F.length("text") <= most_chars)
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").orderBy("doc_id").select("text", "toxic").toPandas()
    return ToxicityModel.fit(list(found["text"]), found["toxic"].to_numpy() == 1)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of each text from 0 to 1; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return score(text)
