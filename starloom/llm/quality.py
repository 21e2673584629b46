"""Text quality by weak supervision.

Simple rules look at a text's words, lines and symbols. Each votes for good or
bad text, or abstains. Expectation-maximisation over all texts' votes finds how
often each rule is right, and a text is kept if it is then more likely good than
bad. No single rule can reject a text, and no labels are needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bpe import slices
from starloom.llm.words import Words, mix

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_BLANK_LINE = " \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_digits", "n_shouts", "n_letters", "n_symbol_runs", "n_lone_symbols")


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[starts[1:] - 1] - total[starts[:-1]]


def count_text(texts: list[str | None]) -> pd.DataFrame:
    """The counts that rules use, a row for each text; null counts as empty.

    ``word_chars`` are code points in words. ``n_dup_lines`` are lines with a
    word that equal an earlier line. ``n_repeat_words`` are words that stand in
    a three-word run which the text has twice or more.
    """
    words = Words.of(texts)
    data, starts = words.data, words.starts
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    out = {"n_words": words.per_text, "word_chars": _per_text(((data & 0xC0) != 0x80) & ~blank, starts), "n_symbols": _per_text(_IS_SYMBOL[data], starts)}
    lines = [[x for x in (t or "").split("\n") if x.strip(_BLANK_LINE)] for t in texts]
    out["n_lines"] = np.array([len(x) for x in lines], np.int64)
    out["n_dup_lines"] = out["n_lines"] - np.array([len(set(x)) for x in lines], np.int64)
    runs, at = words.windows(3)
    runs = mix(runs + words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = np.zeros(len(words.hashes), bool)
    for k in range(3):
        repeated[at[twice] + k] = True
    out["n_repeat_words"] = np.bincount(words.text[repeated], minlength=len(texts))
    out["n_upper"] = _per_text((data >= 65) & (data <= 90), starts)
    out["n_lower"] = _per_text((data >= 97) & (data <= 122), starts)
    out["n_digits"] = _per_text((data >= 48) & (data <= 57), starts)
    out["n_shouts"] = _per_text((data == 33) | (data == 63), starts)
    out["n_letters"] = out["n_upper"] + out["n_lower"] + _per_text(data >= 0xC0, starts)
    out["n_symbol_runs"] = _per_text(_IS_SYMBOL[data] & (data == np.roll(data, 1)), starts)
    out["n_lone_symbols"] = _per_text(_IS_SYMBOL[data] & np.roll(blank, 1) & np.roll(blank, -1), starts)
    return pd.DataFrame(out)[list(COUNTS)].astype("int64")


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.concat([count_text(texts[a:b]) for a, b in slices(texts)] or [count_text([])], ignore_index=True)

    return count(text)


def rule_votes(counts: str = "counts") -> dict[str, Column]:
    """Each rule's vote from the counts: 1 for good, 0 for bad, -1 to abstain."""
    c = lambda name: F.col(f"{counts}.{name}").cast("double")
    share = lambda a, b: c(a) / F.greatest(b, F.lit(1.0))

    def vote(value: Column, good: float, bad: float, applies: Column | None = None) -> Column:
        said = F.when(value <= good, 1).when(value >= bad, 0).otherwise(-1)
        return said if applies is None else F.when(applies, said).otherwise(-1)

    letters = c("n_upper") + c("n_lower")
    return {
        "word_length": vote(F.abs(share("word_chars", c("n_words")) - 6.0), 3.0, 6.0),
        "symbols": vote(share("n_symbols", c("n_words")), 0.05, 0.2),
        "symbol_runs": vote(share("n_symbol_runs", c("n_words")), 0.05, 0.2),
        "separators": vote(share("n_lone_symbols", c("n_words")), 0.03, 0.15),
        "letters": vote(F.lit(1.0) - share("n_letters", c("word_chars")), 0.15, 0.25, c("word_chars") > 0),
        "duplicate_lines": vote(share("n_dup_lines", c("n_lines")), 0.1, 0.3, c("n_lines") >= 2),
        "repeated_words": vote(share("n_repeat_words", c("n_words")), 0.15, 0.35),
        "capitals": vote(share("n_upper", letters), 0.2, 0.5, letters > 0),
        "digits": vote(share("n_digits", c("word_chars")), 0.1, 0.3),
        "shouting": vote(share("n_shouts", c("n_words")), 0.1, 0.4),
    }


def estimate_accuracies(votes: np.ndarray, texts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over distinct vote patterns.

    ``votes`` has a row for each pattern, ``texts`` how many texts have it.
    Returns each pattern's probability of good text, each rule's chance of
    voting good on good and on bad texts, and the share of good texts. It
    starts from the share of good votes. A rule is never taken to be worse
    than chance, so the two classes can't change places.
    """
    good, said = votes == 1, votes >= 0
    belief = (good.sum(1) + 1) / (said.sum(1) + 1.25)
    chances, prior = np.zeros((2, votes.shape[1])), 0.5
    for _ in range(rounds if texts.sum() else 0):
        for side, weight in enumerate((texts * belief, texts * (1 - belief))):
            # Two made-up votes on each side keep chances away from 0 and 1.
            chances[side] = (weight @ good + (2 if side == 0 else 1)) / (weight @ said + 3)
        chances[1] = np.minimum(chances[1], chances[0])
        prior = np.clip((texts @ belief + 1) / (texts.sum() + 2), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + np.where(good, np.log(chances[0] / chances[1]), np.where(said, np.log((1 - chances[0]) / (1 - chances[1])), 0)).sum(1)
        belief = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return belief, chances, float(prior)


def judge(counted: DataFrame, counts: str = "counts", into: str = "quality") -> DataFrame:
    """Adds each text's probability of being good, from the votes over all rows.

    ``counted`` has a struct made by ``text_counts``; it is read twice. The
    driver gets one row for each distinct pattern of votes, at most three to the
    power of the number of rules.
    """
    rules = rule_votes(counts)
    pattern = F.concat_ws(",", *rules.values())
    seen = counted.groupBy(pattern.alias("votes")).count().toPandas().sort_values("votes")
    votes = np.array([[int(v) for v in row.split(",")] for row in seen["votes"]], int).reshape(-1, len(rules))
    belief, _, _ = estimate_accuracies(votes, seen["count"].to_numpy(float))
    table = counted.sparkSession.createDataFrame(list(zip(seen["votes"].tolist(), belief.tolist(), strict=True)), f"_votes string, `{into}` double")
    return counted.withColumn("_votes", pattern).join(F.broadcast(table), "_votes", "left").drop("_votes")
