"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random

import pytest

from starloom.llm import spelling

WORDS = "word string, n long"


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        others = sorted(((-m, w) for w, m in counts.items() if near(word, w)))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[word] = (form, n, len(others), counts[form] if form else None)
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {w: (form, roots[w], *rest) for w, (form, *rest) in found.items()}


@pytest.mark.parametrize(("letters", "lengths", "size"), [("ab", (1, 7), 150), ("abcdeéÿz", (2, 5), 400), ("aé", (30, 33), 60)])
def test_variants_equal_a_comparison_of_all_words(spark, letters, lengths, size):
    draw = random.Random(size)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(*lengths))) for _ in range(size)]
    for word in draw.sample(words, size // 3):  # near copies, also of long words
        at = draw.randrange(len(word))
        words += [word[:at] + draw.choice(letters) + word[at:], word[:at] + word[at + 1 :] or "a"]
    counts = {w: draw.choice([1, 2, 3, 4, 8, 30, 100]) for w in words}
    table = spark.createDataFrame(list(counts.items()), WORDS).repartition(3)
    found = spelling.spelling_variants(table).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)


def test_a_very_long_word_and_no_words(spark):
    long = "ab" * 200_000
    table = spark.createDataFrame([(long, 5), (long + "a", 50), ("other", 3)], WORDS)
    found = {r.word: (r.root == long + "a", r.n_near) for r in spelling.spelling_variants(table).collect()}
    assert found == {long: (True, 1), long + "a": (True, 1), "other": (False, 0)}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Été été ÉTÉ straße", None, "", "x1straße_STRASSE straße-straße", "straße 中straße", "ab ab ab ab"]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"), least_length=3, least_count=1).collect()
    # Only A to Z are lower-cased, and other scripts end a word.
    assert {r.word: r.n for r in found} == {"Été": 1, "été": 1, "ÉtÉ": 1, "straße": 6, "strasse": 1}
    frequent = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.word: r.n for r in frequent.collect()} == {"straße": 6}
