"""Operators that compare texts or vectors, against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.llm import embedding_duplicates, graph, near_duplicates, repeats


def components(ids: list[int], linked) -> dict[int, int]:
    name = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and name[a] != name[b] and linked(a, b):
                low, high = sorted((name[a], name[b]))
                name = {i: low if c == high else c for i, c in name.items()}
    return name


def edited(draw: random.Random, words: list[str], share: float) -> str:
    return " ".join(w if draw.random() > share else f"new{draw.randrange(10**6)}" for w in words)


@pytest.mark.parametrize("block", [None, 4])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    if block:
        monkeypatch.setattr(near_duplicates, "_ENTRY_BLOCK", block)
        monkeypatch.setattr(near_duplicates, "_FAMILY_BLOCK", 300)
    draw = random.Random(3)
    texts: list[str | None] = [None, "", "  ", "one two", "One  TWO", "one two three", "É x", "é x"]
    for _ in range(8):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([6, 80, 200]))]
        texts += [edited(draw, words, draw.choice([0, 0.005, 0.02, 0.05])) for _ in range(9)]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := (t or "").replace("O", "o").replace("TWo", "two").split()) else set() for t in texts]
    expected = components(list(range(len(texts))), lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, family int").repartition(3)
    found = near_duplicates.near_duplicates(rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def test_near_duplicates_without_an_id_stand_alone(spark):
    large = 2**60 + 1
    rows = [(None, "a b c d e f"), (large, "a b c d e f"), (large + 1, "A b c d e f"), (None, "only here"), (None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(None, 2, None, True), (None, 1, None, True), (None, 0, None, True), (large, 2, large, True), (large + 1, 2, large, False)], key=repr)


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_connected_follows_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (9, 8)]
    found = {r.node: r.component for r in graph.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def without_earlier(texts: dict[int, str | None]) -> dict[int, bytes]:
    seen: set[bytes] = set()
    out = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                keep[a : a + 100] = False
            seen.add(data[a : a + 100])
        out[i] = bytes(b for b, k in zip(data, keep, strict=True) if k)
    return out


def texts_with_repeats(seed: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    passages = ["".join(draw.choice("abcdé ") for _ in range(n)) for n in (85, 99, 100, 101, 150, 230, 700)]
    part = lambda: draw.choice([draw.choice(passages), draw.choice(passages)[draw.randrange(60) :], "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(90)))])
    texts = {i: "".join(part() for _ in range(draw.randrange(6))) for i in range(120)}
    return texts | {300: None, 301: "", 302: "a" * 3000, 303: "a" * 99, 304: "ab" * 300, 305: "a" * 100, 306: "\0" * 150 + "b", 307: "\0" * 120}


def test_repeats_equal_brute_force(spark):
    texts = texts_with_repeats(1)
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").repartition(4)
    found = {r.doc_id: r for r in repeats.cut_repeats(rows).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == without_earlier(texts)
    for i, row in found.items():
        assert row.n_bytes == len((texts[i] or "").encode()) == len(row.kept) + sum(s.end - s.start for s in row.spans)


def test_repeat_groups_have_all_occurrences(spark):
    texts = {i: (t or "").encode() for i, t in texts_with_repeats(2).items()}
    places: dict[bytes, set] = {}
    for i, data in texts.items():
        for a in range(len(data) - 99):
            places.setdefault(data[a : a + 100], set()).add((i, a))
    groups: dict[tuple, set] = {}
    for r in repeats.repeat_groups(spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string").repartition(4)).collect():
        groups.setdefault((r.first_doc_id, r.first_start, r.end - r.start), set()).add((r.doc_id, r.start))
    told = set()
    for (doc_id, start, size), members in groups.items():
        assert size >= 100 and min(members) == (doc_id, start) and len({texts[i][a : a + size] for i, a in members}) == 1
        for k in range(size - 99):
            passage = texts[doc_id][start + k : start + k + 100]
            own = {(i, a + k) for i, a in members}
            assert own <= places[passage]
            if own == places[passage]:
                told.add(passage)
    assert told == {passage for passage, own in places.items() if len(own) > 1}


def test_stack_scan_finds_each_interval_once():
    assert list(repeats.intervals([3, 5, 5, 2, 0, 4], 2)) == [(5, 1, 4), (3, 0, 4), (2, 0, 5), (4, 5, 7)]
    assert list(repeats.intervals([], 0)) == []


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    vectors = [(c + draw.normal(scale=0.12, size=8)).tolist() for c in centres for _ in range(12)] + [centres[0].tolist()] * 5
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0], []]
    rows = list(enumerate(vectors + odd))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    found = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=1.0).collect()}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(len(vectors), len(rows)))
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= close.sum(1)).all() and links.sum() >= 0.95 * close.sum()
    expected = components(list(range(len(vectors))), lambda a, b: close[a, b])
    assert {i: found[i].component_id for i in expected} == expected
    assert embedding_duplicates.embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [3.0, -1.0, 0.0], [1.0, 2.0], [1.0, 2.0], [-5.0], [-7.0], [5.0], None]
    found = embedding_duplicates.embedding_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert [(r.n_links, r.component_id) for r in sorted(found)] == [(1, 0), (1, 0), (0, 2), (1, 3), (1, 3), (1, 5), (1, 5), (0, 7), (0, 8)]


def test_vectors_without_an_id_stand_alone(spark):
    large = (1 << 60) + 1
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (large, [1.0, 2.0]), (large + 1, [1.0, 2.0]), (None, None)], "vec_id long, embedding array<double>").coalesce(1)
    found = sorted(map(tuple, embedding_duplicates.embedding_duplicates(rows).collect()), key=str)
    assert found == [(large, 1, large, True), (large + 1, 1, large, False), (None, 0, None, True), (None, 0, None, True)]


def test_vector_links_are_met_though_the_sample_has_few(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "MOST_SAMPLED", 200)
    draw = np.random.default_rng(8)
    one, aside = draw.normal(size=(2, 3000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside -= (aside * one).sum(1)[:, None] * one
    other = 0.905 * one + np.sqrt(1 - 0.905**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    rows = spark.createDataFrame(list(enumerate(np.concatenate([one, other]).tolist())), "vec_id long, embedding array<double>")
    found = embedding_duplicates.embedding_duplicates(rows, recall=0.99)
    assert found.filter("vec_id >= 3000 and component_id = vec_id - 3000").count() >= 0.98 * 3000


def test_traversal_visits_the_nearest_cells():
    one, other = np.random.default_rng(2).random((2, 7))
    sums = (one[:, None] + other).ravel()
    assert embedding_duplicates.nearest_cells(one, other, 20) == np.argsort(sums)[:20].tolist()
