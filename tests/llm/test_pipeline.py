"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starloom.llm import repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(10**6)}" for _ in range(words))


@pytest.fixture()
def documents(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)


def test_equal_rows_leave_one_whole_document(spark, documents):
    one, other, third = prose(1), prose(2), prose(3)
    # The same row twice, and an id that two different texts share.
    docs = documents([(1, one), (1, one), (2, other), (2, third), (3, " "), (3, " ")])
    kept = corpus_pipeline.one_of_each(spark, docs, "").checkpoint()
    expected = sorted([(1, one), (2, other), (2, third), (3, " ")])
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == expected
    cut = corpus_pipeline.without_repeats(spark, kept, "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in cut.collect()) == [(i, t, len(t)) for i, t in expected]


def test_first_of_equal_rows_is_not_cut(spark, documents):
    text = prose(4)
    docs = documents([(7, text), (7, text), (8, text), (None, text), (None, "short")])
    found = repeats.cut_repeats(docs).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == [(0, ""), (0, "short"), (7, ""), (7, text), (8, "")]
    assert sorted(r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()) == ["", "", "", "short", text]


def test_near_copies_from_80_percent_on_leave_one(spark, documents):
    one, other = prose(5, 204).split(), prose(6, 204).split()
    # Each changed word takes five of 200 shingles: with four changes 180 of 220 are shared, with five 175 of 225.
    changed = lambda words, n: " ".join(f"new{i}" if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words))
    docs = documents([(1, changed(one, 0)), (2, changed(one, 4)), (3, changed(other, 0)), (4, changed(other, 5))])
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [1, 3, 4]


def test_a_document_without_an_id_is_dropped_only_for_a_kept_copy(spark, documents):
    one, other, third = prose(8), prose(9), prose(10)
    docs = documents([(None, one), (5, one), (None, other), (None, other), (6, third)])
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, one), (None, other), (6, third)} and len(kept) == 3


def test_columns_named_like_those_of_a_stage_are_kept(spark, documents):
    docs = documents([(1, prose(11)), (1, prose(12)), (2, prose(11))]).selectExpr("*", "99 as row_id", "98 as _place", "97 as found", "96 as kept")
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.without_repeats, corpus_pipeline.with_language):
        rows = stage(spark, docs, "")
        assert rows.columns == docs.columns
        assert {(r.row_id, r["_place"], r.found, r.kept) for r in rows.collect()} == {(99, 98, 97, 96)}
