"""Operators on single texts, against plain versions, libraries and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import language, packing, quality, token_counts, token_ids, toxicity, wavelet
from starloom.llm.bpe import BpeTables, RankEncoder, TextEncoder

ODD = ["", " ", "  a  b \n c\n\n d  ", " lead", "trail ", "<|endoftext|>x  <|endoftext|> y", "don't I'LL we've 's", "ÀÉ ñandú ß Σας ΟΔΟΣ İstanbul", "日本語 123 4567 ٣٤",
       "\x1c a\x1cb \x85 x y  z", "x" * 3000, "ab" * 400, " \t\t x\t y", "😀😀 ok 👍🏽", "￿ q ￾ r", "a" * 16, "\r\n\r\nfoo\r\n bar   ", "... !!! $$$ ***", None]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name: str, texts: list[str | None]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(file(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def some_texts(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    parts = ["the", "ing", "tion", "re", "un", "straße", "Ö", "café", "42", "'s", ",", ".\n", "  ", "ly", "XX", "!"]
    return ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("kind", [TextEncoder, RankEncoder])
def test_ids_equal_the_library(name, kind):
    texts = ODD + some_texts(1, 150)
    ids, counts = kind(BpeTables.from_file(file(name))).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected(name, texts)


def test_ids_round_trip_and_counts(spark):
    texts = ODD + some_texts(2, 40)
    name = file("byte_bpe_50k.json")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", token_ids.encode(F.col("text"), name).alias("ids"), token_counts.count_tokens(F.col("text"), name, texts[:30][5:10]).alias("n"))
    out = {r.doc_id: r for r in found.select("*", token_ids.decode(F.col("ids"), name).alias("back")).collect()}
    for i, ids in enumerate(expected("byte_bpe_50k.json", texts)):
        assert np.frombuffer(out[i].ids, "<u4").tolist() == ids
        assert (out[i].n, out[i].back) == (len(ids), texts[i] or "")
    both = rows.select("doc_id", token_ids.round_trip(F.col("text"), name).alias("both")).select("doc_id", "both.*")
    assert {r.doc_id: (r.ids, r.decoded) for r in both.collect()} == {i: (r.ids, r.back) for i, r in out.items()}
    assert str(both._jdf.queryExecution().executedPlan()).count("ArrowEvalPython") == 1


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 40, 3000)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    matrix = wavelet.WaveletMatrix(len(ids), [p.tobytes() for p in matrix.planes], matrix.ones.tobytes())
    assert matrix.tokens().tolist() == ids.tolist()
    assert [matrix.token_at(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 7, 39, 41, 64):
        at = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(at) and matrix.count(token, 1234) == (at < 1234).sum()
        assert [matrix.find(token, k) for k in range(len(at) + 1)] == [*at, -1]
    assert wavelet.WaveletMatrix.build(ids[:0], 6).tokens().tolist() == []


def test_token_files_keep_order_and_starts(spark, tmp_path):
    texts = ODD + some_texts(3, 60)
    rows = spark.createDataFrame([(7 * i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    wavelet.write_token_files(rows, str(tmp_path / "files"), file("byte_bpe_50k.json"), end_id=2, shard_tokens=500)
    found, start = wavelet.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect(), 0
    for row, ids in zip(found, expected("byte_bpe_50k.json", texts), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2] and row.start == start
        start += len(ids) + 1


def test_packing_keeps_every_token_without_gaps(spark):
    texts = ODD + some_texts(4, 80)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(rows, file("word_bpe_49k.json"), capacity=64, most_open=4).collect()
    for i, ids in enumerate(expected("word_bpe_49k.json", texts)):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*ids, 0]
        assert all(p.length == 64 for p in own[:-1])
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_documents_without_an_id_leave_large_ids_alone(spark, tmp_path):
    large = (1 << 60) + 1
    rows = spark.createDataFrame([(None, "one two"), (large, "three"), (None, None), (5, "four"), (5, "four")], "doc_id long, text string").coalesce(1)
    end = lambda name, texts: [[*ids, 2] for ids in expected(name, texts)]
    pieces = packing.pack(rows, file("word_bpe_49k.json"), end_id=2).collect()
    found = sorted(((p.doc_id or 0, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces), key=str)
    assert found == sorted(zip([0, large, 0, 5, 5], end("word_bpe_49k.json", ["one two", "three", None, "four", "four"]), strict=True), key=str)
    wavelet.write_token_files(rows, str(tmp_path / "files"), file("byte_bpe_50k.json"), end_id=2)
    files = wavelet.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in files] == [5, 5, large, None, None]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in files]
    assert ids[:3] == end("byte_bpe_50k.json", ["four", "four", "three"]) and sorted(ids[3:]) == sorted(end("byte_bpe_50k.json", ["one two", None]))


def test_no_documents_give_no_tokens(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, file("word_bpe_49k.json")).count() == 0
    wavelet.write_token_files(none, str(tmp_path / "files"), file("byte_bpe_50k.json"), end_id=2)
    assert wavelet.read_token_files(spark, str(tmp_path / "files")).count() == 0


def test_fullest_sequence_closes_first():
    open_ones = packing.OpenSequences(10, 2)
    assert [open_ones.place(n) for n in (7, 5, 3, 6, 4, 8, 5)] == [(0, 0), (1, 0), (0, 7), (2, 0), (2, 6), (3, 0), (1, 5)]
    open_ones = packing.OpenSequences(10, 1)
    assert [open_ones.place(n) for n in (9, 5, 1)] == [(0, 0), (1, 0), (1, 5)]


def test_quality_counts_equal_a_plain_version():
    texts = [*ODD, "a a a a a\n\na a a\n \n", "one two\none two\nOne two\n x | y ## z", *some_texts(5, 30)]
    found = quality.count_text(texts)
    for text, row in zip(texts, found.itertuples(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = Counter(runs)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {i + k for i, run in enumerate(runs) if twice[run] > 1 for k in range(3)}
        assert row[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_votes_find_the_bad_texts(spark):
    good = ["Plain words make a calm and readable line of text here. " * 1 + w for w in some_texts(6, 60)]
    bad = ["BUY!! NOW!! " * 20, "$$$ *** win### cash$$$ " * 15]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*["A calm line of plain readable words " + str(i) for i in range(60)], *bad, None])], "doc_id long, text string")
    assert len(good) == 60
    judged = {r.doc_id: r.quality for r in quality.judge(rows.select("doc_id", quality.text_counts(F.col("text")).alias("counts"))).collect()}
    assert min(judged[i] for i in range(60)) > 0.5 > max(judged[60], judged[61])
    assert quality.judge(rows.limit(0).select("doc_id", quality.text_counts(F.col("text")).alias("counts"))).count() == 0


def _language_texts(draw: random.Random, lang: str) -> str:
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ver", "ung", "ei"], "cc": ["ção", "nh", "qu", "es"]}[lang]
    return " ".join("".join(draw.choice(sounds) for _ in range(3)) for _ in range(30))


def test_languages_on_held_out_texts(spark):
    draw = random.Random(8)
    rows = [(lang, _language_texts(draw, lang)) for lang in ("aa", "bb", "cc") for _ in range(40)]
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "x"), ("dd", None)], "lang string, text string"))
    asked = [(lang, _language_texts(draw, lang)) for lang in ("aa", "bb", "cc") for _ in range(20)]
    found = spark.createDataFrame([*asked, ("und", None), ("und", ""), ("und", "123 !!")], "lang string, text string").select("lang", language.identify(model, F.col("text")).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 for r in found)
    none = language.fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert none.decode is not None and none.languages == []


@pytest.mark.parametrize("languages", [2, 3, 5, 9, 40])
def test_codewords_differ(languages):
    codes = language.codewords(languages)
    assert len({tuple(c) for c in codes}) == languages


def test_toxicity_on_held_out_texts():
    draw = random.Random(9)
    plain = lambda: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(80))
    # "zorgle" and "quimp" stand for insults.
    toxic = lambda: f"{plain()} {draw.choice(['zorgle', 'quimp'])} {plain()} zorgle"
    texts = [*(toxic() for _ in range(60)), *(plain() for _ in range(200))]
    model = toxicity.ToxicityModel.fit(texts, np.arange(260) < 60)
    assert min(model.score(toxic()) for _ in range(30)) > 0.7 > 0.3 > max(model.score(plain()) for _ in range(30))
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert toxicity.ToxicityModel.fit([], np.zeros(0)).score("x") == 0.5
