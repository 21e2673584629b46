"""Column functions: addresses, amounts, tokens, prefixes and positions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import text as X
from starloom.functions.dates import try_parse_date


ADDRESSES = [
    ("100 MAIN ST", 100, "MAIN ST"),
    ("100 1ST AVE", 100, "1ST AVE"),
    ("12-14 OAK RD", 1214, "-14 OAK RD"),
    ("1ST AVE", 1, "ST AVE"),
    ("HWY 30", -1, "HWY 30"),
    (" 7 ELM ST", -1, "7 ELM ST"),
    ("500", 500, "n.a."),
]


@pytest.mark.parametrize("address,number,street", ADDRESSES)
def test_address_parts(spark, address, number, street):
    row = spark.createDataFrame([(address,)], "a string").select(
        X.house_number(F.col("a")).alias("n"), X.street_name(F.col("a")).alias("s")).first()
    assert (row.n, row.s) == (number, street)


def test_amounts_drop_commas_and_default_to_zero(spark):
    df = spark.createDataFrame([("1,234.5675",), ("#VALUE!",), (None,), ("",)], "a string")
    got = [r.v for r in df.select(X.parse_amount(F.col("a"), 15, 3).alias("v")).collect()]
    assert got == [Decimal("1234.568"), Decimal("0.000"), Decimal("0.000"), Decimal("0.000")]


def test_amount_rejects_other_text(spark):
    df = spark.createDataFrame([("12abc",)], "a string")
    with pytest.raises(Exception):
        df.select(X.parse_amount(F.col("a"), 15, 3)).collect()


def test_whitespace_tokens_split_no_break_space(spark):
    # made up for the test: a no-break space and a tab between words
    text = "Word word,\tcafé  end"
    row = spark.createDataFrame([(text,)], "t string").select(X.whitespace_tokens(F.col("t")).alias("w")).first()
    assert row.w == text.split()


def test_alpha_tokens_keep_plain_lowercase_words(spark):
    text = "The café is half-open, 42 ok Words"
    row = spark.createDataFrame([(text,)], "t string").select(X.alpha_tokens(F.col("t")).alias("w")).first()
    assert row.w == ["the", "is", "ok", "words"]


@pytest.mark.parametrize("a,b,prefix", [("flower", "flows", "flow"), ("dog", "car", ""),
                                        ("same", "same", "same"), ("", "x", "")])
def test_common_prefix(spark, a, b, prefix):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        X.common_prefix(F.col("a"), F.col("b")).alias("p")).first()
    assert row.p == prefix


@pytest.mark.parametrize("text,needle,pos", [("hello world", "world", 6), ("abc", "x", -1), ("abc", "", 0),
                                             ("ñandú the", "the", 6)])
def test_find_text(spark, text, needle, pos):
    row = spark.createDataFrame([(text,)], "t string").select(X.find_text(F.col("t"), needle).alias("p")).first()
    assert row.p == text.find(needle)


def test_only_dates_in_the_given_form_are_read(spark):
    texts = [" 2022-01-05 ", "2022-1-5", "2022-01-05T1", "2022", "2022-02-30", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", try_parse_date(F.col("t")).cast("string").alias("d"))
    assert {r.i: r.d for r in rows.collect() if r.d} == {0: "2022-01-05"}
