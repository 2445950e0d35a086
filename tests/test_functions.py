"""Column helpers: Unicode trimming, strict numbers, keys, percent-encoding."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statlake.functions.text import (
    html_escape, html_unescape, object_key, query_string_url, strict_decimal, strict_double,
    strip_ws, unsafe_name_reason, url_folder,
)
from statlake.sinks.objects import object_path

WHITESPACE = " \t\r\n  　  "


def test_strip_removes_all_unicode_whitespace(spark):
    rows = [(" a b\t",), (" PRS1 ",), ("\t\r\n",), (None,), ("x　",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(strip_ws("s")).collect()]
    assert got == ["a b", "PRS1", "", None, "x"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=WHITESPACE + "abcXYZ01 ", max_size=12))
def test_strip_laws(spark, text):
    row = spark.createDataFrame([(text,)], "s string").select(
        strip_ws("s").alias("once"), strip_ws(strip_ws("s")).alias("twice")).first()
    assert row.once == row.twice
    assert row.once == text.strip(WHITESPACE)


def test_strict_double_accepts_numbers(spark):
    rows = [("  1.5",), ("-3",), ("1.23457e+06",), ("2E-3",), (".5",), ("7.",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(strict_double("s")).collect()]
    assert got == [1.5, -3.0, 1234570.0, 0.002, 0.5, 7.0, None]


@pytest.mark.parametrize("bad", ["-", "   ", "", "1.5d", "abc", "NaN", "1,5"])
def test_strict_double_fails_on_junk(spark, bad):
    df = spark.createDataFrame([("1.0",), (bad,)], "s string").select(strict_double("s"))
    with pytest.raises(PySparkException):
        df.collect()


def test_strict_decimal_makes_point_one_plus_point_two_exact(spark):
    df = spark.createDataFrame([("0.1",), ("0.2",)], "s string")
    total = df.agg(F.sum(strict_decimal("s")).cast("double")).first()[0]
    assert total == 0.3


def test_object_key_and_folder(spark):
    df = spark.createDataFrame([("https://h.example/pub/a/", "x.txt"), ("https://h.example/b/", None)],
                               "d string, n string")
    got = [r[0] for r in df.select(object_key(url_folder(F.col("d")), F.col("n"))).collect()]
    assert got == ["h.example/pub/a/x.txt", None]


def test_unsafe_name_reasons(spark):
    names = ["../x", "a/b", "a\\b", "", ".", "..", ".hidden", "_tmp.lock", "ok.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(unsafe_name_reason("n")).collect()]
    assert got == ["escapes"] * 6 + ["hidden", "hidden", None]


def test_html_escape_round_trip(spark):
    df = spark.createDataFrame([("a&b<c>d",), (None,)], "s string")
    got = df.select(html_escape(F.col("s")).alias("e")).select(
        "e", html_unescape(F.col("e")).alias("u")).collect()
    assert got[0].e == "a&amp;b&lt;c&gt;d" and got[0].u == "a&b<c>d"
    assert got[1].e == ""


def test_query_string_encodes_like_rfc3986(spark):
    df = spark.createDataFrame([("https://api.example/x",)], "base string")
    params = F.array(F.struct(F.lit("drill downs").alias("key"), F.lit("A~b*c").alias("value")),
                     F.struct(F.lit("m").alias("key"), F.lit("P").alias("value")))
    got = df.select(query_string_url(F.col("base"), params)).first()[0]
    assert got == "https://api.example/x?drill%20downs=A~b%2Ac&m=P"
    empty = df.select(query_string_url(F.col("base"), F.array().cast(
        "array<struct<key:string,value:string>>"))).first()[0]
    assert empty == "https://api.example/x"


def test_folders_of_both_schemes_stay_apart(spark):
    urls = spark.createDataFrame([("https://h/d/",), ("http://h/d/",), ("file:///srv/d/",)], "u string")
    assert [r[0] for r in urls.select(url_folder("u")).collect()] == ["h/d", "http://h/d", "srv/d"]
    assert object_path("/store", "http://h/d/a") == "/store/http:/h/d/a"
