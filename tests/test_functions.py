"""Column functions against the rules they implement, on small rows built here."""

from __future__ import annotations

import html
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from termsmith.functions.dates import is_usable_format, iso_or_raw, parse_date
from termsmith.functions.hashing import sha1_bucket
from termsmith.functions.text import WHITE_SPACE, clean_cell, html_unescape
from termsmith.operators.parse import tag_pieces


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_entities_decode_once_by_html5_rules(spark):
    values = ["&amp;amp;", "&copy", "&#150;", "&notit;", "&bogus;", "R&D", "&#0;", "&#x110000;", "&nbsp;"]
    assert _one(spark, values, html_unescape) == [html.unescape(v) for v in values]
    assert _one(spark, values, html_unescape)[:6] == ["&amp;", "©", "–", "¬it;", "&bogus;", "R&D"]


def test_trim_strips_unicode_white_space_only(spark):
    values = [None, "  a b\t", "\xa0x\u3000", "\u200by\ufeff", " z "]
    assert _one(spark, values, clean_cell) == ["", "a b", "x", "\u200by\ufeff", "z"]


@pytest.mark.parametrize(
    "fmt,value,expected",
    [
        ("%d/%m/%y %H:%M", "1/2/69 3:4", "1969-02-01"),
        ("%d/%m/%y %H:%M", "01/02/68 03:04", "2068-02-01"),
        ("%d/%m/%y %H:%M", "01/02/16  10:05", "2016-02-01"),
        ("%d/%m/%y %H:%M", "31/02/16 10:05", None),
        ("%d/%m/%y %H:%M", "27/07/2016 10:05", None),
        ("%Y-%m-%d %H:%M:%S", "2016-07-27 10:05:09", "2016-07-27"),
        ("%Y-%m-%d %H:%M:%S", "2016-7-7 1:2:3", "2016-07-07"),
        ("%Y-%m-%d %H:%M:%S", "2016-07-27", None),
        ("%Y-%m-%d %H:%M:%S", "2016-07-27 24:00:00", None),
        ("%d/%m/%Y %H:%M", "29/02/2019 10:00", None),
        ("%d/%m/%Y %H:%M", "29/02/2020 10:00", "2020-02-29"),
        ("%d/%m/%Y %H:%M", "unknown", None),
        ("%d/%m/%Y %H:%M", "", None),
    ],
)
def test_dates_follow_strptime(spark, fmt, value, expected):
    got = _one(spark, [value], lambda c: F.date_format(parse_date(c, fmt), "yyyy-MM-dd"))[0]
    assert got == expected
    assert got == (brute.strict_date(value, fmt) if value else None)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 31), st.integers(1, 12), st.integers(0, 99), st.integers(0, 23), st.integers(0, 59),
    st.booleans(), st.booleans(),
)
def test_dates_agree_with_python_on_generated_values(spark, d, m, y, hh, mm, pad, wide):
    fmt = "%d/%m/%y %H:%M"
    value = (f"{d:02d}/{m:02d}/{y:02d}" if pad else f"{d}/{m}/{y:02d}") + ("  " if wide else " ") + f"{hh}:{mm:02d}"
    got = _one(spark, [value], lambda c: iso_or_raw(c, fmt))[0]
    try:
        expected = datetime.strptime(value, fmt).strftime("%Y-%m-%d")
    except ValueError:
        expected = value
    assert got == expected


def test_sha1_bucket_vectors(spark):
    df = spark.createDataFrame([("lung", "UBERON:0002048"), ("café", "HP:0000002")], "l string, o string")
    for n, expected in [(16, [9, 13]), (32, [25, 13]), (7, [1, 2])]:
        got = [r[0] for r in df.select(sha1_bucket(F.col("l"), F.col("o"), n)).collect()]
        assert got == expected
        assert got == [brute.sha1_bucket(a, b, n) for a, b in [("lung", "UBERON:0002048"), ("café", "HP:0000002")]]


def test_tag_pieces(spark):
    values = ["a| |b", "|", " x ||y|", ""]
    assert _one(spark, values, tag_pieces) == [["a", "b"], [], ["x", "y"], []]


def test_white_space_set_is_the_unicode_property():
    import unicodedata

    assert all(unicodedata.category(c) in ("Zs", "Zl", "Zp", "Cc") for c in WHITE_SPACE)
    assert "\u200b" not in WHITE_SPACE and "\ufeff" not in WHITE_SPACE


@pytest.mark.parametrize(
    ("fmt", "value", "expected"),
    [
        ("%d %b %Y", "3 Mar 2021", "2021-03-03"),
        ("%B %d, %Y", "december 31, 1999", "1999-12-31"),
        ("%Y-%m-%d %I:%M %p", "2020-02-29 11:05 PM", "2020-02-29"),
        ("%Y-%m-%d %I:%M", "2020-02-29 13:05", None),
        ("%Y-%m-%d %H:%M:%f", "2020-02-29 13:05:123456", "2020-02-29"),
        ("%Y %j", "2020 366", "2020-12-31"),
    ],
)
def test_month_names_and_day_numbers(spark, fmt, value, expected):
    assert _one(spark, [value], lambda c: F.date_format(parse_date(c, fmt), "yyyy-MM-dd"))[0] == expected


def test_usable_formats():
    assert is_usable_format(None) and is_usable_format("%d %b %Y")
    assert not is_usable_format("%Y-%Q") and not is_usable_format("%Y %")
