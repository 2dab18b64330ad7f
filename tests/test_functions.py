"""Column expressions: header months, label stripping, number text and safe division."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesmart.functions import month_from_headers, safe_ratio, strip_outer_space, whole_number_text

HEADER_CASES = [
    ("2015年", "1月", dt.date(2015, 1, 1)),
    ("2015年", "１２月", dt.date(2015, 12, 1)),
    ("2015年度", "1～3月", dt.date(2015, 3, 1)),
    ("2015年", "13月", None),
    ("2015年", "0月", None),
    ("2015年", "年計", None),
    ("2015年", None, None),
    ("1999年", "1月", None),
    ("平成27年", "1月", None),
    ("２０１５年", "1月", None),
    ("20１５年", "２月", dt.date(2015, 2, 1)),
    (None, "1月", None),
]


def test_header_months(spark):
    df = spark.createDataFrame(HEADER_CASES, "y string, m string, expected date")
    got = df.select("expected", month_from_headers(F.col("y"), F.col("m")).alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_strip_outer_space_handles_ideographic_space_and_tabs(spark):
    cases = ["　第８表ー１　", " a b ", "\ta\n", "x", "", "　"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    assert [r.t for r in df.select(strip_outer_space("s").alias("t")).collect()] == [c.strip() for c in cases]


def test_whole_number_text(spark):
    df = spark.createDataFrame([(688.0,), (1.25,), (2.0,), (0.0,), (None,), (-3.0,)], "v double")
    assert [r.t for r in df.select(whole_number_text("v").alias("t")).collect()] == ["688", "1.25", "2", "0", None, "-3"]


@pytest.mark.parametrize("a,b,expected", [(1.0, 2.0, 0.5), (1.0, 0.0, None), (None, 1.0, None), (1.0, None, None),
                                          (1e308, 1e-308, None)])
def test_safe_ratio(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    assert df.select(safe_ratio("a", "b").alias("r")).first().r == expected


def test_text_months_are_parsed_with_an_explicit_format(spark):
    from seriesmart.plans.indicators import with_year
    df = spark.createDataFrame([("2015-03-01", 1.0)], "month string, value double")
    row = with_year(df).first()
    assert (row.month, row.year) == (dt.date(2015, 3, 1), 2015)


from hypothesis import given, settings
from hypothesis import strategies as st

# white space of every kind Python strips, plus characters it keeps (zero-width space, BOM, text)
_SPACE_ALPHABET = ["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", " ", "\x85", "\xa0", "\u1680",
                   "\u2000", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000", "\u200b", "\ufeff",
                   "a", "表"]


_WIDE = str.maketrans("0123456789", "０１２３４５６７８９")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(2000, 2099), st.integers(1, 12), st.booleans(), st.sampled_from(["", "度", " 計"])),
                min_size=1, max_size=40))
def test_headers_written_from_a_month_give_it_back(spark, months):
    rows = []
    for year, month, wide, suffix in months:
        last, number = str(year)[2:], str(month)
        if wide:
            last, number = last.translate(_WIDE), number.translate(_WIDE)
        rows.append((f"20{last}年{suffix}", f"{number}月", dt.date(year, month, 1)))
    df = spark.createDataFrame(rows, "y string, m string, expected date")
    got = df.select("expected", month_from_headers(F.col("y"), F.col("m")).alias("got")).collect()
    assert [row.got for row in got] == [row.expected for row in got]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(_SPACE_ALPHABET, max_size=8), min_size=1, max_size=40))
def test_strip_agrees_with_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r.t for r in df.select(strip_outer_space("s").alias("t")).collect()] == [t.strip() for t in texts]
