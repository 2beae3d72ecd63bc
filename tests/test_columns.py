"""Column steps on literal values, evaluated in ANSI mode."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoptrail.functions import columns as C
from shoptrail.operators.listings import page_count


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, want", [("12,900", 12900), ("", None), (" 7 ", 7), ("1.5", None), (None, None)])
def test_clean_number(spark, text, want):
    assert one(spark, C.clean_number, text) == want


@pytest.mark.parametrize("text, want", [("12,900원 (개당 430원)", 12900), ("12,900", 12900), ("원", None)])
def test_clean_won_price(spark, text, want):
    assert one(spark, C.clean_won_price, text) == want


def test_labels_and_quotes(spark):
    assert one(spark, C.rating, "평점4.8") == Decimal("4.8")
    assert one(spark, lambda c: C.integer_text(C.strip_label(c, C.CURRENT_PAGE_LABEL)), "현재 페이지3") == 3
    assert one(spark, C.strip_quotes, "a\"b'c") == "abc"
    assert one(spark, C.strip_digits, "3단 캣타워1,234") == "단 캣타워,"
    assert one(spark, C.first_line, "a\nb") == "a"


@pytest.mark.parametrize("text, want", [("2021.03.", date(2021, 3, 1)), ("", None), ("2021.13.", None)])
def test_month_to_date(spark, text, want):
    assert one(spark, C.month_to_date, text) == want


@pytest.mark.parametrize("text, want", [("22.03.15.", date(2022, 3, 15)), ("22.02.30.", None)])
def test_short_date(spark, text, want):
    assert one(spark, C.short_date, text) == want


@pytest.mark.parametrize(
    "marker, page, nxt",
    [("N=a:rev.page,i:12", 12, "N=a:rev.page,i:13"), ("i:1,i:9x", 9, "i:1,i:10x"), ("N=a", None, None),
     ("i:x", None, None)],
)
def test_markers(spark, marker, page, nxt):
    assert one(spark, C.marker_page, marker) == page
    assert one(spark, C.next_marker, marker) == nxt


@pytest.mark.parametrize("day, year, week, iso", [(date(2024, 12, 30), 2024, "01", 2025), (date(2023, 1, 1), 2023, "52", 2022)])
def test_week_partition(spark, day, year, week, iso):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(F.year("d"), C.week_label("d"), C.iso_year("d")).first()
    assert tuple(row) == (year, week, iso)


@pytest.mark.parametrize("total, want", [(0, 0), (80, 1), (81, 2), (801, 10), (-5, 0), (None, None)])
def test_page_count_integers(spark, total, want):
    df = spark.createDataFrame([(total,)], "total bigint")
    assert df.select(page_count("total")).first()[0] == want


def test_whitespace_split_and_case(spark):
    from shoptrail.operators.reviews import review_words

    text = "Good　good Nice\n\tNICE!  x"
    got = one(spark, review_words, text)
    assert sorted(got) == sorted(["good", "nice", "nice!", "x"])


def test_trim_space_removes_any_white_space(spark):
    assert one(spark, C.trim_space, "\n\t 사료 12　 ") == "사료 12"
