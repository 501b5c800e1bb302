"""Column rules on hand-picked values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    age_group,
    age_in_years,
    na_to_null,
    order_value_band,
    parse_iso_timestamp,
    parse_number,
    price_category,
    rating_category,
    round_money,
    strip,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_numbers_are_lenient(spark):
    values = [" 2 ", "1.5", "1d", "two", "3 pcs", "$9.99", "1,099.00", "inf", "-Infinity", "1e3", ".5", "5.",
              "NaN", "0x1p3", "12,5", "-1", None]
    got = [r[0] for r in one_col(spark, values).select(parse_number("v")).collect()]
    assert got == [2.0, 1.5, None, None, None, None, None, float("inf"), float("-inf"), 1000.0, 0.5, 5.0,
                   None, None, None, -1.0, None]


def test_na_tokens_are_exact(spark):
    values = ["NA", " NA", "n/a", "N/a", "", " ", "null", "NULL", "Null", "#N/A", "nan", "x"]
    got = [r[0] for r in one_col(spark, values).select(na_to_null("v")).collect()]
    assert got == [None, " NA", None, "N/a", None, " ", None, None, "Null", None, None, "x"]


def test_strip_removes_unicode_white_space(spark):
    values = ["\t Mug \n", "　Lamp ", "inner  space", "​zero-width​"]
    got = [r[0] for r in one_col(spark, values).select(strip("v")).collect()]
    assert got == ["Mug", "Lamp", "inner  space", "​zero-width​"]


def test_half_to_even_rounding(spark):
    values = [0.125, 0.135, 2.675, -1.005, 10.125, 1e-9, None]
    got = [r[0] for r in one_col(spark, values, "double").select(round_money("v")).collect()]
    assert got == [0.12, 0.14, 2.68, -1.0, 10.12, 0.0, None]


def test_bands_are_open_on_the_left(spark):
    ages = [0, 1, 25, 26, 35, 50, 65, 66, 100, 101, -5, None]
    got = [r[0] for r in one_col(spark, ages, "int").select(age_group(F.col("v"))).collect()]
    assert got == [None, "18-25", "18-25", "26-35", "26-35", "36-50", "51-65", "65+", "65+", None, None, None]
    prices = [0.0, 0.01, 50.0, 50.01, 150.0, 500.0, 500.01, float("inf"), -3.0, float("nan"), None]
    got = [r[0] for r in one_col(spark, prices, "double").select(price_category(F.col("v"))).collect()]
    assert got == [None, "Budget", "Budget", "Mid-range", "Mid-range", "Premium", "Luxury", "Luxury", None, None, None]


def test_rating_bands_and_missing_ratings(spark):
    ratings = [4.5, 4.49, 3.5, 2.5, 2.49, 7.0, 0.0, None, float("nan")]
    got = [r[0] for r in one_col(spark, ratings, "double").select(rating_category(F.col("v"))).collect()]
    assert got == ["Excellent", "Good", "Good", "Average", "Poor", "Excellent", "Poor", "Poor", "Poor"]


def test_order_value_bands(spark):
    amounts = [None, -0.01, 0.0, 24.99, 25.0, 99.99, 100.0, 250.0, 1e6]
    got = [r[0] for r in one_col(spark, amounts, "double").select(order_value_band(F.col("v"))).collect()]
    assert got == ["unknown", "refund", "0-25", "0-25", "25-50", "50-100", "100-250", "250+", "250+"]


def test_dates_are_strict_and_ages_floor(spark):
    ok = one_col(spark, ["2024-01-05", "2024-01-05 10:11:12", "2024-01-05T10:11:12", None])
    got = [r[0] for r in ok.select(parse_iso_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5, 10, 11, 12), None]
    for bad in ["03/05/2024", "2024-1-5", "junk"]:
        with pytest.raises(Exception):
            one_col(spark, [bad]).select(parse_iso_timestamp("v")).collect()
    births = one_col(spark, ["1999-01-09", "1999-01-08", "2029-10-29"]).select(parse_iso_timestamp("v").alias("b"))
    got = [r[0] for r in births.select(age_in_years(F.col("b"), dt.datetime(2025, 1, 1))).collect()]
    assert got == [25, 26, -5]
