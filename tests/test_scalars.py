"""Golden cases of the scalar parsers, in both modes."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casafeed.functions import numbers as N
from casafeed.functions import text as X
from casafeed.operators.features import split_feature


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, value, unit",
    [
        ("85 m2", 85, "m2"),
        ("85m2", 85, "m2"),
        ("45,75 m2", 45, "m2"),
        ("1.250,5 m²", 1250, "m²"),
        ("45.5 m2", 455, "m2"),
        ("60 metros cuadrados", 60, "metros"),
        ("60 m2", 60, "m2"),
        ("120", 12, "0"),
        ("7", None, None),
        ("aprox 40 m2", None, None),
        ("1,2,3 m2", None, None),
        (None, None, None),
    ],
)
def test_area_historical(spark, text, value, unit):
    r = one(spark, N.parse_area(F.col("s")), text)
    assert (r["value"], r["unit"]) == (value, unit)


@pytest.mark.parametrize(
    "text, value, unit",
    [
        ("85 m2", Decimal("85.00"), "m2"),
        ("45,75 m2", Decimal("45.75"), "m2"),
        ("1.250,5 m²", Decimal("1250.50"), "m²"),
        ("45.5 m2", Decimal("455.00"), "m2"),
        ("60 metros cuadrados", Decimal("60.00"), "metros"),
        ("120", Decimal("120.00"), None),
        ("7", Decimal("7.00"), None),
        ("aprox 40 m2", None, None),
        ("1,2,3 m2", None, None),
    ],
)
def test_area_corrected(spark, text, value, unit):
    r = one(spark, N.parse_area_corrected(F.col("s")), text)
    assert (r["value"], r["unit"]) == (value, unit)


@pytest.mark.parametrize(
    "text, amount, units",
    [
        ("$ 250.000", 250000, "ARS"),
        ("USD 1.200", 1200, "USD"),
        ("$ 1.250.000", 1250, "ARS"),
        ("$ 99,50", 9950, "ARS"),
        ("$ 1.234,56", 1234, "ARS"),
        ("U$S 900", 900, "UARSS"),
        ("Desde $ 5.000", 5000, "Desde ARS"),
        ("250000", None, None),
        ("Consultar", None, None),
    ],
)
def test_money_historical(spark, text, amount, units):
    parsed = N.parse_money(F.col("s"))
    r = spark.createDataFrame([(text,)], "s string").select(
        parsed["amount"].alias("a"), N.normalize_currency(parsed["prefix"]).alias("u")
    ).first()
    assert (r["a"], r["u"]) == (amount, units)


@pytest.mark.parametrize(
    "text, amount, units",
    [
        ("$ 250.000", Decimal("250000.00"), "ARS"),
        ("USD 1.200", Decimal("1200.00"), "USD"),
        ("$ 1.250.000", Decimal("1250000.00"), "ARS"),
        ("$ 99,50", Decimal("99.50"), "ARS"),
        ("$ 1.234,56", Decimal("1234.56"), "ARS"),
        ("U$S 900", Decimal("900.00"), "USD"),
        ("US$ 900", Decimal("900.00"), "USD"),
        ("Desde $ 5.000", Decimal("5000.00"), "ARS"),
        ("$ 1,2,3", None, "ARS"),
        ("250000", None, None),
        ("Consultar", None, None),
    ],
)
def test_money_corrected(spark, text, amount, units):
    parsed = N.parse_money_corrected(F.col("s"))
    r = spark.createDataFrame([(text,)], "s string").select(
        parsed["amount"].alias("a"), N.normalize_currency_corrected(parsed["prefix"]).alias("u")
    ).first()
    assert (r["a"], r["u"]) == (amount, units)


def test_prefix_kept_raw(spark):
    assert one(spark, N.parse_money(F.col("s"))["prefix"], "U$S 900") == "U$S "


@pytest.mark.parametrize(
    "text, value",
    [("3", 3), ("+3", 3), (" 3 ", 3), ("-2", -2), (None, None), ("A estrenar", None), ("3.5", None), ("", None),
     ("1_000", None), ("٣", None), ("99999999999", None)],
)
def test_counts(spark, text, value):
    assert one(spark, N.parse_count(F.col("s")), text) == value


@pytest.mark.parametrize(
    "text, value", [("1.250,5", 1250), ("45.5", 455), ("45,75", 45), ("1,2,3", None), ("12", 12), (",5", 0)]
)
def test_local_number(spark, text, value):
    assert one(spark, N.parse_local_number(F.col("s")), text) == value


@pytest.mark.parametrize("url, lid", [("x--101", "101"), ("a---1", "-1"), ("abc", "abc"), ("a--007", "007")])
def test_listing_id(spark, url, lid):
    assert one(spark, X.listing_id(F.col("s")), url) == lid


def test_truncate_counts_code_points(spark):
    text = "\U0001F600" * 151
    assert one(spark, X.truncate(F.col("s"), 150), text) == "\U0001F600" * 150
    assert one(spark, X.truncate(F.col("s"), 150), None) is None


@pytest.mark.parametrize(
    "text, key, value",
    [
        ("Estado: Bueno", "Estado", "Bueno"),
        ("Estado:", "Estado", ""),
        ("Pileta", "Pileta", None),
        ("Horario: 9:00", "Horario: 9:00", None),
        ("Cant. Baños: 2", "Cant. Baños", "2"),
    ],
)
def test_split_feature(spark, text, key, value):
    r = one(spark, split_feature(F.col("s")), text)
    assert (r["key"], r["value"]) == (key, value)


def test_strip_matches_python(spark):
    text = " \x1c a b  \t"
    assert one(spark, X.ustrip(F.col("s")), text) == text.strip()


def test_html_escape(spark):
    assert one(spark, X.html_escape(F.col("s")), "a&b<c>d\"e'f") == "a&amp;b&lt;c&gt;d&quot;e&#x27;f"
