"""Scalar functions: measure parsing, display formats, first names, headers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginlens.functions.display import date_text, item_number_text, money_text, percent_text, period_label
from marginlens.functions.names import first_name
from marginlens.functions.parsing import MEASURE_COLUMNS, measure_status, normalize_margin, normalize_measures, normalize_money
from marginlens.operators.cleaning import unparseable_measure_audit
from marginlens.sources.headers import canonical_name, header_role


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money_parse_rule(spark):
    values = [" 12 ", "1e3", "+3", ".5", "$5", "12d", "1_000", "NaN", "1,234", "tbd", "2001.5", "-2.5", None, "1e999", "1e19"]
    assert _one(spark, values, normalize_money) == [12, 1000, 3, 0, 0, 0, 0, 0, 0, 0, 2002, -2, 0, 0, 0]


def test_margin_rounds_half_even_on_binary_value(spark):
    values = ["0.1234", "0.5015", "", "0.45", "-0.0001", "23.4%", "#DIV/0!"]
    got = _one(spark, values, normalize_margin)
    assert got[:5] == [0.123, 0.501, 0.0, 0.45, -0.0]
    assert got[5:] == [0.0, 0.0]


def test_measure_status(spark):
    values = [None, "  ", "tbd", "12", "NaN", "1e19"]
    assert _one(spark, values, lambda c: measure_status(c, money=True)) == [
        "null", "blank", "unparseable", "parsed", "unparseable", "unparseable",
    ]
    assert _one(spark, ["1e19"], lambda c: measure_status(c, money=False)) == ["parsed"]


def test_measure_texts_are_read_once(spark):
    texts = spark.createDataFrame([("1",) * 9], ", ".join(f"{m} string" for m in MEASURE_COLUMNS))
    lines = texts.withColumn("extract_month", F.lit("2026-01").cast("string"))
    for result in (normalize_measures(texts), unparseable_measure_audit(lines)):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == len(MEASURE_COLUMNS)


def test_display_formats(spark):
    assert _one(spark, [-1234567, 0, None], money_text, "v long") == ["-1,234,567", "0", None]
    assert _one(spark, [0.123, 0.501, 0.0, 0.45, -0.0], percent_text, "v double") == [
        "12.3%", "50.1%", "0.0%", "45.0%", "-0.0%",
    ]
    d = [dt.date(2025, 3, 4)]
    assert _one(spark, d, period_label, "v date") == ["Mar, 2025"]
    assert _one(spark, d, date_text, "v date") == ["03/04/2025"]


def test_item_number_display(spark):
    values = ["1002.0", "00123", "AB-1", "12345678901234567", "-0.5", " 77 "]
    assert _one(spark, values, item_number_text) == ["1002", "123", "AB-1", "12345678901234567", "0", "77"]


@pytest.mark.parametrize(
    "name,expected",
    [("Doe, Jane Q", "Jane"), ("Doe,Jane", "Jane"), (" Jane Doe ", "Jane Doe"), ("Doe, Jr., Jane", "Jr."), ("Doe,", "")],
)
def test_first_name(spark, name, expected):
    assert _one(spark, [name], first_name) == [expected]


def test_header_roles(spark):
    heads = ["Gross Sales (TTM)", "Sales Rep Name", "Sales Margin", "$ Opp to Floor", "Shopper", "Notes"]
    assert _one(spark, heads, header_role) == ["sales", "none", "margin", "opp", "opp", "none"]
    assert _one(spark, ["$ Gross Sales (TTM)", "Opp to Target", "category", "Item Name"], canonical_name) == [
        "gross_sales_ttm", "opp_to_target", None, "item_name",
    ]
