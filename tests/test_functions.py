"""Column expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

from lotbook.functions import contract_name, financial_year, holding_days, slug, trade_timestamp
from lotbook.functions.money import cents_product


def one(spark, expr, schema, *row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first().x


def test_slug(spark):
    assert one(spark, slug("s"), "s string", "Alpha Fund-Nifty 50 - Direct") == "alpha_fundnifty_50_direct"
    assert one(spark, slug("s"), "s string", "\tKestra Fund-Index 50 - Direct \n") == \
        "kestra_fundindex_50_direct"


def test_contract_name(spark):
    expr = contract_name("c", "t", "k", "e")
    schema = "c string, t string, k double, e date"
    assert one(spark, expr, schema, "Acme", "European Call", 100.0, dt.date(2024, 3, 28)) == \
        "ACME-CE-100-28MAR2024"
    assert one(spark, expr, schema, " Acme", "European Put", 102.5, dt.date(2024, 3, 28)) == \
        "ACME-PE-102.5-28MAR2024"
    assert one(spark, expr, schema, " acme ltd", "Future", 0.0, None) == "ACME LTD"


def test_trade_timestamp(spark):
    expr = trade_timestamp("d", "t")
    schema = "d string, t string"
    assert one(spark, expr, schema, "2021-04-01 00:00:00", None) == dt.datetime(2021, 4, 1)
    assert one(spark, expr, schema, "2021-04-01 00:00:00", "09:05") == dt.datetime(2021, 4, 1, 9, 5)
    assert one(spark, expr, schema, "2021-04-01 00:00:00", "9:05:01") is None
    assert one(spark, expr, schema, "2021-02-30 00:00:00", "10:00:00") is None


def test_financial_year(spark):
    schema = "d date"
    assert one(spark, financial_year("d"), schema, dt.date(2024, 3, 31)) == "FY2023-24"
    assert one(spark, financial_year("d"), schema, dt.date(2024, 4, 1)) == "FY2024-25"
    assert one(spark, financial_year("d"), schema, dt.date(1999, 12, 1)) == "FY1999-00"


def test_holding_days_floor_whole_periods(spark):
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert one(spark, holding_days("a", "b"), schema, dt.datetime(2024, 1, 1, 15),
               dt.datetime(2024, 1, 2, 10)) == 0
    assert one(spark, holding_days("a", "b"), schema, dt.datetime(2024, 1, 1, 15),
               dt.datetime(2024, 1, 3, 15)) == 2


def test_cents_product_rounds_half_away_from_zero(spark):
    schema = "p double, q double"
    assert one(spark, cents_product("p", "q"), schema, 0.15, 0.1) == 0.02
    assert one(spark, cents_product("p", "q"), schema, 0.15, -0.1) == -0.02
    assert one(spark, cents_product("p", "q"), schema, 10.05, 3.0) == 30.15
    assert one(spark, cents_product("p", "q"), schema, None, 3.0) is None
