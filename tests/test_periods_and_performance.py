"""Holding periods, price gaps, performance, gain quartiles and restated trends on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from lotbook.operators import  periods
from lotbook.plans import catalog
from tests.compare import duck, mismatches

SPAN = ("username string, scrip_name string, start date, end date, symbol string, exchange string, segment string, "
        "holding_quantity double, avg_price double, holding_amount double")
PRICE = "date date, symbol string, open double, high double, low double, close double, volume double"
TREND = "username string, date date, holding double, open double, high double, low double, close double"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def span(user: str, start: str, end: str, symbol: str | None = "A", quantity: float = 1.0) -> tuple:
    return (user, symbol, day(start), day(end), symbol, "NSE", "EQ", quantity, 1.0, quantity)


def bar(date: str, symbol: str, close: float | None) -> tuple:
    return (day(date), symbol, close, close, close, close, 1.0)


def test_periods_keep_gaps_apart(spark):
    spans = spark.createDataFrame([
        span("u", "2019-05-02", "2019-05-20"), span("v", "2019-05-10", "2019-05-12"), span("v", "2019-05-21", "2019-06-10"),
        span("u", "2019-06-12", "2019-06-12"), span("u", "2019-07-01", "2019-07-01", None)], SPAN)
    schema = "segment string, exchange string, symbol string, min_date date, max_date date, isin string"
    prior = spark.createDataFrame([
        ("EQ", "NSE", "A", day("2025-01-06"), day("2025-02-03"), "I"), ("EQ", "NSE", "B", day("2025-01-06"), day("2025-01-05"), "J")], schema)
    merged = spark.createDataFrame([("EQ", "NSE", "A", None, None, "I"), ("EQ", "NSE", None, None, None, "N")], schema)
    found = periods.holding_periods(spans, prior, merged).orderBy("symbol", "min_date").collect()
    assert [(r.symbol, str(r.min_date), str(r.max_date), r.isin) for r in found] == [
        (None, "2019-07-01", "2019-07-01", "N"), ("A", "2019-05-02", "2019-06-10", "I"),
        ("A", "2019-06-12", "2019-06-12", "I"), ("A", "2025-01-06", "2025-02-03", "I")]


def test_periods_equal_runs_of_days(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    found = catalog.holding_periods(spark, root).drop("isin")
    assert not mismatches(found, duck(root), periods.HOLDING_PERIODS_SQL)


def test_months_that_lack_trading_days(spark):
    prices = spark.createDataFrame([
        bar("2024-05-30", "A", 1.0), bar("2024-05-30", "B", 1.0), bar("2024-05-31", "B", 1.0), bar("2024-05-31", "A", None),
        bar("2024-06-03", "B", 1.0), bar("2024-07-01", "B", 1.0)], PRICE)
    files = spark.createDataFrame([("bars", "A", 2024, 5), ("bars", "A", 2024, 6), ("bars", "B", 2024, 5), ("bars", "B", 2025, 12)],
                                  "kind string, symbol string, year int, month int")
    spans = spark.createDataFrame([span("u", "2024-05-01", "2024-07-31"), span("u", "2024-05-31", "2024-06-30", "B")], SPAN)
    found = periods.incomplete_price_months(spans, prices, files).orderBy("month").collect()
    assert [(r.symbol, str(r.month), r.held_days, [str(d) for d in r.missing_days]) for r in found] == [
        ("A", "2024-05-01", 2, ["2024-05-31"]), ("A", "2024-06-01", 1, ["2024-06-03"])]


def test_nothing_to_restate(spark, data_dir):
    assert catalog.restate_portfolio_trend(spark, os.path.join(data_dir, "sf0.001"), "2030-01-01 00:00:00").isEmpty()
