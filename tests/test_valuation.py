"""Daily positions, as-of pricing and dividends on hand-made ledgers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from lotbook.operators import market, valuation
from lotbook.operators.ledger import Ledger
from lotbook.plans import jobs
from tests.helpers import trades

BAR_SCHEMA = ("source_file string, date string, open double, high double, low double, close double, "
              "volume double, dividends double, stock_splits double, capital_gains double, "
              "file_modified timestamp")


def bars(spark, rows):
    return spark.createDataFrame(
        [(f"prices/ACME/ACME_{d[:4]}_{d[5:7]}.csv", d + " 00:00:00+05:30", c, c, c, c, 1.0, dv, 0.0, None,
          dt.datetime(2024, 2, 1)) for d, c, dv in rows], BAR_SCHEMA)


def test_saturday_uses_friday_close_with_new_quantity(spark):
    fri, sat = dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 6, 10)
    t = trades(spark, [("BUY", 5, 9, fri), ("BUY", 3, 11, sat)])
    led = Ledger(t)
    spans = valuation.held_spans(valuation.end_of_day(led.position_history()), as_of="2024-01-08")
    prices = market.load_price_bars(bars(spark, [("2024-01-05", 10.0, 0.0)]))
    rows = {r.date: r for r in valuation.value_holdings(spans, prices, "2024-01-08").collect()}
    assert sorted(rows) == [dt.date(2024, 1, d) for d in (5, 6, 7, 8)]
    assert rows[dt.date(2024, 1, 5)].close_amount == 50.0
    assert rows[dt.date(2024, 1, 6)].close_amount == 80.0
    assert rows[dt.date(2024, 1, 8)].holding_amount == 78.0


def test_no_price_before_first_bar_and_flat_spans_dropped(spark):
    t = trades(spark, [("BUY", 2, 10, dt.datetime(2024, 1, 1, 10)), ("SELL", 2, 12, dt.datetime(2024, 1, 2, 10)),
                       ("BUY", 1, 10, dt.datetime(2024, 1, 4, 10))])
    led = Ledger(t)
    spans = valuation.held_spans(valuation.end_of_day(led.position_history()), as_of="2024-01-05")
    assert sorted(r.date.day for r in valuation.daily_positions(spans).collect()) == [1, 4, 5]
    prices = market.load_price_bars(bars(spark, [("2024-01-04", 10.0, 0.0)]))
    rows = {r.date.day: r for r in valuation.value_holdings(spans, prices, "2024-01-05").collect()}
    assert rows[1].close_price is None and rows[4].close_amount == 10.0 and rows[5].close_amount == 10.0


def test_two_closing_fills_in_one_second_leave_zero(spark):
    sec = dt.datetime(2024, 1, 2, 10)
    t = trades(spark, [("BUY", 10, 10, dt.datetime(2024, 1, 1, 10)), ("SELL", 4, 11, sec), ("SELL", 6, 12, sec)])
    eod = valuation.end_of_day(Ledger(t).position_history()).collect()
    assert {r.date.day: r.holding_quantity for r in eod} == {1: 10.0, 2: 0.0}


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (\w+)", df._jdf.queryExecution().executedPlan().toString())


def test_spans_take_one_shuffle_of_the_trades(spark):
    t = trades(spark, [("BUY", 10, 10), ("SELL", 4, 11)])
    assert exchanges(valuation.ledger_spans(Ledger(t, whole_key=100))) == ["hashpartitioning"]


def test_days_are_summed_where_they_are_valued(spark):
    """The trend moves no more than the valued days do, and gives the sums of all positions."""
    day = dt.datetime(2024, 1, 30, 10)
    t = trades(spark, [("BUY", 5, 9, day)]).union(trades(spark, [("SELL", 2, 7, day)], name="NO PRICE")).union(
        trades(spark, [("BUY", 1, 8, day)], user="u2"))
    spans = valuation.ledger_spans(Ledger(t, as_of="2024-02-02", whole_key=100))
    prices = market.load_price_bars(bars(spark, [("2024-01-30", 10.0, 0.0), ("2024-02-01", 12.0, 0.0)]))
    valued = valuation.value_holdings(spans, prices, "2024-02-02", placed=True)
    trend = valuation.portfolio_trend(valued)
    assert len(exchanges(trend)) == len(exchanges(valued))
    got = {(r.username, r.date.isoformat()): (r.holding, r.close) for r in trend.collect()}
    days = ("2024-01-30", "2024-01-31", "2024-02-01", "2024-02-02")
    assert got == {("u1", d): (31.0, 60.0 if d > "2024-02" else 50.0) for d in days} | {
        ("u2", d): (8.0, 12.0 if d > "2024-02" else 10.0) for d in days}


def test_an_unchanged_position_meets_its_prices_once_a_quarter(spark):
    end, day = "2024-05-03", dt.date(2024, 3, 5)
    spans = valuation.ledger_spans(Ledger(trades(spark, [("BUY", 5, 9, dt.datetime(2024, 2, 10, 10))]), as_of=end, whole_key=100))
    prices = market.load_price_bars(bars(spark, [("2024-02-20", 10.0, 0.0), ("2024-04-02", 12.0, 0.0), ("2024-05-02", 8.0, 0.0)]))
    assert valuation.with_quarterly(spans, valuation.quarterly_bars(prices, end), "close").count() == 2
    closes = {r.date: r.close_price for r in valuation.value_holdings(spans, prices, end).collect()}
    assert len(closes) == 84
    for date, close in closes.items():
        m = (date.month, date.day)
        assert close == (None if m < (2, 20) else 10.0 if m < (4, 2) else 12.0 if m < (5, 2) else 8.0)
    first = F.lit(day)
    late = valuation.value_holdings(valuation.since(spans, first), prices, end, first=first)
    assert {r.date: r.close_price for r in late.collect()} == {d: c for d, c in closes.items() if d >= day}


def test_many_spans_are_valued_in_more_tasks_and_groups(spark, monkeypatch):
    t = trades(spark, [("BUY", 5, 9)])
    for user in ("u2", "u3", "u4", "u5", "u6"):
        t = t.union(trades(spark, [("BUY", 1, 8)], user=user))
    spans = valuation.ledger_spans(Ledger(t, as_of="2024-06-30", whole_key=100))
    prices = market.load_price_bars(bars(spark, [("2024-01-30", 10.0, 0.0), ("2024-05-02", 12.0, 0.0)]))
    few = sorted(valuation.value_holdings(spans, prices, "2024-06-30").collect())
    monkeypatch.setattr(valuation, "SMALL_SPANS", 5)
    monkeypatch.setattr(valuation, "GROUP_SPANS", 1)
    monkeypatch.setattr(valuation, "GROUP_TASKS", 3)
    many = valuation.value_holdings(spans, prices, "2024-06-30")
    assert many.rdd.getNumPartitions() == 6 * 3
    assert sorted(many.collect()) == few


def test_dividend_uses_end_of_day_position(spark):
    t = trades(spark, [("BUY", 10, 100, dt.datetime(2024, 11, 20, 10))])
    spans = valuation.held_spans(valuation.end_of_day(Ledger(t).position_history()), as_of="2024-12-01")
    events = market.extract_corporate_events(bars(spark, [("2024-11-27", 100.0, 2.5), ("2024-11-28", 100.0, 0.004)]))
    (row,) = valuation.dividend_income(spans, events).collect()
    assert (row.financial_year, row.dividend_amount, row.date) == ("FY2024-25", 25.0, dt.date(2024, 11, 27))


def test_gold_job_stores_an_accounts_month_in_one_file(spark, scratch_dir):
    day = dt.datetime(2024, 1, 30, 10)
    t = trades(spark, [("BUY", 5, 9, day), ("SELL", 2, 7, day + dt.timedelta(days=1))])
    for user in ("u2", "u3"):
        t = t.union(trades(spark, [("BUY", 1, 8, day)], user=user))
    prices = market.load_price_bars(bars(spark, [("2024-01-30", 10.0, 0.0)]))
    symbols = spark.createDataFrame([], "instrument_type string, symbol string, scrip_name string, scrip_code string, "
                                        "isin string, isin_reinvestment string, exchange string, segment string")
    ledger = Ledger(t, as_of="2024-03-05", whole_key=100)
    jobs.build_portfolio_gold(ledger, prices, symbols, scratch_dir)
    stored, spans = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("daily_holdings", "held_spans"))
    assert sorted(stored.collect()) == sorted(valuation.value_holdings(spans, prices, "2024-03-05").collect())
    assert stored.count() == 3 * 36
    places = stored.select("username", F.trunc("date", "month").alias("month"), F.input_file_name().alias("file"))
    files = places.groupBy("username", "month").agg(F.count_distinct("file").alias("n"))
    assert files.filter("n > 1").isEmpty()
