"""Holdings over stock splits and money-weighted returns, on cases worked by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from lotbook.operators import returns, splits
from tests.helpers import trades

BARS = "source_file string, date string, stock_splits double"


def _lots(spark, rows, bars):
    own = [("prices/ACME/ACME_2024_02.csv", f"{day} 00:00:00+05:30", float(n)) for day, n in bars]
    found = splits.split_adjusted_lots(trades(spark, rows), splits.stock_splits(spark.createDataFrame(own, BARS)))
    return [(r.seq, r.side, r.quantity, r.price, r.amount) for r in found.collect()]


def test_trades_before_a_split_are_restated(spark):
    after = dt.datetime(2024, 3, 1, 10)
    rows = [("BUY", 10, 100), ("SELL", 5, 60, after)]
    assert _lots(spark, rows, [("2024-02-01", 2), ("2024-02-01", 2), ("2026-02-01", 5), ("2024-02-02", 0)]) == [
        (1, "BUY", 15.0, 50.0, 750.0)]


def test_trades_on_the_day_of_a_split_are_in_new_shares(spark):
    rows = [("BUY", 10, 100), ("BUY", 1, 50, dt.datetime(2024, 2, 1, 10))]
    assert sorted(_lots(spark, rows, [("2024-02-01", 2)])) == [(1, "BUY", 20.0, 50.0, 1000.0), (2, "BUY", 1.0, 50.0, 50.0)]


def test_prices_without_end_keep_exact_amounts(spark):
    assert _lots(spark, [("BUY", 100_000, 100)], [("2024-02-01", 3), ("2024-02-05", 0.1)]) == [
        (1, "BUY", 30_000.0, 333.33, 10_000_000.0)]


@pytest.mark.parametrize("days, flows, rate", [
    ([0, 365], [-1000, 1100], 0.1),
    ([0, 365], [-1000, 400], -0.6),
    ([0, 365, 730], [-1000, 2300, -1320], 0.1),
    ([0, 365, 730], [-1000, 1700, -720], -0.1),
    ([0, 365, 730], [-1000, 2000, -1000], 0.0),
    ([0, 365, 730], [-10_000, 22_000, -12_100], 0.1),
    ([0, 365, 730], [-1000, 1000, -1000], None),
    ([0, 365], [0, 0], None),
    ([0, 365], [-1000, -1], None),
    ([5], [-1000], None),
])
def test_rate_nearest_to_zero(days, flows, rate):
    found = returns.yearly_rate(np.array(days), np.array(flows, dtype=float))
    assert found == (rate if rate is None else pytest.approx(rate, abs=1e-6))


def test_no_zero_of_random_flows_is_missed():
    draw = np.random.default_rng(7)
    grid = np.concatenate([np.linspace(-0.95, 3, 40_001)])
    for _ in range(60):
        days = np.sort(draw.choice(np.arange(1, 2400), draw.integers(2, 30), replace=False))
        flows = draw.integers(-1000, 1000, len(days)).astype(float)
        values = flows @ np.exp(-np.log1p(grid) * ((days - days[0]) / 365)[:, None])
        crossings = grid[:-1][values[:-1] * values[1:] < 0]
        found = returns.yearly_rate(days, flows)
        if len(crossings):
            assert abs(found) <= np.abs(crossings).min() + 2e-4
        if found is not None:
            weights = np.exp(-np.log1p(found) * (days - days[0]) / 365)
            assert abs(flows @ weights) <= 1e-8 * (np.abs(flows) @ weights)


def test_accounts_sum_trades_dividends_and_holdings(spark):
    start = dt.datetime(2024, 12, 31, 10)
    bought = trades(spark, [("BUY", 10, 100, start)]).union(trades(spark, [("BUY", 10, 100, start)], user="u2"))
    dividends = spark.createDataFrame([("u1", dt.date(2025, 12, 31), 50.0)], "username string, date date, dividend_amount double")
    marked = spark.createDataFrame([("u1", 1050.0), ("u2", 900.0), ("u2", None)], "username string, close_amount double")
    rows = {r.username: r for r in returns.annualized_return(bought, dividends, marked).collect()}
    assert rows["u1"].first_date == dt.date(2024, 12, 31)
    assert rows["u1"].rate == pytest.approx(0.1)
    assert rows["u2"].rate is None
