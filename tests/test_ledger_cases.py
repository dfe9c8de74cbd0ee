"""Worked first-in-first-out cases: slices, charges, lots and positions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lotbook.operators.ledger import Ledger
from tests.helpers import trades

CASES = {
    "partial_closes": dict(
        rows=[("BUY", 10, 100), ("SELL", 5, 200), ("SELL", 5, 150)],
        slices=[(5.0, "LONG", 500.0, 2.46), (5.0, "LONG", 250.0, 2.06)],
        lots=[], positions=[(10.0, 1000.0), (5.0, 500.0), (0.0, 0.0)]),
    "two_lots": dict(
        rows=[("BUY", 10, 100), ("BUY", 10, 120), ("SELL", 15, 130)],
        slices=[(10.0, "LONG", 300.0, 3.81), (5.0, "LONG", 50.0, 2.08)],
        lots=[("BUY", 5.0, 120.0, 600.0)], positions=[(10.0, 1000.0), (20.0, 2200.0), (5.0, 600.0)]),
    "short": dict(
        rows=[("SELL", 10, 100), ("BUY", 4, 90)],
        slices=[(4.0, "SHORT", 40.0, 1.27)],
        lots=[("SELL", 6.0, 100.0, 600.0)], positions=[(-10.0, -1000.0), (-6.0, -600.0)]),
    "reversal": dict(
        rows=[("BUY", 10, 100), ("SELL", 15, 120)],
        slices=[(10.0, "LONG", 200.0, 3.65)],
        lots=[("SELL", 5.0, 120.0, 600.0)], positions=[(10.0, 1000.0), (-5.0, -600.0)]),
    "fee_cap": dict(
        rows=[("BUY", 100, 1000), ("SELL", 100, 1100)],
        slices=[(100.0, "LONG", 10000.0, 272.41)],
        lots=[], positions=[(100.0, 100000.0), (0.0, 0.0)]),
    "free_shares": dict(
        rows=[("BUY", 10, 0), ("SELL", 10, 30)],
        slices=[(10.0, "LONG", 300.0, 0.48)],
        lots=[], positions=[(10.0, 0.0), (0.0, 0.0)]),
}


def test_free_shares_have_null_percentage(spark):
    t = trades(spark, [("BUY", 10, 0), ("SELL", 10, 30)])
    (row,) = Ledger(t).realized_pnl().collect()
    assert row.pnl_percentage is None and row.pnl_amount == 300.0


def test_order_and_partitioning_do_not_change_results(spark):
    rows = [("BUY", 7, 10), ("SELL", 3, 11), ("BUY", 2, 12), ("SELL", 9, 13), ("BUY", 4, 9),
            ("SELL", 1, 8), ("SELL", 2, 15), ("BUY", 6, 14)]
    base = trades(spark, rows)
    a = Ledger(base).fifo_match().orderBy("open_seq", "close_seq").collect()
    shuffled = base.repartition(5).orderBy(F.rand(7))
    b = Ledger(shuffled, quantity_bucket=2).fifo_match().orderBy("open_seq", "close_seq").collect()
    assert a == b
