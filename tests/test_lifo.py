"""Last-in-first-out matching against a stack of lots."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lotbook.operators import ledger, lifo
from tests.helpers import TRADE_SCHEMA, trades


def stack_model(rows: list[tuple]) -> tuple[dict, dict]:
    """({(open seq, close seq): quantity}, {seq: quantity left open}) one trade at a time."""
    closed, lots = {}, []
    for seq, (side, quantity, _) in enumerate(rows, 1):
        while quantity and lots and lots[-1][1] != side:
            opened, own, left = lots.pop()
            part = min(left, quantity)
            closed[opened, seq] = part
            quantity -= part
            if left > part:
                lots.append((opened, own, left - part))
        if quantity:
            lots.append((seq, side, quantity))
    return closed, {seq: left for seq, _, left in lots}


@pytest.mark.parametrize("run_trades, levels", [(50_000, 1024), (7, 5), (1, 3)])
def test_equals_a_stack_of_lots(spark, monkeypatch, run_trades, levels):
    monkeypatch.setattr(lifo, "RUN_TRADES", run_trades)
    monkeypatch.setattr(lifo, "LEVELS", levels)
    rng = random.Random(run_trades)
    start = dt.datetime(2024, 1, 1, 9)
    keys, rows = {}, []
    for user in range(12):
        trend = rng.choice([0.5, 0.7, 0.3])
        own = [("BUY" if rng.random() < trend else "SELL", rng.randrange(1, 400) / 4, 10.0) for _ in range(rng.randrange(1, 60))]
        if user == 0:  # all bought, then all sold
            own = [("BUY", 5.0, 10.0)] * 30 + [("SELL", 7.5, 10.0)] * 20
        keys[f"u{user}"] = own
        rows += [(f"u{user}", start + dt.timedelta(hours=n), "NSE", "EQ", "A", "A", side, q * p, q, p, None)
                 for n, (side, q, p) in enumerate(own)]
    sequenced = ledger.sequence(spark.createDataFrame(rows, TRADE_SCHEMA))
    found: dict[str, tuple[dict, dict]] = {user: ({}, {}) for user in keys}
    for r in lifo.lifo_match(sequenced).collect():
        if r.close_seq is None:
            found[r.username][1][r.open_seq] = float(r.q)
        else:
            found[r.username][0][r.open_seq, r.close_seq] = float(r.q)
    assert found == {user: stack_model(own) for user, own in keys.items()}


def test_newest_lots_are_closed_first(spark):
    sequenced = ledger.sequence(trades(spark, [("BUY", 10, 100), ("BUY", 10, 120), ("SELL", 15, 130), ("SELL", 8, 90)]))
    matched = lifo.lifo_match(sequenced)
    slices = lifo.realized_pnl_lifo(matched, sequenced).orderBy("close_seq", "open_seq").collect()
    assert [(r.open_seq, r.close_seq, r.quantity, r.pnl_amount, r.pnl_percentage, r.position) for r in slices] == [
        (1, 3, 5.0, 150.0, 30.0, "LONG"), (2, 3, 10.0, 100.0, 8.33, "LONG"), (1, 4, 5.0, -50.0, -10.0, "LONG")]
    (lot,) = lifo.open_lots_lifo(matched, sequenced).collect()
    assert (lot.seq, lot.side, lot.quantity, lot.price, lot.amount) == (4, "SELL", 3.0, 90.0, 270.0)



def test_large_trades_share_few_buckets(spark, monkeypatch):
    monkeypatch.setattr(ledger, "MOST_BUCKETS", 8)
    rows = [("BUY", 1_000_000, 1), ("SELL", 999_000, 1)] * 40
    widths = []
    carry = ledger.carry_last
    monkeypatch.setattr(ledger, "carry_last", lambda df, keys, bucket, *rest: widths.append(
        df.select(bucket.alias("b")).distinct().count()) or carry(df, keys, bucket, *rest))
    matched = ledger.Ledger(trades(spark, rows)).fifo_match().collect()
    assert sum(r.quantity for r in matched) == 40 * 999_000
    assert widths == [8]
