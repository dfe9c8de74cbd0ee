"""The set-based ledger against a one-trade-at-a-time queue model, and reconciliation."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from lotbook.operators.ledger import Ledger
from lotbook.plans import catalog
from tests.helpers import trades


def queue_model(rows):
    """Replay trades in order: close the oldest opposite lots, open any remainder."""
    lots: deque = deque()
    slices = []
    for seq, (side, q, p) in enumerate(rows, start=1):
        left = q
        while left > 0 and lots and lots[0][1] != side:
            lot_seq, lot_side, lot_q, lot_p = lots[0]
            m = min(left, lot_q)
            slices.append((lot_seq, seq, round(m, 4)))
            left = round(left - m, 4)
            if m == lot_q:
                lots.popleft()
            else:
                lots[0] = (lot_seq, lot_side, round(lot_q - m, 4), lot_p)
        if left > 0:
            lots.append((seq, side, left, p))
    return sorted(slices), sorted((s, side, q) for s, side, q, _ in lots)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_queue_model(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["BUY", "SELL"]), rnd.choice([1, 2, 3, 5, 8, 0.5, 12.25]), float(rnd.randint(1, 50)))
            for _ in range(40)]
    start = dt.datetime(2024, 1, 1, 9)
    timed = [(s, q, p, start + dt.timedelta(hours=i * 5)) for i, (s, q, p) in enumerate(rows)]
    ledger = Ledger(trades(spark, timed), quantity_bucket=7)
    want_slices, want_lots = queue_model(rows)
    got_slices = sorted((r.open_seq, r.close_seq, r.quantity) for r in ledger.fifo_match().collect())
    got_lots = sorted((r.seq, r.side, r.quantity) for r in ledger.open_lots().collect())
    assert got_slices == want_slices
    assert got_lots == want_lots


def test_time_buckets_do_not_change_the_ledger(spark):
    """Three trades a minute across a month's end, so that every kind of bucket holds several."""
    rnd = random.Random(8)
    start = dt.datetime(2024, 1, 31, 23, 30)
    timed = [(rnd.choice(["BUY", "SELL"]), rnd.randint(1, 9), rnd.randint(1, 50) / 7, start + dt.timedelta(seconds=i * 20))
             for i in range(200)]
    plain, split = (Ledger(trades(spark, timed), time_buckets=units) for units in (["day"], ["month", "hour", "minute"]))
    for table in ("fifo_match", "open_lots", "position_history"):
        assert sorted(getattr(plain, table)().collect()) == sorted(getattr(split, table)().collect())


@pytest.mark.parametrize("expire", [False, True])
def test_whole_keys_give_the_ledger_of_split_keys(spark, expire):
    """One key is long enough to be split, the others are ordered whole; trades of no quantity change nothing."""
    rnd = random.Random(5)
    start = dt.datetime(2024, 1, 31, 9)
    tables = [trades(spark, [(rnd.choice(["BUY", "SELL"]), rnd.choice([0, 1, 2.5, 7, 12.25]), rnd.randint(1, 5000) / 7,
                              start + dt.timedelta(minutes=i * 50)) for i in range(count)],
                     name=name, expiry=dt.date(2024, 3, 28)) for name, count in (("LONG", 120), ("SHORT", 40), ("ONE", 1))]
    t = tables[0].union(tables[1]).union(tables[2])
    split, mixed = Ledger(t, expire=expire), Ledger(t, expire=expire, whole_key=50)
    assert split.long is None and mixed.long.trades.select("scrip_name").distinct().collect() == [("LONG",)]
    for table in ("fifo_match", "realized_pnl", "open_lots", "position_history", "reconciliation"):
        assert sorted(getattr(split, table)().collect()) == sorted(getattr(mixed, table)().collect()), table


def test_many_whole_keys_are_dealt_to_tasks_by_their_number_of_trades(spark):
    few = 2 * spark.sparkContext.defaultParallelism
    one = trades(spark, [("BUY", 5, 9.5), ("SELL", 2, 11), ("SELL", 4, 12)])
    t = one.drop("scrip_name").crossJoin(spark.range(few).select(F.concat(F.lit("S"), "id").alias("scrip_name")))
    plain, dealt = Ledger(t), Ledger(t, whole_key=3)
    for table in ("fifo_match", "open_lots", "position_history"):
        rows = getattr(dealt, table)()
        assert rows.rdd.getNumPartitions() == few, table
        assert sorted(rows.collect()) == sorted(getattr(plain, table)().collect()), table


def test_every_key_reconciles(spark, data_dir):
    rec = catalog.ledger_reconciliation(spark, os.path.join(data_dir, "odd"))
    assert rec.count() > 0
    assert rec.filter(~F.col("ok")).count() == 0
