"""Ratios are rounded once, and a null in a lot key is a key like any other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotbook.functions.money import ratio2
from lotbook.operators import market
from lotbook.operators.ledger import Ledger
from tests.helpers import TRADE_SCHEMA


def test_ratio_is_rounded_once(spark):
    rows = [("246899.99", "20000", 12.34), ("481.605", "1", 481.61), ("-481.605", "1", -481.61),
            ("1", "3", 0.33), ("2", "-3", -0.67), ("0", "5", 0.0), ("5", "0", None)]
    df = spark.createDataFrame(rows, "a string, b string, expected double")
    got = df.select(ratio2(F.col("a").cast("decimal(28,8)"), F.col("b").cast("decimal(18,4)")).alias("r"), "expected")
    assert [r.r for r in got.collect()] == [r[2] for r in rows]


def _two_spellings(spark, partitions=1):
    sec = dt.datetime(2024, 1, 2, 10)
    rows = [("u", sec, "NSE", "EQ", None, name, "BUY", 100.0, 1.0, 100.0, None) for name in ("B LTD", "A LTD", "C LTD")]
    rows += [("u", dt.datetime(2024, 1, 3, 10), "NSE", "EQ", None, "A LTD", "SELL", 240.0, 2.0, 120.0, None)]
    return spark.createDataFrame(rows, TRADE_SCHEMA).repartition(partitions)


def test_trades_without_symbol_are_matched(spark):
    for partitions in (1, 3):
        led = Ledger(_two_spellings(spark, partitions), ("username", "symbol"))
        slices = sorted((r.open_seq, r.close_seq, r.quantity, r.pnl_amount) for r in led.realized_pnl().collect())
        assert slices == [(1, 4, 1.0, 20.0), (2, 4, 1.0, 20.0)]
        (lot,) = led.open_lots().collect()
        assert (lot.seq, lot.scrip_name, lot.quantity) == (3, "C LTD", 1.0)
        assert [r.holding_quantity for r in led.position_history().orderBy("seq").collect()] == [1.0, 2.0, 3.0, 1.0]


def test_second_price_load_replaces_only_its_months(spark, scratch_dir):
    def prices(rows):
        return spark.createDataFrame([(dt.date(2024, m, d), "ACME", p) for m, d, p in rows],
                                     "date date, symbol string, close double")

    store = scratch_dir + "/prices"
    market.write_price_partitions(prices([(1, 5, 10.0), (2, 5, 11.0), (2, 6, 12.0)]), store)
    market.write_price_partitions(prices([(2, 7, 13.0)]), store)
    assert sorted((r.date, r.close) for r in spark.read.parquet(store).collect()) == [
        (dt.date(2024, 1, 5), 10.0), (dt.date(2024, 2, 7), 13.0)]
