"""Landing files, reissued statements, product charges and signed holdings on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from lotbook.operators.ledger import Ledger
from lotbook.plans import layers
from lotbook.sources import landing
from tests.helpers import trades

FILL_SCHEMA = ("username string, date string, company string, scrip_code string, side string, quantity double, "
               "price double, trade_time string, source_file string, file_modified timestamp")


def _fills(spark, rows):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(u, d, c, "X", "Buy", q, 10.0, "10:00:00", f, when) for u, d, c, q, f in rows], FILL_SCHEMA)


def test_files_are_skipped_whole_or_kept(spark):
    day = "2024-01-02 00:00:00"
    fills = _fills(spark, [("u", day, "A", 1.0, "good"), ("u", "soon", "A", 1.0, "good"), ("u", "soon", "A", 1.0, "broken")])
    when = dt.datetime(2024, 1, 1)
    fills = fills.union(spark.createDataFrame([("u", None, None, None, None, None, None, None, "blank", when)], FILL_SCHEMA))
    bars = spark.createDataFrame([("b", "2024-01-02 00:00:00+05:30", 1.0)], "source_file string, date string, close double")
    master = spark.createDataFrame([("m", None, None, "N", None)],
                                   "source_file string, instrument_type string, scrip_code string, scrip_name string, isin string")
    log = landing.scan_with_rejects(fills, bars, master)
    assert {r.source_file: (r.rows, r.bad_rows, r.status) for r in log.collect()} == {
        "good": (2, 1, "ok"), "broken": (1, 1, "unreadable"), "blank": (0, 0, "empty"),
        "b": (1, 0, "ok"), "m": (1, 1, "unreadable")}
    assert {r.source_file for r in landing.accepted_rows(fills, log, "trade_fills").collect()} == {"good"}


def test_reissued_statement_is_found(spark):
    fills = _fills(spark, [
        ("u", "d1", "A", 1.0, "old"), ("u", "d1", "A", 1.0, "old"), ("u", "d2", None, 2.0, "old"),
        ("u", "d1", "A", 1.0, "new"), ("u", "d2", None, 2.0, "new"), ("v", "d1", "A", 1.0, "other")])
    assert [tuple(r) for r in landing.reissued_statements(fills).collect()] == [("u", "new", "old", 2, 2, 3, True)]


def test_a_stopped_run_is_taken_up_again(spark, scratch_dir):
    first = layers.open_run(spark, "/data", scratch_dir)
    store = layers.LayerStore(spark, first)
    tables = [table for names in layers.LAYER_TABLES.values() for table in names]
    one = spark.range(1).coalesce(1)
    for table in tables[:-1]:
        store.write(table, one)
    assert layers.open_run(spark, "/data", scratch_dir) == first
    assert layers.open_run(spark, "/other", scratch_dir) != first
    store.write(tables[-1], one)
    assert layers.open_run(spark, "/data", scratch_dir) != first
