"""Workbooks that replace and are compared with stored fills, and master files read by header."""

from __future__ import annotations

import datetime as dt
import os
from lotbook.plans.context import checkpointed
from lotbook.sources import symbol_files

HEADER = ["Date", "Company", "Scrip Code", "Segment", "Side", "Quantity", "Price", "Trade Time"]
SHEET_SCHEMA = "file_path string, sheet_index int, sheet_name string, row_index int, cells array<string>"


def _sheets(spark, files):
    rows = [(path, 0, "Trades", i, cells) for path, lines in files.items()
            for i, cells in enumerate([HEADER, *lines, ["Total"]])]
    return spark.createDataFrame([*rows, ("s/u/none.xlsx", 0, "Notes", 0, ["x"])], SHEET_SCHEMA)


def _stored(spark, rows):
    """Stored fills of one company; made up for the test."""
    fills = spark.createDataFrame(rows, "source_file string, date string, side string, quantity double, price double, trade_time string")
    return fills.selectExpr(
        "*", "'u' username", "'Acme' company", "'NSE' exchange", "'EQ' segment", "'7' scrip_code", "'Equity' instrument_type",
        "0d amount", "0d strike_price", "string(null) expiry", "1L trade_num")


def _line(day, side, quantity, price, time="10:00"):
    return [day, "Acme", "7", "EQ", side, quantity, price, time]


def test_master_files_bind_columns_by_name(spark, scratch_dir):
    texts = {
        "one.csv": 'Symbol,ISIN,Scrip Code\nNA,X1,007\n" a, ""b""\r\nc ",X2,\nGONE,,1\nNA,X1,007\n',
        "two.csv": "ISIN Reinvestment,Scrip Code,ISIN,Symbol\nR3,3,X3,\n",
    }
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(text)
    table = symbol_files.read_symbol_files(spark, scratch_dir, checkpointed)
    assert table.columns == list(symbol_files.SYMBOL_COLUMNS)
    rows = sorted((r.isin, r.symbol, r.scrip_code, r.isin_reinvestment) for r in table.collect())
    assert rows == [("X1", "NA", "007", None), ("X1", "NA", "007", None), ("X2", ' a, "b"\r\nc ', None, None),
                    ("X3", None, "3", "R3")]
