"""Small builders for hand-made trades used across tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

TRADE_SCHEMA = (
    "username string, datetime timestamp_ntz, exchange string, segment string, symbol string, "
    "scrip_name string, side string, amount double, quantity double, price double, "
    "expiry_date date"
)


def trades(spark: SparkSession, rows, user="u1", name="ACME", exchange="NSE", segment="EQ",
           expiry=None) -> DataFrame:
    """Trades from ``(side, quantity, price)`` tuples, one minute apart."""
    start = dt.datetime(2024, 1, 2, 10, 0, 0)
    out = []
    for i, row in enumerate(rows):
        side, q, p = row[:3]
        when = row[3] if len(row) > 3 else start + dt.timedelta(minutes=i)
        out.append((user, when, exchange, segment, name, name, side, float(round(q * p, 2)),
                    float(q), float(p), expiry))
    return spark.createDataFrame(out, TRADE_SCHEMA)


def rows_of(df: DataFrame, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
