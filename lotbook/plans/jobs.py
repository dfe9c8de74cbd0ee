"""Batch jobs that write layer tables: gold portfolio, dividends, exports.

Each job writes into a folder given by the caller and reads back what it
wrote, so later steps start from stored data instead of a long lineage.  The
sequenced trades, which several outputs share, are stored first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.operators import ranges, valuation
from lotbook.operators.charges import add_charges
from lotbook.operators.ledger import Ledger, realized_columns


# Most records of one exported document.
DOCUMENT_RECORDS = 100_000


def write(df: DataFrame, path: str, sort: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table.

    With ``sort`` the whole table is in order: files follow each other by range.
    """
    out = df.repartitionByRange(*sort).sortWithinPartitions(*sort) if sort else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class GoldTables:
    """Paths and tables written by :func:`build_portfolio_gold`."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)


def build_portfolio_gold(ledger: Ledger, prices: DataFrame, symbols: DataFrame, out_dir: str,
                         exchange_charges: bool = False) -> DataFrame:
    """Replay trades and write the gold tables; return realised P&L with charges.

    Writes ``open_lots``, ``realized_pnl`` (with ``brokerage``, the slice's
    total charges), ``held_spans``, ``daily_holdings`` and ``holding_ranges`` under
    ``out_dir``.  Daily holdings are by far the largest and are stored where they are
    valued, an account's month in one file; sorting them all would move them once more.
    """
    gold = GoldTables(out_dir)
    priced = add_charges(ledger.priced_slices(), exchange_charges)
    realized = realized_columns(priced.withColumn("brokerage", F.col("total")), ledger.lot_key,
                                extra=["brokerage"])
    stored = write(realized, gold.path("realized_pnl"), ["username", "close_datetime"])
    write(ledger.open_lots(), gold.path("open_lots"), ["username", "segment", "exchange"])
    spans = write(valuation.ledger_spans(ledger), gold.path("held_spans"))
    write(valuation.value_holdings(spans, prices, ledger.as_of), gold.path("daily_holdings"))
    write(ranges.attach_isin(ranges.holding_ranges(spans), symbols), gold.path("holding_ranges"))
    return stored


def build_dividend_income(spans: DataFrame, events: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the dividends earned from end-of-day holdings."""
    divs = valuation.dividend_income(spans, events)
    return write(divs, os.path.join(out_dir, "dividends"),
                 ["username", "financial_year", "date", "segment", "symbol"])


# ---------------------------------------------------------------- exports

def export_user_reports(datasets: dict[str, DataFrame], out_dir: str, load_time: str) -> DataFrame:
    """Write one JSON document per account and dataset, each with the load time.

    Documents land as ``<out_dir>/username=<u>/dataset=<d>/``, one per file:
    ``{"load_timestamp", "part", "parts", "data"}`` with the records in order.
    An account with more than DOCUMENT_RECORDS records of a dataset gets several
    numbered documents, so that no task holds a large account whole.  Returns
    the record count per account and dataset.
    """
    documents = None
    for name, df in datasets.items():
        cols = [c for c in df.columns if c != "username"]
        sizes = df.groupBy(F.col("username").alias("_user")).agg(
            F.ceil(F.count(F.lit(1)) / DOCUMENT_RECORDS).alias("parts"))
        parted = df.join(sizes, F.col("username") == F.col("_user")).withColumn(
            "part", F.pmod(F.xxhash64(*cols), "parts") + 1)
        grouped = parted.groupBy("username", "part", "parts").agg(
            F.array_sort(F.collect_list(F.struct(*cols))).alias("data"))
        text = F.to_json(F.struct(F.lit(load_time).alias("load_timestamp"), "part", "parts", "data"))
        own = grouped.select("username", F.lit(name).alias("dataset"), "part",
                             F.size("data").alias("records"), text.alias("value"))
        documents = own if documents is None else documents.union(own)
    stored = write(documents, out_dir + "-documents")
    (stored.drop("records").repartition("username", "dataset", "part").drop("part")
     .write.mode("errorifexists").option("maxRecordsPerFile", 1).partitionBy("username", "dataset").text(out_dir))
    return stored.groupBy("username", "dataset").agg(F.sum("records").alias("records"))
