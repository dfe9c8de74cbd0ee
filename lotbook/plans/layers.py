"""The full batch run: raw tables to reports, layer by layer, resumable.

Every layer reads what earlier layers stored and writes its own tables into
a new attempt folder; a layer counts as done once one of its attempts has
committed (Spark's ``_SUCCESS`` marker).  Running again over the same output
folder skips finished layers and redoes only the unfinished one, without
removing anything an interrupted attempt left behind.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import charges, cleaning, conform, market, ranges, reconcile, reports, valuation
from lotbook.operators.ledger import LOT_KEY, WHOLE_KEY, Ledger, ledger_trades, realized_columns
from lotbook.plans.context import checkpointed
from lotbook.sources import workbooks
from lotbook.sources.tables import read_table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


class LayerStore:
    """Committed attempts of each table of a run folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir

    def committed(self, table: str) -> str | None:
        base = os.path.join(self.out_dir, table)
        fs, jvm = _fs(self.spark, base)
        path = jvm.org.apache.hadoop.fs.Path(base)
        if not fs.exists(path):
            return None
        done = sorted(s.getPath().toString() for s in fs.listStatus(path)
                      if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath().toString() + "/_SUCCESS")))
        return done[0] if done else None

    def read(self, table: str) -> DataFrame:
        path = self.committed(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no committed attempt in {self.out_dir}")
        return self.spark.read.parquet(path)

    def write(self, table: str, df: DataFrame) -> None:
        path = os.path.join(self.out_dir, table, f"attempt={uuid.uuid4().hex}")
        df.write.mode("errorifexists").parquet(path)


def open_run(spark: SparkSession, root: str, base: str) -> str:
    """Folder below ``base`` of the first run over ``root`` that is not finished, or of a new one."""
    name = hashlib.sha256(root.encode()).hexdigest()[:12]
    number = 1
    while True:
        folder = os.path.join(base, f"{name}-{number}")
        store = LayerStore(spark, folder)
        if any(store.committed(table) is None for tables in LAYER_TABLES.values() for table in tables):
            return folder
        number += 1


def run_all_layers(spark: SparkSession, root: str, out_dir: str,
                   as_of: str = "2025-12-31 23:59:59") -> DataFrame:
    """Run every layer in dependency order; return one row per stored table."""
    store = LayerStore(spark, out_dir)

    def raw(name: str) -> DataFrame:
        return read_table(spark, root, name)

    def trades_layer() -> dict[str, DataFrame]:
        lines, _ = conform.split_conformed(store.read("workbook_lines"))
        fills = reconcile.replace_statements(raw("trade_fills"), lines, store.read("workbook_files").filter("ok"))
        b = cleaning.build_trade_tables(fills, raw("instruments"), raw("name_changes"))
        return {"trades": b.trades, "rejected_fills": b.rejects, "unresolved_fills": b.unresolved}

    def gold_layer() -> dict[str, DataFrame]:
        led = Ledger(ledger_trades(store.read("trades"), as_of=as_of), LOT_KEY, as_of=as_of,
                     store=checkpointed, whole_key=WHOLE_KEY)
        priced = charges.add_charges(led.priced_slices())
        realized = realized_columns(priced.withColumn("brokerage", priced["total"]), LOT_KEY,
                                    extra=["brokerage"])
        spans = checkpointed(valuation.ledger_spans(led))
        return {"realized_pnl": realized, "open_lots": led.open_lots(), "held_spans": spans,
                "daily_holdings": valuation.value_holdings(spans, store.read("prices"), as_of)}

    def report_layer() -> dict[str, DataFrame]:
        closes = market.latest_close(store.read("prices"), as_of)
        marked = valuation.unrealized_pnl(store.read("open_lots"), closes)
        divs = valuation.dividend_income(store.read("held_spans"), store.read("corporate_events"))
        return {"dividends": divs,
                "holdings_report": reports.holdings_report(marked, as_of),
                "pnl_report": reports.pnl_report(store.read("realized_pnl")),
                "portfolio_trend": valuation.portfolio_trend(store.read("daily_holdings")),
                "current_holding": marked}

    def refresh_layer() -> dict[str, DataFrame]:
        current = ranges.attach_isin(ranges.holding_ranges(store.read("held_spans")),
                                     store.read("symbols"))
        merged = ranges.merge_ranges(raw("prior_ranges"), current)
        files = market.path_columns(raw("price_bars"), raw("trade_fills"))
        return {"holding_ranges": merged,
                "refresh_plan": ranges.refresh_price_plan(merged, files, raw("ticker_overrides"),
                                                          as_of)}

    plan: list[tuple[str, Callable[[], dict[str, DataFrame]]]] = [
        ("symbols", lambda: {"symbols": cleaning.load_instrument_master(raw("instruments"))}),
        ("workbooks", lambda: {
            "workbook_files": workbooks.locate_trade_header(raw("statement_sheets")),
            "workbook_lines": conform.conform(workbooks.statement_lines(raw("statement_sheets")), places=None)}),
        ("trades", trades_layer),
        ("prices", lambda: {"prices": market.load_price_bars(raw("price_bars")),
                            "corporate_events": market.extract_corporate_events(raw("price_bars"))}),
        ("gold", gold_layer),
        ("reports", report_layer),
        ("refresh", refresh_layer),
    ]
    done_rows = []
    for layer, build in plan:
        outputs = None
        for table in _tables_of(layer):
            if store.committed(table) is None:
                outputs = outputs or build()
                store.write(table, outputs[table])
        for table in _tables_of(layer):
            done_rows.append((layer, table, store.committed(table)))
    stamp = datetime.datetime.now().replace(microsecond=0)
    return spark.createDataFrame(
        [(layer, table, path, stamp) for layer, table, path in done_rows],
        "layer string, table string, path string, finished_at timestamp_ntz")


LAYER_TABLES = {
    "symbols": ("symbols",),
    "workbooks": ("workbook_files", "workbook_lines"),
    "trades": ("trades", "rejected_fills", "unresolved_fills"),
    "prices": ("prices", "corporate_events"),
    "gold": ("realized_pnl", "open_lots", "held_spans", "daily_holdings"),
    "reports": ("dividends", "holdings_report", "pnl_report", "portfolio_trend", "current_holding"),
    "refresh": ("holding_ranges", "refresh_plan"),
}


def _tables_of(layer: str) -> tuple[str, ...]:
    return LAYER_TABLES[layer]
