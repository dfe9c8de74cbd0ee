"""Whole-table queries over a landing folder, one function per report or table.

Every function takes ``(spark, root)`` where ``root`` is the folder holding the
raw tables (``trade_fills``, ``instruments``, ``price_bars`` ...) and returns a
DataFrame.  Jobs that must also store tables write them under a fresh folder
below :func:`lotbook.plans.context.output_root`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import (charges, cleaning, conform, distribution, forecast, ledger, lifo, market,
                               performance, periods, ranges, reconcile, reports, restate, returns, splits,
                               suggest, valuation)
from lotbook.operators.ledger import realized_columns
from lotbook.operators.scan import join_keys
from lotbook.plans import jobs, layers
from lotbook.plans.context import ALL_SEGMENTS, Inputs, checkpointed, new_run_dir, output_root
from lotbook.sources import landing, symbol_files, workbooks
from lotbook.sources.bucketed import BucketedTables


def _kept(spark: SparkSession, table: str, df: DataFrame, sort: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``table`` of a new run and return the stored rows."""
    return jobs.write(df, f"{new_run_dir(spark, table)}/{table}", sort)


# ---------------------------------------------------------------- silver

def load_instrument_master(spark: SparkSession, root: str) -> DataFrame:
    """Clean instrument table with canonical codes and fund symbols, written as the symbols table."""
    return _kept(spark, "symbols", Inputs(spark, root).symbols)


def load_symbol_files(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument master CSV files below ``folder`` as one raw symbols table, written too."""
    return _kept(spark, "raw_symbols", symbol_files.read_symbol_files(spark, folder, checkpointed))


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each raw fill normalised: timestamp, expiry, side, code, contract name, amount."""
    n = cleaning.normalize_trades(Inputs(spark, root).fills)
    return n.select(*cleaning.NORMALIZED_COLUMNS)


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Rejected fills with the list of rules each breaks."""
    return cleaning.validate_trades(cleaning.normalize_trades(Inputs(spark, root).fills))


def rename_companies(spark: SparkSession, root: str) -> DataFrame:
    """Fills with old company names replaced by new ones (one hop)."""
    i = Inputs(spark, root)
    r = cleaning.rename_companies(i.fills, i.table("name_changes"))
    return r.select("username", "date", "company", "scrip_code", "side", "quantity", "price",
                    "source_file")


def resolve_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every normalised fill with its instrument symbol; unresolved ones are also written as rejects."""
    i = Inputs(spark, root)
    r = checkpointed(cleaning.resolve_symbols(cleaning.normalize_trades(i.fills), i.symbols).select(
        "username", "datetime", "scrip_code", "scrip_name", "side", "quantity", "price", "symbol",
        "resolved"))
    _kept(spark, "unresolved_fills", r.filter(~F.col("resolved")))
    return r


def suggest_symbols(spark: SparkSession, root: str, min_score: float = suggest.MIN_SCORE) -> DataFrame:
    """Instruments that may be meant by companies whose fills found no symbol."""
    i = Inputs(spark, root)
    valid, _ = cleaning.split_valid(cleaning.normalize_trades(cleaning.rename_companies(i.fills, i.table("name_changes"))))
    unresolved = cleaning.resolve_symbols(valid, i.symbols).filter(~F.col("resolved"))
    return suggest.suggest_symbols(checkpointed(unresolved.select("company")), i.symbols, min_score)


def consolidate_fills(spark: SparkSession, root: str) -> DataFrame:
    """Partial fills merged into one trade per account, second, instrument, side and price."""
    return Inputs(spark, root).trades.select(
        "username", "datetime", "exchange", "segment", "symbol", "scrip_name", "side", "price",
        "expiry_date", "amount", "quantity")


def build_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trade job: writes rejects, unresolved fills and the sorted trade table."""
    i = Inputs(spark, root)
    out = new_run_dir(spark, "trades")
    b = cleaning.build_trade_tables(i.fills, i.table("instruments"), i.table("name_changes"), checkpointed)
    jobs.write(b.rejects, out + "/rejected_fills")
    jobs.write(b.unresolved, out + "/unresolved_fills")
    return jobs.write(b.trades, out + "/trades", ["username", "datetime"])


def build_trades_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The trade job over workbooks and stored fills; a workbook replaces the stored fills of its file.

    Writes unreadable workbooks, rows that fail a cast, rejected and unresolved
    fills and the sorted trade table.
    """
    i = Inputs(spark, root)
    out = new_run_dir(spark, "workbook_trades")
    sheets = i.table("statement_sheets").unionByName(i.table("account_sheets"))
    found = checkpointed(workbooks.locate_trade_header(sheets))
    jobs.write(found.filter(~F.col("ok")), out + "/unreadable_workbooks")
    lines = checkpointed(conform.conform(workbooks.statement_lines(sheets), places=None))
    fitting, failed = conform.split_conformed(lines)
    jobs.write(failed, out + "/statement_rejects")
    fills = reconcile.replace_statements(i.fills, fitting, found.filter("ok"))
    b = cleaning.build_trade_tables(fills, i.table("instruments"), i.table("name_changes"), checkpointed)
    jobs.write(b.rejects, out + "/rejected_fills")
    jobs.write(b.unresolved, out + "/unresolved_fills")
    return jobs.write(b.trades, out + "/trades", ["username", "datetime"])


def reconcile_statements(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every account workbook matched with the fills stored for it; the others are written."""
    i = Inputs(spark, root)
    sheets = i.table("account_sheets")
    compared = checkpointed(reconcile.compare_lines(workbooks.statement_lines(sheets), i.fills))
    files = sheets.select(F.col("file_path").alias("source_file")).distinct()
    _kept(spark, "unmatched_lines", reconcile.unmatched_lines(compared, files))
    return reconcile.reconcile_files(compared, files)


def filter_segments(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the segments the ledger handles by default (EQ, MF)."""
    return cleaning.filter_segments(Inputs(spark, root).trades)


# ---------------------------------------------------------------- ledger

def sequence_trades(spark: SparkSession, root: str) -> DataFrame:
    """Ledger trades numbered per lot key in replay order."""
    i = Inputs(spark, root)
    return ledger.sequence_trades(ledger.ledger_trades(i.trades, as_of=i.as_of))


def fifo_match(spark: SparkSession, root: str) -> DataFrame:
    """Closed slices of first-in-first-out matching per lot key."""
    return Inputs(spark, root).default_ledger.fifo_match()


def open_lots(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched remainders of trades, written as the current holdings table."""
    return _kept(spark, "open_lots", Inputs(spark, root).default_ledger.open_lots())


def position_history(spark: SparkSession, root: str) -> DataFrame:
    """Position of each lot key after every trade."""
    return Inputs(spark, root).default_ledger.position_history()


def realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L of every closed slice."""
    return Inputs(spark, root).default_ledger.realized_pnl()


def realized_pnl_by_symbol_key(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L with lots keyed by account and resolved symbol."""
    led = Inputs(spark, root).ledger(lot_key=("username", "symbol"))
    r = led.realized_pnl()
    return r.select("username", "symbol", "open_seq", "close_seq", "scrip_name", "quantity",
                    "open_datetime", "open_price", "close_datetime", "close_price", "position",
                    "pnl_amount", "pnl_percentage")


def realized_pnl_lifo(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L when each trade closes the newest lots first; the lots left open are written."""
    trades = Inputs(spark, root).default_ledger.sequenced
    matched = checkpointed(lifo.lifo_match(trades))
    _kept(spark, "open_lots_lifo", lifo.open_lots_lifo(matched, trades))
    return lifo.realized_pnl_lifo(matched, trades)


def holdings_by_symbol_key(spark: SparkSession, root: str) -> DataFrame:
    """Open lots keyed by account and symbol, with the key's position after its last trade.

    Two spellings of one security net together.  The position after every trade is written too.
    """
    key = ["username", "symbol"]
    led = Inputs(spark, root).ledger(lot_key=tuple(key))
    history = _kept(spark, "symbol_positions", led.position_history())
    last = history.groupBy(*key).agg(
        F.max_by(F.struct("holding_quantity", "holding_amount", "avg_price"), "seq").alias("last"))
    lots = join_keys(led.open_lots(), last, key)
    return lots.select("username", "symbol", "seq", "scrip_name", "exchange", "segment", "datetime", "side",
                       "quantity", "price", "amount", F.col("last.holding_quantity").alias("position_quantity"),
                       F.col("last.holding_amount").alias("position_amount"), F.col("last.avg_price").alias("avg_price"))


def expire_positions(spark: SparkSession, root: str) -> DataFrame:
    """Slices that close derivative positions left open past expiry at price 0."""
    return Inputs(spark, root).ledger(segments=ALL_SEGMENTS, expire=True).expired_slices()


def fo_realized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L and charges across equities, funds and derivatives."""
    led = Inputs(spark, root).ledger(segments=ALL_SEGMENTS, expire=True)
    priced = charges.add_charges(led.priced_slices()).withColumn("brokerage", F.col("total"))
    r = realized_columns(priced, led.lot_key, extra=["brokerage"])
    return r.select("username", "scrip_name", "open_seq", "close_seq", "segment", "quantity",
                    "open_datetime", "open_side", "open_price", "close_datetime", "close_side",
                    "close_price", "position", "pnl_amount", "brokerage")


def fee_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Fee type and percentage rates per exchange and segment pair."""
    return charges.fee_schedule(Inputs(spark, root).trades)


def trade_charges(spark: SparkSession, root: str) -> DataFrame:
    """The six charges and their total for every closed slice."""
    return charges.trade_charges(Inputs(spark, root).default_ledger.priced_slices())


def realized_pnl_exchange_charges(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L of every closed slice with its charges, exchange transaction charges included."""
    led = Inputs(spark, root).default_ledger
    charged = charges.add_charges(led.priced_slices(), exchange_charges=True)
    r = realized_columns(charged, led.lot_key, extra=charges.CHARGE_NAMES)
    return r.select("username", "scrip_name", "open_seq", "close_seq", "symbol", "exchange", "segment",
                    "quantity", "open_datetime", "close_datetime", "pnl_amount", *charges.CHARGE_NAMES)


def charges_by_product(spark: SparkSession, root: str, brokerage_type: str | None = None) -> DataFrame:
    """Charges of every slice at the rates of its product, or of one chosen type."""
    led = Inputs(spark, root).ledger(segments=ALL_SEGMENTS, expire=True)
    return charges.charges_by_product(led.priced_slices(), brokerage_type)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per lot key checks that traded, matched and open quantities agree."""
    return Inputs(spark, root).default_ledger.reconciliation()


def gold_slices(i: Inputs) -> DataFrame:
    """Realised P&L with each slice's total charges as ``brokerage``."""
    led = i.default_ledger
    priced = charges.add_charges(led.priced_slices()).withColumn("brokerage", F.col("total"))
    return realized_columns(priced, led.lot_key, extra=["brokerage"])


def build_portfolio_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold job: writes lots, slices, daily holdings and ranges; returns slices."""
    i = Inputs(spark, root)
    return jobs.build_portfolio_gold(i.default_ledger, i.prices, i.symbols,
                                     new_run_dir(spark, "gold"))


# ---------------------------------------------------------------- market data

def load_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices keyed by symbol and session date, written as the prices table."""
    return _kept(spark, "prices", Inputs(spark, root).prices)


def extract_corporate_events(spark: SparkSession, root: str) -> DataFrame:
    """Dividends, splits and capital gains as one row per symbol, day and kind; written too."""
    return _kept(spark, "corporate_events", Inputs(spark, root).events)


def path_columns(spark: SparkSession, root: str) -> DataFrame:
    """Symbol, year and month of price files; account of statement files."""
    i = Inputs(spark, root)
    return market.path_columns(i.table("price_bars"), i.fills)


def write_price_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Prices kept by symbol and month from run to run; returns rows written per partition."""
    return market.write_price_partitions(Inputs(spark, root).prices, f"{output_root(spark)}/price_store")


def latest_close(spark: SparkSession, root: str) -> DataFrame:
    """Latest close per symbol on or before the valuation date."""
    return market.latest_close(Inputs(spark, root).prices)


# ---------------------------------------------------------------- valuation

def _spans(i: Inputs) -> DataFrame:
    """Spans of unchanged positions, stored once."""
    return checkpointed(valuation.ledger_spans(i.default_ledger))


def _valued(i: Inputs, placed: bool = False) -> DataFrame:
    return valuation.value_holdings(_spans(i), i.prices, i.as_of, placed)


def _marked(i: Inputs, signed: bool = False) -> DataFrame:
    return valuation.unrealized_pnl(i.default_ledger.open_lots(),
                                    market.latest_close(i.prices, i.as_of), signed)


def end_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Position of each lot key at the end of every day it traded."""
    return valuation.end_of_day(Inputs(spark, root).default_ledger.position_history())


def daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-dense non-zero daily positions per lot key."""
    return valuation.daily_positions(_spans(Inputs(spark, root)))


def value_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Daily positions valued at the latest bar on or before each day."""
    return _kept(spark, "daily_holdings", _valued(Inputs(spark, root)))


def unrealized_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Open lots marked to the latest close."""
    return _marked(Inputs(spark, root))


def unrealized_pnl_signed(spark: SparkSession, root: str) -> DataFrame:
    """Open lots marked to the latest close, short lots negative."""
    return _marked(Inputs(spark, root), signed=True)


def split_adjusted_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Open lots of accounts that held shares over a stock split, in today's shares and marked to market."""
    i = Inputs(spark, root)
    bars = i.table("split_bars")
    trades = cleaning.build_trades(i.table("split_fills"), i.table("instruments"), i.table("name_changes"))
    lots = splits.split_adjusted_lots(trades, splits.stock_splits(bars, i.as_of), i.as_of)
    return valuation.unrealized_pnl(lots, market.latest_close(market.load_price_bars(bars), i.as_of), signed=True)


def annualized_return(spark: SparkSession, root: str) -> DataFrame:
    """Money-weighted yearly return of each account over trades, dividends and current holdings."""
    i = Inputs(spark, root)
    return returns.annualized_return(ledger.ledger_trades(i.trades, as_of=i.as_of), _dividends(i),
                                     _marked(i, signed=True), i.as_of)


def portfolio_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily portfolio cost and market value per account."""
    return valuation.portfolio_trend(_valued(Inputs(spark, root), placed=True))


def performance_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily time-weighted return, growth and fall from the peak of every account."""
    i = Inputs(spark, root)
    first = ledger.ledger_trades(i.trades, as_of=i.as_of).groupBy("username").agg(F.to_date(F.min("datetime")).alias("date"))
    return performance.performance_history(first, _spans(i), i.prices, i.as_of)


def gain_distribution_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of daily unrealised gain per account and financial year, from stored monthly summaries."""
    trend = valuation.portfolio_trend(_valued(Inputs(spark, root), placed=True), placed=True)
    stored = _kept(spark, "monthly_gains", distribution.monthly_summaries(trend))
    return distribution.gain_distribution_by_year(stored)


def restate_portfolio_trend(spark: SparkSession, root: str, cutoff: str = "2025-09-30 23:59:59") -> DataFrame:
    """Account days on which rows landed after ``cutoff`` change the trend stored until then.

    The stored trend is updated: accounts that late rows touch are valued anew,
    all others keep their rows.
    """
    i = Inputs(spark, root)
    bars, present = i.table("price_bars"), restate.landed_by(cutoff)
    masters = i.table("instruments"), i.table("name_changes")

    def spans_of(fills: DataFrame) -> DataFrame:
        own = Inputs(spark, root, i.as_of)
        own.trades = checkpointed(cleaning.build_trades(fills, *masters))
        return _spans(own)

    def trend(spans: DataFrame, rows: DataFrame) -> DataFrame:
        return valuation.portfolio_trend(valuation.value_holdings(spans, market.load_price_bars(rows), i.as_of, placed=True))

    store = BucketedTables(spark, new_run_dir(spark, "restated_trend"), {"portfolio_trend": ("username",)})
    early = spans_of(i.fills.filter(present))
    change = store.change("trend", 0)
    change.replace("portfolio_trend", early.select("username").distinct(), trend(early, bars.filter(present)))
    change.commit()

    touched = checkpointed(restate.touched_accounts(i.fills.filter(~present), bars.filter(~present), early))
    change = store.change("trend", 1)
    before = change.rows_of("portfolio_trend", touched)
    late = spans_of(i.fills.join(touched, "username", "left_semi"))
    change.replace("portfolio_trend", touched, trend(late, bars))
    after = change.rows_of("portfolio_trend", touched)
    change.commit()
    return restate.changed_days(before, after)


def build_dividend_income(spark: SparkSession, root: str) -> DataFrame:
    """The dividend job: writes and returns dividends from end-of-day holdings."""
    i = Inputs(spark, root)
    return jobs.build_dividend_income(_spans(i), i.events, new_run_dir(spark, "dividends"))


def _dividends(i: Inputs) -> DataFrame:
    return valuation.dividend_income(_spans(i), i.events)


def holding_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last held day per instrument across accounts."""
    return ranges.holding_ranges(_spans(Inputs(spark, root)))


def attach_isin(spark: SparkSession, root: str) -> DataFrame:
    """Holding ranges with the instrument's ISIN; also written for the price refresh."""
    i = Inputs(spark, root)
    r = ranges.attach_isin(ranges.holding_ranges(_spans(i)), i.symbols)
    return jobs.write(r, new_run_dir(spark, "ranges") + "/holding_ranges")


def merge_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Stored and current holding ranges merged per instrument."""
    i = Inputs(spark, root)
    current = ranges.attach_isin(ranges.holding_ranges(_spans(i)), i.symbols)
    return ranges.merge_ranges(i.table("prior_ranges"), current)


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    """Months touched by every stored holding range."""
    return ranges.month_spine(Inputs(spark, root).table("prior_ranges"))


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored bar coverage of every needed symbol-month."""
    i = Inputs(spark, root)
    return ranges.price_coverage(i.table("prior_ranges"), i.prices, i.as_of)


def refresh_price_plan(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-months to download; the merged ranges are written for the next run."""
    i = Inputs(spark, root)
    current = ranges.attach_isin(ranges.holding_ranges(_spans(i)), i.symbols)
    merged = jobs.write(ranges.merge_ranges(i.table("prior_ranges"), current),
                        new_run_dir(spark, "ranges") + "/merged_ranges")
    files = market.path_columns(i.table("price_bars"), i.fills)
    return ranges.refresh_price_plan(merged, files, i.table("ticker_overrides"), i.as_of)


def holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken periods of holding per instrument; the download plan for their months is written."""
    i = Inputs(spark, root)
    spans, prior = _spans(i), i.table("prior_ranges")
    merged = ranges.merge_ranges(prior, ranges.attach_isin(ranges.holding_ranges(spans), i.symbols))
    found = _kept(spark, "holding_periods", periods.holding_periods(spans, prior, merged))
    files = market.path_columns(i.table("price_bars"), i.fills)
    _kept(spark, "download_plan", ranges.refresh_price_plan(found, files, i.table("ticker_overrides"), i.as_of))
    return found


def find_incomplete_price_months(spark: SparkSession, root: str) -> DataFrame:
    """Stored months of prices that lack trading days on which the share was held."""
    i = Inputs(spark, root)
    files = market.path_columns(i.table("price_bars"), i.fills)
    return periods.incomplete_price_months(_spans(i), i.prices, files, i.as_of)


# ---------------------------------------------------------------- reports

def holdings_report(spark: SparkSession, root: str) -> DataFrame:
    """Current holdings per account and instrument."""
    i = Inputs(spark, root)
    return reports.holdings_report(_marked(i), i.as_of)


def holdings_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total holding cost, market value, P&L and return per account."""
    return reports.holdings_summary(_marked(Inputs(spark, root)))


def holdings_report_signed(spark: SparkSession, root: str) -> DataFrame:
    """Net holdings per account and instrument, short lots negative."""
    i = Inputs(spark, root)
    return reports.holdings_report_signed(_marked(i, signed=True), i.as_of)


def holdings_summary_signed(spark: SparkSession, root: str) -> DataFrame:
    """Net cost, market value, P&L and return per account, short lots negative."""
    return reports.holdings_summary_signed(_marked(Inputs(spark, root), signed=True))


def pnl_report(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L per account and instrument with charges."""
    return reports.pnl_report(gold_slices(Inputs(spark, root)))


def pnl_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invested amount, turnover, realised P&L and return per account."""
    return reports.pnl_summary(Inputs(spark, root).default_ledger.realized_pnl())


def dividend_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Dividends per account and instrument, one column per financial year."""
    return reports.dividend_pivot(_dividends(Inputs(spark, root)))


def dividend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Dividends per account and financial year with a total row."""
    return reports.dividend_by_year(_dividends(Inputs(spark, root)))


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of holding market values."""
    i = Inputs(spark, root)
    return reports.report_labels(reports.holdings_report(_marked(i), i.as_of))


def realized_pnl_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L, charges and net per account, closing year and segment."""
    return reports.realized_pnl_by_year(gold_slices(Inputs(spark, root)))


def realized_pnl_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Realised P&L net of charges per account, closing year and product."""
    priced = checkpointed(Inputs(spark, root).ledger(segments=ALL_SEGMENTS, expire=True).priced_slices())
    return reports.realized_pnl_by_product(priced, charges.charges_by_product(priced))


def charges_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-account totals of each charge component."""
    return reports.charges_summary(
        charges.trade_charges(Inputs(spark, root).default_ledger.priced_slices()))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest cost, value, P&L and return."""
    i = Inputs(spark, root)
    last = valuation.value_holdings(valuation.last_days(_spans(i)), i.prices, i.as_of, placed=True)
    return reports.latest_snapshot(valuation.portfolio_trend(last))


def nest_records(spark: SparkSession, root: str) -> DataFrame:
    """Each account's trend as one date-ordered record array."""
    return reports.nest_records(portfolio_trend(spark, root))


# ---------------------------------------------------------------- forecasting

def _series(i: Inputs) -> DataFrame:
    first = F.date_sub(F.lit(i.as_of[:10]).cast("date"), forecast.HISTORY_DAYS - 1)
    recent = valuation.since(_spans(i), first)
    valued = valuation.value_holdings(recent, i.prices, i.as_of, placed=True, first=first)
    return forecast.unrealized_series(valued, i.as_of, store=checkpointed)


def unrealized_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily unrealised gain per account and for all accounts, last two years."""
    return _series(Inputs(spark, root))


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics with exact quartiles of each unrealised gain series."""
    return forecast.series_profile(_series(Inputs(spark, root)))


def approx_series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-account statistics of daily portfolio gain with approximate quartiles."""
    return forecast.approx_series_profile(portfolio_trend(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each series scaled to the unit interval with its bounds."""
    return forecast.minmax_scale(_series(Inputs(spark, root)))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Each scaled series split 80/20 by time."""
    return forecast.time_split(minmax_scale(spark, root))


def lag_windows(spark: SparkSession, root: str) -> DataFrame:
    """Supervised windows of 60 lags and the next value."""
    return forecast.lag_windows(time_split(spark, root))


def _model_inputs(spark: SparkSession, root: str):
    """Scaled series, stored since the fit reads them repeatedly, and the lag windows cut from them."""
    scaled = checkpointed(minmax_scale(spark, root))
    series = checkpointed(forecast.lag_series(forecast.time_split(scaled)))
    return scaled, forecast.cut_windows(series)


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """The pooled next-day predictor: weights, intercept and training error."""
    return forecast.forecast_fit(_model_inputs(spark, root)[1])


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """One-step test predictions of the pooled predictor in original units."""
    scaled, windows = _model_inputs(spark, root)
    return forecast.forecast_backtest(windows, scaled, forecast.fit_pooled(windows))


def forecast_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day recursive forecast of every long enough series."""
    i = Inputs(spark, root)
    scaled, windows = _model_inputs(spark, root)
    return forecast.forecast_horizon(scaled, forecast.fit_pooled(windows), i.as_of)


# ---------------------------------------------------------------- workbooks and landing

def locate_trade_header(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: trade sheet, header row, column names and data rows."""
    return workbooks.locate_trade_header(Inputs(spark, root).table("statement_sheets"))


def load_trade_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Raw statement rows parsed from workbooks; files without a header are reported.

    Each statement is one stored partition: a later run replaces the statements
    it loads and leaves all others as they are.
    """
    i = Inputs(spark, root)
    sheets = i.table("statement_sheets")
    out = new_run_dir(spark, "workbooks")
    jobs.write(workbooks.locate_trade_header(sheets).filter(~F.col("ok")), out + "/unreadable")
    rows = checkpointed(workbooks.load_trade_workbooks(sheets, i.table("name_changes")))
    statement = F.regexp_extract("source_file", r"([^/]*)$", 1)
    (rows.withColumn("account", F.col("username")).withColumn("statement", statement)
     .repartition("account", "statement").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("account", "statement")
     .parquet(f"{output_root(spark)}/raw_statements"))
    return rows


def conform_statements(spark: SparkSession, root: str) -> DataFrame:
    """Parsed workbook rows in the declared statement schema; rows that fail a cast are written as rejects."""
    i = Inputs(spark, root)
    rows = workbooks.load_trade_workbooks(i.table("statement_sheets"), i.table("name_changes"))
    fitting, rejects = conform.split_conformed(checkpointed(conform.conform(rows)))
    _kept(spark, "statement_rejects", rejects)
    return fitting


def scan_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Statement files newer than the cutoff with their row counts."""
    return landing.scan_landing_files(Inputs(spark, root).fills)


def find_reissued_statements(spark: SparkSession, root: str) -> DataFrame:
    """Statement files of one account that repeat each other's fills."""
    return landing.reissued_statements(Inputs(spark, root).fills)


def scan_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Log of every landing file; rows of files that can be read are written for the next step."""
    i = Inputs(spark, root)
    tables = {"trade_fills": i.fills, "price_bars": i.table("price_bars"), "instruments": i.table("instruments")}
    log = _kept(spark, "file_log", landing.scan_with_rejects(*tables.values()))
    for name, rows in tables.items():
        _kept(spark, f"accepted_{name}", landing.accepted_rows(rows, log, name))
    return log


# ---------------------------------------------------------------- exports and full runs

def export_user_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write holdings, trend, P&L and dividend records per account as JSON."""
    i = Inputs(spark, root)
    marked = _marked(i)
    datasets = {
        "holdings": marked.drop("seq"),
        "trend": valuation.portfolio_trend(_valued(i, placed=True)).select(
            "username", "date", "open", "high", "low", "close", "holding"),
        "profit_and_loss": gold_slices(i),
        "dividends": _dividends(i),
    }
    datasets = {name: checkpointed(df) for name, df in datasets.items()}  # counted first, then exported
    stamp = datetime.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    return jobs.export_user_reports(datasets, new_run_dir(spark, "api"), stamp)


def run_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Every layer from raw tables to reports; a stopped run of the same folder is taken up again."""
    return layers.run_all_layers(spark, root, layers.open_run(spark, root, f"{output_root(spark)}/layers"))
