"""Daily positions, valuation at market prices, dividends and unrealised P&L.

A position that does not change is one row: a span of days.  Ranges and
dividends are read off the spans; only daily valuations expand them, lot keys
times days being the largest table of the system, and only after the prices
have been joined by symbol and quarter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions import financial_year
from lotbook.functions.money import cents, cents_product, sum_cents
from lotbook.operators.ledger import DEFAULT_AS_OF, LOT_KEY, Ledger
from lotbook.operators.market import EXTRACT_CORPORATE_EVENTS_SQL, daily_bars

POSITION_COLUMNS = ("symbol", "exchange", "segment", "holding_quantity", "avg_price",
                    "holding_amount")
OHLC = ("open", "high", "low", "close")
# Prices are copied to this many groups of accounts, each of which is valued quarter by quarter.
# More spans than GROUP_SPANS a group make further groups.
ACCOUNT_GROUPS = 4
GROUP_SPANS = 5_000_000
# With more spans than this a group's quarters go to so many tasks that hardly two of them meet in one:
# the sums of an account's days are held in memory.
SMALL_SPANS = 1_000_000
GROUP_TASKS = 128
# Where a day is valued: rows of one account and day always share both columns.
PLACE = ("quarter", "accounts")
MONTHS = {"month": 1, "quarter": 3}


def _as_of_date(as_of: str):
    return F.lit(as_of[:10]).cast("date")


def end_of_day(positions: DataFrame, lot_key: Sequence[str] = LOT_KEY) -> DataFrame:
    """Last position of each lot key on each day it traded (highest ``seq``)."""
    row = F.struct(*[F.col(c) for c in POSITION_COLUMNS])
    day = (positions.groupBy(*lot_key, F.to_date("datetime").alias("date"))
           .agg(F.max_by(row, F.col("seq")).alias("r")))
    return day.select(*lot_key, "date", *[F.col("r." + c).alias(c) for c in POSITION_COLUMNS])


def held_spans(eod: DataFrame, lot_key: Sequence[str] = LOT_KEY, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Spans of days ``start`` to ``end`` over which a lot key's position does not change.

    Each end-of-day row holds until the day before the key's next trading
    day, or through ``as_of``; flat positions have no span.
    """
    w = Window.partitionBy(*lot_key).orderBy("date")
    end = F.coalesce(F.date_sub(F.lead("date").over(w), 1), _as_of_date(as_of))
    return (eod.filter(F.col("date") <= _as_of_date(as_of))
            .select(*lot_key, F.col("date").alias("start"), end.alias("end"), *POSITION_COLUMNS)
            .filter((F.col("holding_quantity") != 0) & (F.col("end") >= F.col("start"))))


def ledger_spans(ledger: Ledger) -> DataFrame:
    """Spans of unchanged positions of all lot keys of ``ledger``."""
    return reduce(DataFrame.unionByName, (held_spans(end_of_day(part, ledger.lot_key), ledger.lot_key, ledger.as_of)
                                          for part in ledger.position_parts()))


def since(spans: DataFrame, day: Column) -> DataFrame:
    """What is left of ``spans`` from ``day`` on."""
    return spans.filter(F.col("end") >= day).withColumn("start", F.greatest("start", day))


def last_days(spans: DataFrame) -> DataFrame:
    """Of each account's spans, the last day on which it holds anything."""
    last = spans.groupBy(F.col("username").alias("_user")).agg(F.max("end").alias("_last"))
    same = (F.col("username") == F.col("_user")) & (F.col("end") == F.col("_last"))
    return spans.join(last, same).withColumn("start", F.col("end")).drop("_user", "_last")


def daily_positions(spans: DataFrame) -> DataFrame:
    """Calendar-dense positions: one row per lot key and day held."""
    keys = [c for c in spans.columns if c not in ("start", "end", *POSITION_COLUMNS)]
    days = spans.withColumn("date", F.explode(F.sequence("start", "end")))
    return days.select(*keys, "date", *POSITION_COLUMNS)


def cut_by(unit: str, spans: DataFrame) -> DataFrame:
    """``spans`` cut at the ends of months or quarters, with the first day of each as column ``unit``."""
    length = F.make_ym_interval(months=F.lit(MONTHS[unit]))
    return (spans.withColumn(unit, F.explode(F.sequence(F.trunc("start", unit), F.trunc("end", unit), length)))
            .withColumn("start", F.greatest("start", unit))
            .withColumn("end", F.least("end", F.date_sub(F.add_months(unit, MONTHS[unit]), 1))))


def with_quarterly(spans: DataFrame, quarterly: DataFrame, *values: str) -> DataFrame:
    """``spans`` cut by quarter, each with the ``values`` that ``quarterly`` has for its symbol and quarter, else null.

    Prices travel to the accounts, not the other way: an account's quarter is in
    one task afterwards, whatever it holds, and grouping by ``PLACE`` and other
    columns sums its days without moving them.  ``spans`` are counted first.
    """
    count = spans.count()
    groups = max(ACCOUNT_GROUPS, -(-count // GROUP_SPANS))
    cut = cut_by("quarter", spans).withColumn("accounts", F.pmod(F.hash("username"), F.lit(groups)))
    copies = quarterly.withColumn("accounts", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    rows = cut.unionByName(copies, allowMissingColumns=True)
    rows = rows.repartition(groups * GROUP_TASKS, *PLACE) if count > SMALL_SPANS else rows.repartition(*PLACE)
    first = Window.partitionBy(*PLACE, "symbol").orderBy(F.col("start").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({c: F.first(c).over(first) for c in values}).filter(F.col("start").isNotNull())


def by_quarter(days: DataFrame, *values: str) -> DataFrame:
    """One row per symbol and quarter, each of ``values`` as an array that :func:`of_day` reads.

    ``days`` has one row per symbol and ``day`` and no gaps, so an array has 92 entries at most.
    """
    groups = days.groupBy("symbol", F.trunc("day", "quarter").alias("quarter")).agg(
        F.array_sort(F.collect_list(F.struct("day", *values))).alias("days"))
    before = F.array_repeat(F.lit(None).cast("double"), F.datediff(F.col("days")[0]["day"], "quarter"))
    return groups.select("symbol", "quarter", *[F.concat(before, F.col("days")[c]).alias(c) for c in values])


def of_day(value: str) -> Column:
    """Entry for ``date`` of an array made by :func:`by_quarter`, else null."""
    return F.get(value, F.datediff("date", "quarter"))


def quarterly_bars(prices: DataFrame, as_of: str = DEFAULT_AS_OF, first: Column | None = None) -> DataFrame:
    """Per symbol and quarter, the latest bar of every day from the symbol's first bar, or ``first``, to ``as_of``."""
    bars = daily_bars(prices).filter(F.col("date") <= _as_of_date(as_of))
    w = Window.partitionBy("symbol").orderBy("date")
    held = bars.withColumn("end", F.coalesce(F.date_sub(F.lead("date").over(w), 1), _as_of_date(as_of)))
    held = held.withColumnRenamed("date", "start")
    held = held if first is None else since(held, first)
    return by_quarter(held.withColumn("day", F.explode(F.sequence("start", "end"))), *OHLC)


def value_holdings(spans: DataFrame, prices: DataFrame, as_of: str = DEFAULT_AS_OF,
                   placed: bool = False, first: Column | None = None) -> DataFrame:
    """Each day of ``spans`` valued at the symbol's latest bar on or before it.

    Spans meet prices by symbol and quarter and become days afterwards, so a
    quarter of an unchanged position crosses the network as one row.  With
    ``placed`` the columns of ``PLACE`` are kept for sums over an account's day.
    Where no span starts before ``first``, earlier days need no prices.
    """
    joined = with_quarterly(spans, quarterly_bars(prices, as_of, first), *OHLC)
    days = joined.withColumn("date", F.explode(F.sequence("start", "end")))
    days = days.withColumns({c + "_price": of_day(c) for c in OHLC})
    amounts = []
    for c in OHLC:
        amounts += [F.col(c + "_price"),
                    cents_product(c + "_price", "holding_quantity").alias(c + "_amount")]
    return days.select("username", "date", "scrip_name", "symbol", "exchange", "segment",
                       "holding_quantity", "avg_price", "holding_amount", *amounts, *(PLACE if placed else ()))


def account_days(valued: DataFrame) -> list[str]:
    """Columns that tell an account's days apart, with ``PLACE`` where ``valued`` has it."""
    return ["username", "date", *(c for c in PLACE if c in valued.columns)]


def portfolio_trend(valued: DataFrame, placed: bool = False) -> DataFrame:
    """Daily cost (``holding``) and OHLC market value per account.

    With ``placed`` the columns of ``PLACE`` are kept for sums over an account's month.
    """
    def total(c: str):
        return F.coalesce(sum_cents(c), F.lit(0.0))
    return valued.groupBy(*account_days(valued)).agg(
        total("holding_amount").alias("holding"),
        *[total(c + "_amount").alias(c) for c in OHLC]).drop(*(() if placed else PLACE))


def dividend_income(spans: DataFrame, events: DataFrame) -> DataFrame:
    """Cash dividends from the position held at the end of each dividend day.

    Short positions give negative amounts; zero amounts are dropped.
    """
    divs = events.filter(F.col("event") == "DIVIDENDS").select(
        "symbol", "date", "value", F.trunc("date", "month").alias("month"))
    joined = cut_by("month", spans).join(divs, ["symbol", "month"]).filter(
        F.col("date").between(F.col("start"), F.col("end")))
    amount = cents_product("value", "holding_quantity")
    return (joined.select("username", financial_year("date").alias("financial_year"), "date",
                          "segment", "symbol", amount.alias("dividend_amount"))
            .filter(F.col("dividend_amount") != 0))


def unrealized_pnl(lots: DataFrame, closes: DataFrame, signed: bool = False) -> DataFrame:
    """Open lots marked to the latest close; null P&L without a price.

    With ``signed`` the amounts of sold lots count negative, which gives
    short positions the right sign.
    """
    c = closes.select("symbol", "close_price")
    joined = lots.join(c, "symbol", "left")
    sign = F.when(F.col("side") == "SELL", F.lit(-1)).otherwise(F.lit(1)) if signed else F.lit(1)
    close_amt = cents_product("close_price", "quantity") * sign
    amount = F.col("amount") * sign
    pnl = (cents(close_amt) - cents(amount)) / F.lit(100.0)
    return joined.select(
        "username", "scrip_name", "seq", "symbol", "exchange", "segment", "datetime", "side",
        "quantity", "price", amount.alias("amount"), "close_price",
        close_amt.alias("close_amount"), pnl.alias("pnl_amount"))


# ---------------------------------------------------------------- DuckDB oracles
# Positions come from the ledger oracle; prices are attached with DuckDB's
# ASOF join rather than by spreading bars over the calendar.

def _valuation_sql() -> str:
    from lotbook.operators.ledger import POSITION_HISTORY_SQL
    from lotbook.operators.market import LOAD_PRICE_BARS_SQL
    return f"""
WITH ph AS ({POSITION_HISTORY_SQL}),
eod AS (
  SELECT username, scrip_name, CAST(datetime AS DATE) AS date,
         arg_max(symbol, seq) AS symbol, arg_max(exchange, seq) AS exchange,
         arg_max(segment, seq) AS segment, arg_max(holding_quantity, seq) AS holding_quantity,
         arg_max(avg_price, seq) AS avg_price, arg_max(holding_amount, seq) AS holding_amount
  FROM ph GROUP BY ALL),
spans AS (
  SELECT *, coalesce(lead(date) OVER (PARTITION BY username, scrip_name ORDER BY date)
                     - INTERVAL 1 DAY, DATE '2025-12-31') AS until
  FROM eod WHERE date <= DATE '2025-12-31'),
daily AS (
  SELECT username, scrip_name, CAST(d AS DATE) AS date, symbol, exchange, segment,
         holding_quantity, avg_price, holding_amount
  FROM spans, LATERAL unnest(generate_series(date, until, INTERVAL 1 DAY)) AS g(d)
  WHERE holding_quantity <> 0 AND until >= date),
bars AS (
  SELECT symbol, date, bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close
  FROM (SELECT symbol, date,
               arg_max({{'open': open, 'high': high, 'low': low, 'close': close}},
                       (close, coalesce(high, -1e308), coalesce(low, -1e308),
                        coalesce(open, -1e308))) AS bar
        FROM ({LOAD_PRICE_BARS_SQL}) WHERE close IS NOT NULL AND date <= DATE '2025-12-31'
        GROUP BY symbol, date)),
valued AS (
  SELECT d.username, d.date, d.scrip_name, d.symbol, d.exchange, d.segment, d.holding_quantity,
         d.avg_price, d.holding_amount,
         b.open AS open_price,
         CAST(round(CAST(b.open AS DECIMAL(18,2)) * CAST(d.holding_quantity AS DECIMAL(18,2)), 2) AS DOUBLE) AS open_amount,
         b.high AS high_price,
         CAST(round(CAST(b.high AS DECIMAL(18,2)) * CAST(d.holding_quantity AS DECIMAL(18,2)), 2) AS DOUBLE) AS high_amount,
         b.low AS low_price,
         CAST(round(CAST(b.low AS DECIMAL(18,2)) * CAST(d.holding_quantity AS DECIMAL(18,2)), 2) AS DOUBLE) AS low_amount,
         b.close AS close_price,
         CAST(round(CAST(b.close AS DECIMAL(18,2)) * CAST(d.holding_quantity AS DECIMAL(18,2)), 2) AS DOUBLE) AS close_amount
  FROM daily d ASOF LEFT JOIN bars b ON d.symbol = b.symbol AND d.date >= b.date)"""


VALUE_HOLDINGS_SQL = _valuation_sql() + "\nSELECT * FROM valued"
DAILY_POSITIONS_SQL = _valuation_sql() + "\nSELECT * FROM daily"
PORTFOLIO_TREND_SQL = _valuation_sql() + """
SELECT username, date,
       CAST(coalesce(sum(CAST(holding_amount AS DECIMAL(24,2))), 0) AS DOUBLE) AS holding,
       CAST(coalesce(sum(CAST(open_amount AS DECIMAL(24,2))), 0) AS DOUBLE) AS open,
       CAST(coalesce(sum(CAST(high_amount AS DECIMAL(24,2))), 0) AS DOUBLE) AS high,
       CAST(coalesce(sum(CAST(low_amount AS DECIMAL(24,2))), 0) AS DOUBLE) AS low,
       CAST(coalesce(sum(CAST(close_amount AS DECIMAL(24,2))), 0) AS DOUBLE) AS close
FROM valued GROUP BY username, date"""

DIVIDEND_INCOME_SQL = _valuation_sql() + f""",
ev AS ({EXTRACT_CORPORATE_EVENTS_SQL}),
divs AS (
  SELECT d.username, d.date, d.segment, d.symbol,
         CAST(round(CAST(e.value AS DECIMAL(18,2)) * CAST(d.holding_quantity AS DECIMAL(18,2)), 2)
              AS DOUBLE) AS dividend_amount,
         year(d.date - INTERVAL 3 MONTH) AS fy
  FROM daily d JOIN ev e ON d.symbol = e.symbol AND d.date = e.date
  WHERE e.event = 'DIVIDENDS')
SELECT username, 'FY' || fy || '-' || lpad(CAST((fy + 1) % 100 AS VARCHAR), 2, '0') AS financial_year,
       date, segment, symbol, dividend_amount
FROM divs WHERE dividend_amount <> 0"""
