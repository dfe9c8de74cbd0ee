"""Market data: daily prices and corporate events from monthly bar files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions import dec, round2, session_date
from lotbook.operators.ledger import DEFAULT_AS_OF

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")
EVENT_COLUMNS = {"dividends": "DIVIDENDS", "stock_splits": "STOCK_SPLITS",
                 "capital_gains": "CAPITAL_GAINS"}
# A monthly bar file is <SYMBOL>_<YYYY>_<MM>.csv.
BAR_FILE_SUFFIX = r"_(\d{4})_(\d{2})\.csv$"


def file_name(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def bar_symbol(path: Column | str) -> Column:
    """Symbol of a bar file: its name less the trailing ``_YYYY_MM.csv`` only."""
    return F.regexp_replace(file_name(path), BAR_FILE_SUFFIX, "")


def statement_user(path: Column | str) -> Column:
    """Account of a statement file: the folder just before the file name."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]+)/[^/]*$", 1)


def _round_price(c: str) -> Column:
    return round2(dec(c, "decimal(24,6)"))


def load_price_bars(bars: DataFrame) -> DataFrame:
    """Daily price rows keyed by symbol and exchange-local session date (no dedup)."""
    return bars.select(session_date("date").alias("date"), bar_symbol("source_file").alias("symbol"),
                       *[_round_price(c).alias(c) for c in PRICE_COLUMNS])


def extract_corporate_events(bars: DataFrame) -> DataFrame:
    """One row per bar and non-zero corporate action (dividend, split, capital gain).

    Values are read as 0 when null and rounded to 2 places before the filter,
    so a dividend of 0.004 gives no event.
    """
    base = bars.select(session_date("date").alias("date"), bar_symbol("source_file").alias("symbol"),
                       *[round2(dec(F.coalesce(F.col(c), F.lit(0.0)), "decimal(24,6)")).alias(name)
                         for c, name in EVENT_COLUMNS.items()])
    long = base.unpivot(["date", "symbol"], list(EVENT_COLUMNS.values()), "event", "value")
    return long.filter(F.col("value") > 0)


def path_columns(bars: DataFrame, fills: DataFrame) -> DataFrame:
    """Symbol, year and month of price files and the account of statement files."""
    bar_files = bars.select("source_file").distinct()
    name = file_name("source_file")
    parts = F.regexp_extract(name, BAR_FILE_SUFFIX, 0) != ""
    year = F.when(parts, F.regexp_extract(name, BAR_FILE_SUFFIX, 1).cast("int"))
    month = F.when(parts, F.regexp_extract(name, BAR_FILE_SUFFIX, 2).cast("int"))
    b = bar_files.select("source_file", F.lit("bars").alias("kind"),
                         F.lit(None).cast("string").alias("username"),
                         bar_symbol("source_file").alias("symbol"), year.alias("year"),
                         month.alias("month"))
    s = fills.select("source_file").distinct().select(
        "source_file", F.lit("statement").alias("kind"), statement_user("source_file").alias("username"),
        F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"))
    return b.unionByName(s)


# Sort value standing in for a missing price when repeated bars are ranked.
MISSING_RANK = -1.0e308


def daily_bars(prices: DataFrame) -> DataFrame:
    """One bar per symbol and date: rows with a close, the largest close wins.

    Repeated bars with the same close are ranked further by high, low and
    open (a missing value ranks lowest), so the pick never depends on order.
    """
    rank = F.struct(F.col("close"), *[F.coalesce(F.col(c), F.lit(MISSING_RANK))
                                      for c in ("high", "low", "open")])
    bar = F.struct(*[F.col(c) for c in ("open", "high", "low", "close")])
    picked = (prices.filter(F.col("close").isNotNull())
              .groupBy("symbol", "date").agg(F.max_by(bar, rank).alias("bar")))
    return picked.select("symbol", "date", *[F.col("bar." + c).alias(c) for c in
                                             ("open", "high", "low", "close")])


def latest_close(prices: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest close on or before ``as_of`` per symbol; ties on a date take the largest."""
    day = F.lit(as_of[:10]).cast("date")
    pick = F.struct(F.col("date"), F.col("close"))
    latest = (prices.filter(F.col("close").isNotNull() & (F.col("date") <= day))
              .groupBy("symbol").agg(F.max(pick).alias("p")))
    return latest.select("symbol", F.col("p.date").alias("date"), F.col("p.close").alias("close_price"))


def write_price_partitions(prices: DataFrame, store: str) -> DataFrame:
    """Store prices under ``store`` partitioned by symbol and month.

    Only partitions present in ``prices`` are replaced (dynamic partition
    overwrite); other stored partitions keep their files.  Returns the row
    count written per symbol and month.
    """
    monthly = prices.withColumn("month", F.trunc("date", "month"))
    (monthly.repartition("symbol", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("symbol", "month").parquet(store))
    return monthly.groupBy("symbol", "month").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- DuckDB oracles

_BAR_SYMBOL_SQL = r"regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})_(\d{2})\.csv$', '')"

LOAD_PRICE_BARS_SQL = f"""
SELECT CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date, {_BAR_SYMBOL_SQL} AS symbol,
       CAST(round(CAST(open AS DECIMAL(24,6)), 2) AS DOUBLE) AS open,
       CAST(round(CAST(high AS DECIMAL(24,6)), 2) AS DOUBLE) AS high,
       CAST(round(CAST(low AS DECIMAL(24,6)), 2) AS DOUBLE) AS low,
       CAST(round(CAST(close AS DECIMAL(24,6)), 2) AS DOUBLE) AS close,
       CAST(round(CAST(volume AS DECIMAL(24,6)), 2) AS DOUBLE) AS volume
FROM price_bars"""

EXTRACT_CORPORATE_EVENTS_SQL = f"""
WITH b AS (
  SELECT CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date, {_BAR_SYMBOL_SQL} AS symbol,
         CAST(round(CAST(coalesce(dividends, 0) AS DECIMAL(24,6)), 2) AS DOUBLE) AS "DIVIDENDS",
         CAST(round(CAST(coalesce(stock_splits, 0) AS DECIMAL(24,6)), 2) AS DOUBLE) AS "STOCK_SPLITS",
         CAST(round(CAST(coalesce(capital_gains, 0) AS DECIMAL(24,6)), 2) AS DOUBLE) AS "CAPITAL_GAINS"
  FROM price_bars)
SELECT date, symbol, event, value FROM (
  UNPIVOT b ON "DIVIDENDS", "STOCK_SPLITS", "CAPITAL_GAINS" INTO NAME event VALUE value)
WHERE value > 0"""

LATEST_CLOSE_SQL = f"""
WITH p AS ({LOAD_PRICE_BARS_SQL})
SELECT symbol, max(date) AS date, arg_max(close, (date, close)) AS close_price
FROM p WHERE close IS NOT NULL AND date <= DATE '2025-12-31' GROUP BY symbol"""

PATH_COLUMNS_SQL = rf"""
SELECT source_file, 'bars' AS kind, CAST(NULL AS VARCHAR) AS username, {_BAR_SYMBOL_SQL} AS symbol,
       CAST(nullif(regexp_extract(source_file, '_(\d{{4}})_(\d{{2}})\.csv$', 1), '') AS INTEGER) AS year,
       CAST(nullif(regexp_extract(source_file, '_(\d{{4}})_(\d{{2}})\.csv$', 2), '') AS INTEGER) AS month
FROM (SELECT DISTINCT source_file FROM price_bars)
UNION ALL
SELECT source_file, 'statement', regexp_extract(source_file, '([^/]+)/[^/]*$', 1), NULL, NULL, NULL
FROM (SELECT DISTINCT source_file FROM trade_fills)"""
