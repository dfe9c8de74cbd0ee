"""Unbroken periods of holding, and stored price months that lack days of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.operators.ledger import DEFAULT_AS_OF
from lotbook.operators.ranges import RANGE_KEY
from lotbook.operators.scan import join_keys
from lotbook.operators.valuation import cut_by


def unbroken(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union of the spans ``start`` to ``end`` of each key, as few periods as possible.

    Spans that overlap or follow each other directly become one.  Before a key
    is put in order, its spans are cut to one per first day, so that even the most
    widely held share has no more rows than there are days.
    """
    keys = list(keys)
    longest = spans.filter("end >= start").groupBy(*keys, "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy(*keys).orderBy("start")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = covered.isNull() | (F.col("start") > F.date_add(covered, 1))
    numbered = longest.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "period").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("period")


def holding_periods(spans: DataFrame, prior: DataFrame, merged: DataFrame) -> DataFrame:
    """Periods in which any account held an instrument, or a stored range says so.

    ``merged`` gives each instrument its ISIN.
    """
    stored = prior.select(*RANGE_KEY, F.col("min_date").alias("start"), F.col("max_date").alias("end"))
    periods = unbroken(spans.select(*RANGE_KEY, "start", "end").unionByName(stored), RANGE_KEY)
    return join_keys(periods, merged.select(*RANGE_KEY, "isin"), RANGE_KEY, "left").select(
        *RANGE_KEY, F.col("start").alias("min_date"), F.col("end").alias("max_date"), "isin")


def incomplete_price_months(spans: DataFrame, prices: DataFrame, bar_files: DataFrame,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored price months before that of ``as_of`` without a bar on some trading day of a held share.

    A day on which any share has a bar is a trading day.  Days travel as one
    array per month, 31 at most.
    """
    bars = prices.filter(F.col("close").isNotNull() & F.col("date").isNotNull()).select(
        "symbol", "date", F.trunc("date", "month").alias("month"))
    calendar = bars.groupBy("month").agg(F.collect_set("date").alias("trading"))
    own = bars.groupBy("symbol", "month").agg(F.collect_set("date").alias("present"))
    stored = bar_files.filter("kind = 'bars'").select(
        "symbol", F.make_date("year", "month", F.lit(1)).alias("month")).distinct()
    stored = stored.filter(F.col("month") < F.trunc(F.lit(as_of[:10]).cast("date"), "month"))
    periods = cut_by("month", unbroken(spans.filter(F.col("symbol").isNotNull()), ["symbol"]))
    held = periods.join(calendar, "month").select(
        "symbol", "month", F.explode(F.filter("trading", lambda d: d.between(F.col("start"), F.col("end")))).alias("day"))
    days = held.groupBy("symbol", "month").agg(F.collect_set("day").alias("held"))
    checked = days.join(stored, ["symbol", "month"]).join(own, ["symbol", "month"], "left")
    missing = F.array_sort(F.array_except("held", F.coalesce("present", F.array().cast("array<date>"))))
    return checked.select("symbol", "month", F.size("held").cast("bigint").alias("held_days"),
                          missing.alias("missing_days")).filter(F.size("missing_days") > 0)


def _holding_periods_sql() -> str:
    from lotbook.operators.valuation import DAILY_POSITIONS_SQL
    return f"""
WITH held AS ({DAILY_POSITIONS_SQL}),
days AS (
  SELECT segment, exchange, symbol, date FROM held
  UNION
  SELECT segment, exchange, symbol, CAST(d AS DATE)
  FROM prior_ranges, LATERAL unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS g(d)),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY segment, exchange, symbol ORDER BY date) AS INTEGER) AS run
  FROM days)
SELECT segment, exchange, symbol, min(date) AS min_date, max(date) AS max_date
FROM runs GROUP BY segment, exchange, symbol, run"""


HOLDING_PERIODS_SQL = _holding_periods_sql()
