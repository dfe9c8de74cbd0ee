"""Holdings in today's shares: trades made before a stock split are restated.

Ten shares bought before a 2-for-1 split are twenty afterwards, at half the
price each.  Without that, a sell after the split seems to exceed the holding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions import qty, round2, session_date
from lotbook.functions.money import ratio2
from lotbook.operators.ledger import DEFAULT_AS_OF, ledger_trades, sequence, sequence_trades, unmatched
from lotbook.operators.market import bar_symbol

FACTOR_TYPE = "decimal(18,8)"
# A remainder below half of the last printed place is no holding.
LEAST_REMAINDER = 0.005


def stock_splits(bars: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per symbol its ``splits`` up to ``as_of``: day and new shares per old share.

    Repeated bars of a day are one split, that with the largest value.
    """
    split = bars.filter(F.col("stock_splits") > 0).select(
        bar_symbol("source_file").alias("symbol"), session_date("date").alias("day"), "stock_splits")
    days = (split.filter(F.col("day") <= F.lit(as_of[:10]).cast("date"))
            .groupBy("symbol", "day").agg(F.max("stock_splits").alias("shares")))
    return days.groupBy("symbol").agg(F.collect_list(F.struct("day", "shares")).alias("splits"))


def restate(trades: DataFrame, splits: DataFrame) -> DataFrame:
    """``trades`` with quantities in today's shares; ``factor`` also divides their prices.

    ``written`` keeps the quantity as traded, since a fraction of a share may have no end.
    The price keeps its old value, since the quotient may have no end.  Only
    equities split.  A trade on the day of a split is in new shares already.
    """
    own = splits.select(F.col("symbol").alias("_symbol"), "splits")
    joined = trades.join(own, (F.col("symbol") == F.col("_symbol")) & (F.col("segment") == "EQ"), "left")
    later = F.filter("splits", lambda s: s["day"] > F.to_date("datetime"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, s: product * s["shares"])
    return (joined.withColumn("factor", F.coalesce(factor, F.lit(1.0)).cast(FACTOR_TYPE))
            .withColumn("written", qty("quantity")).withColumn("quantity", qty(qty("quantity") * F.col("factor"))).drop("_symbol", "splits"))


def split_adjusted_lots(trades: DataFrame, splits: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open lots in today's shares and prices; ``seq`` numbers the trades as written."""
    numbered = sequence_trades(ledger_trades(trades, as_of=as_of))
    lots = unmatched(sequence(restate(numbered, splits), order=[F.col("seq")]))
    share = (F.col("keep") * qty("price")).cast("decimal(28,8)")
    whole = round2(F.col("written") * qty("price"))
    return lots.filter(F.col("keep") >= LEAST_REMAINDER).select(
        "username", "scrip_name", "seq", "symbol", "exchange", "segment", "datetime", "side",
        round2("keep").alias("quantity"), ratio2(qty("price"), F.col("factor")).alias("price"),
        F.when(F.col("keep") == F.col("q"), whole).otherwise(ratio2(share, F.col("factor"))).alias("amount"))
