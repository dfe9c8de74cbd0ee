"""Money-weighted yearly return of accounts.

An account's trades, dividends and final holdings are dated flows of money.
The return is the yearly rate at which their present values cancel out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.money import cents
from lotbook.operators.ledger import DEFAULT_AS_OF

YEAR = 365
# Narrowest interval that is still searched, and the largest exponent a double can hold.
FINEST = 1e-13
LARGEST = 700.0


def _first_zero(flows: np.ndarray, years: np.ndarray) -> float | None:
    """Smallest s > 0 at which ``sum(flows * exp(-s * years))`` is 0; ``years`` start at 0 and rise.

    Intervals are halved from the left.  Inflows and outflows both shrink as s
    grows, so their values at the ends of an interval bound the sum in it: an
    interval is left out only if it has no zero, and is searched by bisection
    once the sum is known to rise or fall all the way.
    """
    rest = np.abs(flows[1:]).sum()
    if rest <= abs(flows[0]):
        return None
    inflow, outflow = np.maximum(flows, 0), np.maximum(-flows, 0)

    def at(s: float) -> tuple[float, float, float, float]:
        weight = np.exp(-s * years)
        return inflow @ weight, outflow @ weight, inflow @ (weight * years), outflow @ (weight * years)

    end = min(math.log(rest / abs(flows[0])) / years[1] + FINEST, LARGEST)
    todo = [(0.0, at(0.0), end, at(end))]
    while todo:
        a, (in_a, out_a, in_slope_a, out_slope_a), b, (in_b, out_b, in_slope_b, out_slope_b) = todo.pop()
        if in_b > out_a or out_b > in_a:
            continue
        middle = (a + b) / 2
        if in_slope_b > out_slope_a or out_slope_b > in_slope_a:
            start, stop = in_a - out_a, in_b - out_b
            if stop == 0:
                return b
            if start * stop >= 0:
                continue
            while a < middle < b:
                here = at(middle)
                a, b = (middle, b) if (here[0] - here[1]) * start > 0 else (a, middle)
                middle = (a + b) / 2
            return middle
        if b - a < FINEST * max(1.0, b):
            return middle
        here = at(middle)
        todo += [(middle, here, b, (in_b, out_b, in_slope_b, out_slope_b)),
                 (a, (in_a, out_a, in_slope_a, out_slope_a), middle, here)]
    return None


def yearly_rate(days: np.ndarray, flows: np.ndarray) -> float | None:
    """The rate above -1 nearest to 0 at which dated ``flows`` cancel out, or None.

    ``days`` are distinct and rise.  Of two equally near the positive one counts.
    None also if every rate does.
    """
    days, flows = days[flows != 0], flows[flows != 0]
    if len(flows) < 2:
        return None
    if flows.sum() == 0:
        return 0.0
    flows = flows / np.abs(flows).max()
    years = (days - days[0]) / YEAR
    gain = _first_zero(flows, years)
    loss = _first_zero(flows[::-1], years[-1] - years[::-1])
    rates = [math.expm1(s) for s in (gain,) if s is not None] + [math.expm1(-s) for s in (loss,) if s is not None]
    return min(rates, key=abs, default=None)


def _rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for accounts in batches:
        rates = [yearly_rate(np.asarray(days), np.asarray(flows, dtype=float)) if priced else None
                 for days, flows, priced in zip(accounts["days"], accounts["flows"], accounts["priced"])]
        yield accounts[["username", "first_date"]].assign(rate=pd.Series(rates, index=accounts.index, dtype=float))


def annualized_return(trades: DataFrame, dividends: DataFrame, marked: DataFrame,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Yearly return of every account with a trade, as a fraction; null where there is none.

    ``marked`` holds open lots with signed ``close_amount``; an account with an
    unpriced lot has no rate.  Flows are summed per account and day before they
    meet, so an account is one row of at most as many flows as there are days.
    """
    sign = F.when(F.col("side") == "BUY", F.lit(-1)).otherwise(F.lit(1))
    parts = [
        trades.select("username", F.to_date("datetime").alias("date"), (cents("amount") * sign).alias("flow")),
        dividends.select("username", "date", cents("dividend_amount").alias("flow")),
        marked.select("username", F.lit(as_of[:10]).cast("date").alias("date"), cents("close_amount").alias("flow")),
    ]
    daily = (reduce(DataFrame.unionByName, parts).groupBy("username", "date")
             .agg(F.sum("flow").alias("flow"), F.every(F.col("flow").isNotNull()).alias("priced")))
    entry = F.struct(F.unix_date("date").alias("day"), F.coalesce("flow", F.lit(0)).alias("flow"))
    accounts = daily.groupBy("username").agg(
        F.min("date").alias("first_date"), F.every("priced").alias("priced"),
        F.array_sort(F.collect_list(entry)).alias("flows"))
    accounts = accounts.withColumns({"days": F.col("flows.day"), "flows": F.col("flows.flow")})
    rates = accounts.mapInPandas(_rates, "username string, first_date date, rate double")
    return rates.withColumn("rate", F.when(~F.isnan("rate"), F.col("rate")))
