"""Suggested symbols against all pairs of names; P&L by product; splits into fractions."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F
from lotbook.operators.ledger import Ledger
from lotbook.operators.splits import split_adjusted_lots
from lotbook.operators.suggest import character_runs, near_pairs, suggest_symbols
from tests.helpers import trades

MASTER = "instrument_type string, isin string, symbol string, scrip_name string, scrip_code string"


def runs(name: str) -> set[str]:
    text = f"_{name}_"
    return {text[i : i + 3] for i in range(len(text) - 2)}


@pytest.mark.parametrize("least", [0.1, 0.3, 0.6])
def test_suggestions_equal_comparing_all_pairs(spark, least):
    rng = random.Random(5)
    parts = ["acme", "steel", "bank", "of", "north", "ltd", "power", "grid", "x", "ab"]
    names = ["_".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(60)]
    listed = [("Equity", "I", f"S{rng.randrange(15)}", n.replace("_", " ").upper() + ".", "C") for n in names[:35]]
    listed += [("Equity", "I", None, "acme", "C"), ("Equity", "I", "S1", None, "C")]
    companies = names[30:] + ["", "--", None, "Acme, Ltd ", "ACME LTD"]
    found = suggest_symbols(spark.createDataFrame([(c,) for c in companies], "company string"),
                            spark.createDataFrame(listed, MASTER), least).collect()
    fills: dict[str, int] = {}
    for c in companies:
        if c is not None:
            own = {"": "", "--": "", "Acme, Ltd ": "acme_ltd", "ACME LTD": "acme_ltd"}.get(c, c)
            fills[own] = fills.get(own, 0) + 1
    expected = set()
    for name, count in fills.items():
        best: dict[str, float] = {}
        for _, _, symbol, other, _ in listed:
            if symbol and other:
                a, b = runs(name), runs(other.lower().strip(".").replace(" ", "_"))
                score = len(a & b) / len(a | b)
                if score >= least:
                    best[symbol] = max(score, best.get(symbol, 0))
        top = sorted(best.items(), key=lambda s: (-s[1], s[0]))[:3]
        expected |= {(name, k, symbol, score, count) for k, (symbol, score) in enumerate(top, 1)} or {(name, 1, None, None, count)}
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_fractional_splits_keep_the_amount(spark):
    splits = spark.sql("select 'ACME' symbol, array(struct(date'2025-01-01' as day, 0.333333D as shares)) splits")
    (lot,) = split_adjusted_lots(trades(spark, [("BUY", 7, 1000)]), splits).collect()
    assert (lot.quantity, lot.amount) == (2.33, 7000.0)


def test_names_meet_once_without_a_table_of_pairs(spark):
    names = spark.createDataFrame([(n,) for n in ("acme_steel", "acme_power", "steel_power")], "name string")
    names = names.withColumn("runs", character_runs(F.col("name")))
    counts = names.select(F.explode("runs").alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    pairs = near_pairs(names, names, counts, 0.1)
    assert len(pairs.select("name", "other").collect()) == pairs.select("name", "other").distinct().count() == 9
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Aggregate")
