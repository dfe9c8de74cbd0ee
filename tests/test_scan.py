"""Running totals over nested buckets, against sums in order."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lotbook.operators.scan import running_totals


@pytest.mark.parametrize("widths", [[10], [100, 10], [1000, 100, 1]])
def test_nested_buckets_give_the_sums_of_one_pass(spark, widths):
    rng = random.Random(4)
    rows = [(key, at, Decimal(rng.randint(-9999, 9999)).scaleb(-4))
            for key in ("a", None, "b") for at in rng.sample(range(3000), 150 if key == "a" else 7)]
    rows += [("a", None, Decimal("0.0001")), ("only null", None, Decimal(2))]
    df = spark.createDataFrame(rows, "key string, at long, amount decimal(18,4)")
    buckets = [F.floor(F.coalesce(F.col("at"), F.lit(9999)) / w) for w in widths]
    got = running_totals(df, ["key"], buckets, ["at"], {"total": F.col("amount")}, count_as="place",
                         key_totals=True, first_of_key={"first": F.col("at")})
    expected = []
    for key in ("a", None, "b", "only null"):
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, r[1]))
        sums = list(accumulate(r[2] for r in own))
        expected += [(*r, total, sums[-1], place, len(own), own[0][1])
                     for place, (r, total) in enumerate(zip(own, sums), 1)]
    columns = ["key", "at", "amount", "total", "total_total", "place", "place_total", "first"]
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == sorted(expected, key=str)


def test_a_key_with_very_many_buckets_is_split(spark):
    """200,000 buckets of one key: its bucket table is ordered in parts of 500."""
    df = spark.range(200_000).select(F.lit(1).alias("key"), F.col("id").alias("at"))
    got = running_totals(df, ["key"], [F.floor(F.col("at") / 500), F.col("at")], ["at"], {"total": F.col("at")})
    wrong = got.filter(F.col("total") != F.col("at") * (F.col("at") + 1) / 2).count()
    assert (got.count(), wrong) == (200_000, 0)
