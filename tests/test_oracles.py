"""Whole-table queries against independent DuckDB SQL on the sample tables."""

from __future__ import annotations

import os

import pytest

from lotbook.operators import ledger, valuation
from lotbook.plans import catalog
from tests.compare import duck, mismatches

# Calendar-dense outputs are large; they are compared on the smallest table set.
LARGE = {
    "daily_positions": (catalog.daily_positions, valuation.DAILY_POSITIONS_SQL),
    "value_holdings": (catalog.value_holdings, valuation.VALUE_HOLDINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(LARGE))
def test_large_outputs_match_duckdb_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    query, sql = LARGE[name]
    bad = mismatches(query(spark, root), duck(root), sql)
    assert not bad, bad
