"""Physical plans stay JVM-side, avoid all-pairs joins and prune their scans."""

from __future__ import annotations

import os

import pytest

from lotbook.plans import catalog

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fifo_match", "position_history", "open_lots", "value_holdings",
                                  "pnl_report", "build_trades"])
def test_plan_has_no_python_or_all_pairs(spark, data_dir, name):
    df = getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_fill_scan_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan_text(catalog.scan_landing_files(spark, root))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "company" not in scan and "source_file" in scan and "file_modified" in scan


def test_gain_series_are_read_from_stored_sums(spark, data_dir):
    text = plan_text(catalog.unrealized_series(spark, os.path.join(data_dir, "sf0.001")))
    assert "Generate" not in text and "Window" not in text
