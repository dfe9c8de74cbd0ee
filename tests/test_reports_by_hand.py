"""Reports, ranges, plans and series on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from lotbook.sources import landing


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def stamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(frame, order: str) -> list[tuple]:
    return [tuple(r) for r in frame.orderBy(*order.split()).collect()]


RANGES = "segment string, exchange string, symbol string, min_date date, max_date date, isin string"


def test_scans_fail_without_new_files(spark):
    fills = spark.createDataFrame([("a", stamp("2024-01-01 00:00:00")), ("a", stamp("2024-01-02 00:00:00")), ("b", stamp("2023-01-01 00:00:00"))],
                                  "source_file string, file_modified timestamp_ntz")
    assert rows(landing.scan_landing_files(fills, "2024-01-01 00:00:00"), "source_file") == [("a", stamp("2024-01-02 00:00:00"), 2)]
    with pytest.raises(landing.NoNewFiles):
        landing.scan_landing_files(fills, "2024-01-02 00:00:00")
