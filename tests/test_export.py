"""Exported documents hold every record once, in order."""

from __future__ import annotations

import glob
import json

from lotbook.plans import jobs


def test_one_document_per_account_and_dataset(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "DOCUMENT_RECORDS", 5)
    rows = [("00123", i, i / 2) for i in (2, 1, 3)] + [("big", i, None) for i in range(12)]
    trend = spark.createDataFrame(rows, "username string, day int, value double")
    counts = jobs.export_user_reports({"trend": trend, "other": trend.limit(1)}, scratch_dir + "/out", "now")
    assert {tuple(r) for r in counts.collect()} >= {("00123", "trend", 3), ("big", "trend", 12)}
    (small,) = glob.glob(scratch_dir + "/out/username=00123/dataset=trend/*.txt")
    assert json.load(open(small)) == {"load_timestamp": "now", "part": 1, "parts": 1, "data": [
        {"day": 1, "value": 0.5}, {"day": 2, "value": 1.0}, {"day": 3, "value": 1.5}]}
    parts = [json.load(open(p)) for p in glob.glob(scratch_dir + "/out/username=big/dataset=trend/*.txt")]
    assert 1 < len(parts) <= 3
    assert sorted(r["day"] for p in parts for r in p["data"]) == list(range(12))
