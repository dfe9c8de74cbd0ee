"""Access to the raw tables of one landing folder.

Every raw input is one Parquet dataset named after the table inside a folder
given by the caller.  Reading goes through ``spark.read.parquet`` so filters
and column selections made later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the landing folder ``root``."""
    return spark.read.parquet(table_path(root, name))
