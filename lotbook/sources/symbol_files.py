"""Instrument master files: CSV with a header, columns in any order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions import slug

SYMBOL_COLUMNS = ("instrument_type", "symbol", "scrip_name", "scrip_code", "isin", "isin_reinvestment")


def read_symbol_files(spark: SparkSession, folder: str, store: Callable[[DataFrame], DataFrame],
                      width: int = 32) -> DataFrame:
    """All rows with an ISIN of the CSV files below ``folder``, values bound by header name.

    Each file's first row names its columns, so files may order them as they
    like; a column that a file lacks is null, and so is empty text.  Files have
    up to ``width`` columns.  Quoted values may hold line breaks, so a file is
    read by one task.  ``store`` keeps the numbered rows: header and data rows
    are told apart by their place.
    """
    names = [f"c{i}" for i in range(width)]
    read = (spark.read.schema(", ".join(f"{n} string" for n in names))
            .options(recursiveFileLookup=True, pathGlobFilter="*.csv", multiLine=True, escape='"')
            .csv(folder))
    rows = store(read.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"),
                             F.array(*names).alias("cells")))
    headers = rows.groupBy("file").agg(F.min("place").alias("top"), F.min_by("cells", "place").alias("header"))
    data = rows.join(headers, "file").filter("place > top")
    header = F.transform("header", lambda name: slug(name))
    values = [F.try_element_at("cells", F.nullif(F.array_position(header, F.lit(c)), F.lit(0)).cast("int")).alias(c)
              for c in SYMBOL_COLUMNS]
    table = data.select(*values)
    return table.select(*[F.nullif(c, F.lit("")).alias(c) for c in SYMBOL_COLUMNS]).filter("isin is not null")
