"""Landing-folder bookkeeping: which files arrived, and which are unreadable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions import session_date
from lotbook.functions.dates import trade_timestamp

DEFAULT_CUTOFF = "2000-01-01 00:00:00"


class NoNewFiles(RuntimeError):
    """Raised when no landing file is newer than the cutoff."""


def scan_landing_files(fills: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Statement files modified strictly after ``cutoff`` with their row counts.

    Fails when no file qualifies, so a job never silently runs on nothing.
    """
    files = (fills.groupBy("source_file")
             .agg(F.max("file_modified").cast("timestamp_ntz").alias("file_modified"),
                  F.count(F.lit(1)).alias("rows"))
             .filter(F.col("file_modified") > F.lit(cutoff).cast("timestamp_ntz")))
    if files.isEmpty():
        raise NoNewFiles(f"no landing file is newer than {cutoff}")
    return files


def file_health(df: DataFrame, table: str, filled: Column, bad_row: Column) -> DataFrame:
    """Per source file: rows with content, those that cannot be read, and a status.

    A file without content is ``empty``, one without a readable row
    ``unreadable``; single bad rows are counted and leave their file ``ok``.
    """
    g = df.groupBy("source_file").agg(F.count_if(filled).alias("rows"),
                                      F.count_if(filled & bad_row).alias("bad_rows"))
    status = (F.when(F.col("rows") == 0, F.lit("empty"))
               .when(F.col("bad_rows") == F.col("rows"), F.lit("unreadable")).otherwise(F.lit("ok")))
    return g.select(F.lit(table).alias("table"), "source_file", "rows", "bad_rows",
                    status.alias("status"))


def _any_of(*columns: str) -> Column:
    return F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()


def scan_with_rejects(fills: DataFrame, bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Health of every landing file, see :func:`file_health`.

    A trade row is bad when its date or time does not parse, a bar row when its
    session date does not, an instrument row when it has neither type nor code.
    """
    t = file_health(fills, "trade_fills", _any_of("date", "company", "side", "quantity", "price"),
                    trade_timestamp("date", "trade_time").isNull())
    b = file_health(bars, "price_bars", _any_of("date", "close"), session_date("date").isNull())
    i = file_health(instruments, "instruments", _any_of("instrument_type", "scrip_code", "scrip_name", "isin"),
                    F.col("instrument_type").isNull() & F.col("scrip_code").isNull())
    return t.unionByName(b).unionByName(i)


def accepted_rows(df: DataFrame, health: DataFrame, table: str) -> DataFrame:
    """Rows of files whose status is ``ok``; empty and unreadable files are skipped whole."""
    ok = health.filter((F.col("table") == table) & (F.col("status") == "ok")).select("source_file")
    return df.join(ok, "source_file", "left_semi")


def reissued_statements(fills: DataFrame) -> DataFrame:
    """Pairs of one account's statement files that share fills.

    Two rows are the same fill if all but file and landing time are equal, null
    equal to null.  ``shared`` adds up, over distinct fills, the smaller of both
    files' counts; a file is ``reissued`` if the smaller of the two lies wholly
    in the other.  Fills that only one file has are gone before files are paired.
    """
    fill = F.struct(*[c for c in fills.columns if c not in ("username", "source_file", "file_modified")])
    counted = fills.groupBy("username", fill.alias("fill"), F.col("source_file").alias("file")).count()
    spread = counted.groupBy("username", "fill").agg(F.min("file").alias("a"), F.max("file").alias("b"))
    twice = counted.join(spread.filter("a < b").select("username", "fill"), ["username", "fill"], "left_semi")
    other = twice.select("username", "fill", F.col("file").alias("other_file"), F.col("count").alias("other_count"))
    shared = (twice.join(other, ["username", "fill"]).filter(F.col("file") < F.col("other_file"))
              .groupBy("username", "file", "other_file")
              .agg(F.sum(F.least("count", "other_count")).alias("shared")))
    rows = fills.groupBy("username", F.col("source_file").alias("file")).agg(F.count("*").alias("file_rows"))
    other_rows = rows.withColumnsRenamed({"file": "other_file", "file_rows": "other_rows"})
    both = shared.join(rows, ["username", "file"]).join(other_rows, ["username", "other_file"])
    return both.select("username", "file", "other_file", "shared", "file_rows", "other_rows",
                       (F.col("shared") == F.least("file_rows", "other_rows")).alias("reissued"))
