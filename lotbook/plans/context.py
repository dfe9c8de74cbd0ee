"""Shared inputs of one run over a landing folder.

``Inputs`` reads each raw table once per run and builds the silver tables
lazily, so queries that share a step share its plan.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import cleaning, market
from lotbook.operators.ledger import DEFAULT_AS_OF, LOT_KEY, WHOLE_KEY, Ledger, ledger_trades
from lotbook.sources.tables import read_table

ALL_SEGMENTS = ("EQ", "MF", "FO")


class Inputs:
    """Raw tables of one landing folder and the silver tables built from them."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def fills(self) -> DataFrame:
        return self.table("trade_fills")

    @cached_property
    def symbols(self) -> DataFrame:
        return cleaning.load_instrument_master(self.table("instruments"))

    @cached_property
    def trade_build(self) -> cleaning.TradeBuild:
        return cleaning.build_trade_tables(self.fills, self.table("instruments"),
                                           self.table("name_changes"))

    @cached_property
    def trades(self) -> DataFrame:
        """The consolidated trades, stored once: every ledger branch reads them."""
        return checkpointed(self.trade_build.trades)

    @cached_property
    def prices(self) -> DataFrame:
        return market.load_price_bars(self.table("price_bars"))

    @cached_property
    def events(self) -> DataFrame:
        return market.extract_corporate_events(self.table("price_bars"))

    def ledger(self, segments=cleaning.LEDGER_SEGMENTS, lot_key=LOT_KEY, expire=False) -> Ledger:
        return Ledger(ledger_trades(self.trades, segments, self.as_of), lot_key,
                      expire=expire, as_of=self.as_of, store=checkpointed, whole_key=WHOLE_KEY)

    @cached_property
    def default_ledger(self) -> Ledger:
        return self.ledger()


def output_root(spark: SparkSession) -> str:
    """Base folder for tables that jobs write.

    ``spark.lotbook.output`` wins; otherwise the session's warehouse folder.
    """
    base = spark.conf.get("spark.lotbook.output", None)
    if not base:
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "lotbook")
    return base


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever written over."""
    return os.path.join(output_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for ``DataFrame.checkpoint``.

    Uses the context's folder, else the ``spark.checkpoint.dir`` setting, else
    a folder below :func:`output_root`; it never picks a machine-local path
    on its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(output_root(spark),
                                                                         "_checkpoints")
    sc.setCheckpointDir(target)
    return target


def checkpointed(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

    One job computes and writes the table (``DataFrame.checkpoint`` would run
    the plan a second time for its write); later reads get column pruning and
    filter pushdown, and a lost executor only costs re-reading files.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
