"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset and gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="lotbook-")
        context.setCheckpointDir(folder)
    return folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet in the shared folder and return the written table.

    Later stages start from the files, so nothing before them runs again when
    an executor is lost or the result is read twice.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
