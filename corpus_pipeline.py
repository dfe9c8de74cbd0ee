"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns where each piece goes.  ``run`` writes each
stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.mixing import mix_sources
from lotbook.llm.near_duplicates import near_duplicates
from lotbook.llm.packing import pack_documents
from lotbook.llm.quality import rate_quality
from lotbook.llm.repeated_spans import remove_repeated_spans
from lotbook.llm.storage import stored


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with its ``used`` columns and all others in one struct, where no added name can clash."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("__others"))


def _back(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` from a result that started from ``_aside``."""
    return result.select(*[F.col(c) if c in used else F.col("__others")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return _back(rate_quality(_aside(docs, "text")).where("kept"), docs, "text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id.

    Rows that share a doc_id stay or go together; those without doc_id stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur again.

    ``n_chars`` follows the new text.  Documents of which nothing is left stay, empty.
    """
    cut = _back(remove_repeated_spans(_aside(docs, "doc_id", "text")), docs, "doc_id", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: never, once or twice.

    Rows that share a doc_id are taken as often as the most taken of them.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    taken = docs.join(copies.where("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__id")))
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
