"""Whole-table queries over a corpus folder: each takes (spark, root) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.language import identify_languages
from lotbook.llm.language_model import score_texts
from lotbook.llm.licenses import scan_licenses
from lotbook.llm.middle import fill_in_middle
from lotbook.llm.mixing import mix_sources
from lotbook.llm.near_duplicates import near_duplicates
from lotbook.llm.nearest import top_inner_products
from lotbook.llm.packing import pack_documents
from lotbook.llm.quality import rate_quality
from lotbook.llm.repeated_spans import remove_repeated_spans
from lotbook.llm.site_text import extract_main_text
from lotbook.llm.warc import archive_pages
from lotbook.llm.whitening import whiten


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs, 200).drop("text")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return rate_quality(docs).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_inner_products(spark.read.parquet(f"{root}/embeddings.parquet"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """What the web archives written from all pages hold, read back in capture order."""
    captures = archive_pages(spark.read.parquet(f"{root}/pages.parquet"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them, by a checksum of doc_id, is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document under a word-pair model of all documents."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """First eight whitened coordinates of every embedding, one row each.

    ``deviation`` is null where it exceeds a long; ``exact_deviation`` always has it.
    """
    rows = whiten(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return rows.select("*", component).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("of.whitened").alias("whitened"),
        F.col("of.explained").alias("explained"),
        "identity_error",
        F.col("deviation").alias("exact_deviation"),
    )


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Cuts, form and checksums of every document's fill-in-the-middle text."""
    return fill_in_middle(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text", "output")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or grants."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text")
