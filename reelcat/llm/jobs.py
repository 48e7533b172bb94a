"""Runnable jobs over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import (
    bpe, language_id, mixing, near_vectors, page_text, repeated_text, secret_scan, similar_texts, token_alignment, token_counts, top_k,
    web_archive,
)
from reelcat.llm.scratch import Scratch
from reelcat.plans.snapshot import area_path
from reelcat.sources.raw import table_path

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
MOST_TOKENS = 1024
NEIGHBOURS = 20


def tokenizer_text(spark: SparkSession) -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names on the driver."""
    return bpe.read_tokenizer(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def piece_vocabulary() -> bytes:
    """The vocabulary of word pieces in the folder that TOKENIZER_DIR names on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both results."""
    return bpe.verify_round_trip(read(spark, root, "documents"), tokenizer_text(spark))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document; the ledger of the folder spares texts that an earlier run over it has scanned."""
    corpus = hashlib.sha256(root.encode()).hexdigest()[:16]
    return secret_scan.report_secrets(read(spark, root, "documents"), area_path(spark, f"secrets/{corpus}"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that earlier text repeats in strings of a hundred or more."""
    return repeated_text.summarise_repeats(read(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(read(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(read(spark, root, "documents"), piece_vocabulary())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, by inner product."""
    return top_k.search(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture of all sources takes of every document."""
    return mixing.mix_sources(read(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.count_tokens(read(spark, root, "documents"), tokenizer_text(spark))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal vectors of the same label."""
    return near_vectors.link_vectors(read(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_texts.join_similar(read(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    return token_alignment.align_documents(read(spark, root, "documents"), tokenizer_text(spark), piece_vocabulary())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    return web_archive.archive_pages(read(spark, root, "pages"), f"{Scratch(spark, 'pages').root}/archives")
