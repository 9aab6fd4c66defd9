"""Table-level entry points: each takes ``(spark, folder)`` and returns one result over all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.llm.contamination import contaminated
from arachne.llm.licenses import license_scan
from arachne.llm.manifest import audited_manifest
from arachne.llm.mixing import mixed_sizes
from arachne.llm.near_duplicates import near_duplicates
from arachne.llm.page_text import page_texts
from arachne.llm.personal_data import personal_data_digest
from arachne.llm.quality_classifier import quality_scores
from arachne.llm.quality_rules import passes, rule_ledger
from arachne.llm.repeated_bytes import without_repeated_bytes
from arachne.llm.repeated_words import without_repeated_words
from arachne.llm.token_alignment import token_alignment
from arachne.llm.token_counts import token_counts
from arachne.tables import load

#: The rule policy that documents are kept by.
POLICY = 2


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return token_counts(load(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, by weight, takes of every document."""
    return mixed_sizes(load(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, and whether the rules keep it."""
    ledger = rule_ledger(load(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(1)).alias("base_failed"),
        passes(POLICY).alias("kept"),
        "failed",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document."""
    return license_scan(load(spark, folder, "documents")).withColumn("score", F.round("score", 6))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it represents it."""
    return near_duplicates(load(spark, folder, "documents"))


def document_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred earlier."""
    return without_repeated_bytes(load(spark, folder, "documents")).drop("kept")


def document_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 35-word passages that occur elsewhere."""
    return without_repeated_words(load(spark, folder, "documents")).drop("kept")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents, copied or edited."""
    return contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality classifier's probability for every document."""
    return quality_scores(load(spark, folder, "documents"), load(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_digest(load(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash, proof and trial of the proof for every document, under one root for the whole table."""
    return audited_manifest(load(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(load(spark, folder, "pages"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies in ``$TOKENIZER_DIR`` line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found, _pairs = token_alignment(load(spark, folder, "documents"), *files, groups=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
