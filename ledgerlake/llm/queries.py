"""The text operators applied to whole tables, one function per result.

Every function takes the session and the folder that holds the tables
documents, labels, pages, embeddings and conversations as <name>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import (
    bpe,
    exact_dedup,
    license_scan,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    warc,
    whitening,
)
from ledgerlake.llm.documents import read_table
from ledgerlake.session import new_run_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in a folder that every executor can read; TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, source_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def deduplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents stay when equal texts are reduced to one."""
    return exact_dedup.deduplicate(read_table(spark, source_dir, "documents"))


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.packed_pieces(read_table(spark, source_dir, "documents"),
                                 tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def check_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality_classifier.quality_scores(read_table(spark, source_dir, "documents"),
                                             read_table(spark, source_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where secrets lie in every document."""
    return secret_scan.secret_spans(read_table(spark, source_dir, "documents"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which licences every document names."""
    return license_scan.document_licenses(read_table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, digest and kind of every page's record, read back from the archives it was written to."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), path)
    return warc.page_records(warc.read_chunks(spark, path))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whitening.whitened(read_table(spark, source_dir, "embeddings"))
