"""From raw documents to packed training sequences.

Each stage works on what the one before kept, written as Parquet in between,
so a lost executor or a restart never repeats earlier stages. All stages but
the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import exact_dedup, packing, secret_scan, simhash, toxicity
from ledgerlake.llm.documents import read_table, stored
from ledgerlake.llm.labelled import training_sample
from ledgerlake.llm.queries import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a classifier trained on the labelled documents."""
    model = toxicity.train(training_sample(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "toxic"))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter("predicted = 0").select("row.*")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows that are not in `dropped` (dropped_id, digest), as row, doc_id and own_digest.

    Rows are told apart by id and text, so different texts under one id, or without an id, have their own fate.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", exact_dedup.text_digest().alias("own_digest"))
    return rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("own_digest") == F.col("digest")),
                     "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; rows that repeat a document are reduced to one as well."""
    verdicts = stored(exact_dedup.deduplicate(docs), "exact-copies")
    dropped = verdicts.filter("NOT kept").select(F.col("doc_id").alias("dropped_id"), F.unhex("text_sha256").alias("digest"))
    left = without(docs, dropped)
    if not verdicts.filter("kept").groupBy("doc_id", "text_sha256").count().filter("count > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "own_digest"])
    return left.select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; exact copies must be gone."""
    marked = docs.select("doc_id", "text", exact_dedup.text_digest().alias("digest"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    dropped = simhash.near_groups(marked, keep=["digest"]).filter(~stays).select(
        F.col("doc_id").alias("dropped_id"), "digest")
    return without(docs, dropped).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and n_chars brought up to date."""
    found = secret_scan.find_secrets(docs.select(F.struct("*").alias("row"), "text"))
    text = secret_scan.redact(F.col("row.text"), F.col("secrets"))
    new = {"text": text, "n_chars": F.when(F.size("secrets") > 0, F.char_length(text)).otherwise(F.col("row.n_chars"))}
    return found.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"row.`{c}`")
                          for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece and its place in the training sequences."""
    pieces = packing.cut_into_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(stored(pieces, "token-pieces"), pieces_per_task=5000)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
