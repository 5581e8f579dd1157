"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per digest, matched with the index by a sort-merge anti-join for which
only the batch is shuffled, and what is new is appended.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.documents import stored
from ledgerlake.session import new_run_dir


SPREAD = 64  # over how many keys a group of equal texts is dealt out


def text_digest(text: str = "text"):
    """SHA-256 of a text with A-Z in lower case; other letters keep their case, null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                                      string.ascii_lowercase), 256))


class DigestIndex:
    """The digests seen so far, each with the document that stands for it.

    Tables live at `path`; a later session that names the same path and bucket
    count goes on with the index. `name` is the table's name in this session's
    catalog.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, name: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.path = path or new_run_dir(spark, "digest-index")
        self.name = name or f"digest_index_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, batch: DataFrame) -> DataFrame:
        """Append the digests that the index lacks and return them with their documents.

        batch has the columns digest and keep_id, one row per digest.
        """
        new = stored(batch.join(self.table().hint("merge"), "digest", "left_anti")
                     .select("digest", "keep_id"), "new-digests")
        (new.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))
        return new


def deduplicate(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Decide for every document whether it stays, and add the new texts to the index.

    Texts are equal when identical after lower-casing A-Z. Of equal texts in
    one batch the largest doc_id stays; a text that the index already knows
    stays with the document recorded there. Returns for every row of docs:
    doc_id, keep_id, group_size (its equals in this batch), kept and
    text_sha256. A null text equals an empty one. Rows that repeat a doc_id
    with the same text share its verdict. Other columns are ignored.
    """
    index = index or DigestIndex(docs.sparkSession)
    # rows are numbered through, so that a large group of equal texts is dealt out over many keys
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).alias("part")
    digests = stored(docs.select("doc_id", text_digest().alias("digest"), part), "text-digests")
    parts = stored(digests.groupBy("digest", "part").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digest-parts")
    groups = parts.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    index.add(groups.select("digest", "keep_id"))
    known = stored(groups.select("digest", "group_size").join(index.table(), "digest"), "digest-groups")
    # the verdict on a group meets its parts first, of which there are few, and then their rows
    known = stored(parts.select("digest", "part").join(known, "digest"), "digest-verdicts")
    return digests.join(known, ["digest", "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
