"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, TEST_FOLD = 4, 2


@dataclass(frozen=True)
class SampleSize:
    """Bounds of the sample that is fitted on the driver: at most 2 * per_label texts of most_characters."""

    per_label: int = 2000
    most_characters: int = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting, so that it can test the classifier."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == TEST_FOLD


def training_sample(docs: DataFrame, labels: DataFrame, label: str, size: SampleSize = SampleSize()) -> pd.DataFrame:
    """A bounded sample of labelled texts as a pandas DataFrame (text, label, weight).

    Only documents that are not held out are taken, chosen by a hash of their
    id, as many of each label as size allows. The weights restore how common
    each label is. Repeated texts, null labels and ids count once or not at all;
    of several texts under one id the first in order is taken.
    """
    usable = labels.filter(~held_out()).filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = None
    for value in (0, 1):
        some = usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size.per_label)
        chosen = some if chosen is None else chosen.union(some)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .filter(F.char_length("text") <= size.most_characters)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).toPandas())
    rows = rows.sort_values("doc_id").drop_duplicates("text", ignore_index=True)
    total = dict(usable.groupBy("label").count().collect())
    share = rows["label"].map(total) / rows.groupby("label")["text"].transform("size")
    return rows[["text", "label"]].assign(weight=share / max(share.mean(), 1e-9))
