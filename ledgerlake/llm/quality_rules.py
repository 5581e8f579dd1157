"""Rules for text quality: counts, and how far a text's make-up is from its language's.

Every document is described by two histograms: its characters by class, and
its words by which common word of a language they are. The references are the
same histograms over all documents of each language that pass the count
rules. A document is rejected when it is far, by Jensen-Shannon distance, from
the references for its language. Texts too short for a histogram to mean much,
and those of a language with too few documents for a reference, are let through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.documents import slices, stored, texts, with_columns

# frequent function words of each language
COMMON_WORDS = {
    "en": "the of and to in is that for it on with as are was be by this an at from",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est dans qui par pour au il sur pas",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}
WORDS = tuple(dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))
SYMBOLS = b"#*$%&|<>"
WHITE = b"\t\n\x0b\x0c\r "
CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "mark", "beyond ASCII")
WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules; distances lie between 0 and 1."""

    least_words: int = 10
    repeated_percent: int = 20
    # a histogram counts only from this many characters or words on
    least_characters: int = 400
    least_histogram_words: int = 50
    distance: float = 0.33  # of both histograms together
    # a language whose common words are not listed has a reference from this many documents on
    least_documents: int = 20


def character_classes() -> np.ndarray:
    """The class of each byte; bytes that continue a character have none (-1)."""
    kinds = np.full(256, CLASSES.index("mark"))
    for name, members in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)),
                          ("space", WHITE), ("stop", b".,;:"), ("symbol", SYMBOLS), ("beyond ASCII", range(192, 256))):
        kinds[list(members)] = CLASSES.index(name)
    kinds[128:192] = -1
    return kinds


KINDS = character_classes()
WORD_NUMBER = {w.encode(): i for i, w in enumerate(WORDS)}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = ids[:-window + 1] if window > 1 else ids
    for step in range(1, window):  # number the distinct runs of one more word each time
        runs = runs * len(numbers) + ids[step:len(ids) - window + 1 + step]
        if step < window - 1 and len(numbers) ** (step + 2) >= 1 << 62:
            runs = np.unique(runs, return_inverse=True)[1]
    order = np.sort(runs)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def describe(text: bytes) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the two histograms of a text."""
    words = text.split()
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = np.bincount(KINDS[KINDS >= 0], seen[KINDS >= 0], len(CLASSES)).astype(np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    known = [n for w in text.lower().split() if (n := WORD_NUMBER.get(w)) is not None]
    common = np.bincount(known, minlength=len(WORDS) + 1)
    common[-1] = len(words) - len(known)
    return (len(words), int(characters.sum() - characters[CLASSES.index("space")]),
            int(characters[CLASSES.index("symbol")]), len(lines) - len(set(lines)), repeated_words(words),
            characters.tolist(), common.tolist())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its counts and the histograms `characters` and `common_words`."""
    added = [*COUNTS, "characters", "common_words"]
    keep = [c for c in docs.columns if c not in (text, *added)]
    kinds = [T.LongType()] * len(COUNTS) + [T.ArrayType(T.LongType())] * 2
    arrow = [pa.int64()] * len(COUNTS) + [pa.list_(pa.int64())] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            columns = list(zip(*map(describe, texts(batch.column(text))))) or [()] * len(added)
            yield with_columns(batch, keep, **{n: pa.array(c, t) for n, c, t in zip(added, columns, arrow)})

    return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in keep] + [
        T.StructField(n, t) for n, t in zip(added, kinds)]))


def language_references(measured: DataFrame, least_documents: int) -> tuple[list[str | None], dict[str, np.ndarray]]:
    """The languages, and their histograms as shares over all their documents that passed the count rules.

    Without any language there is one reference, of all documents together, whose language is None.
    """
    sums = [F.sum(F.get(name, F.lit(i))) for name, size in (("characters", len(CLASSES)), ("common_words", len(WORDS) + 1))
            for i in range(size)]
    passed = measured.filter("NOT base_failed")
    enough = F.col("lang").isin(*COMMON_WORDS) | (F.col("n_documents") >= least_documents)
    rows = passed.filter("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("n_documents"), *sums).filter(
        enough).drop("n_documents").collect()
    rows = rows or [(None, *r) for r in passed.agg(*sums).collect() if r[0]]
    table = np.array([r[1:] for r in rows], float).reshape(-1, len(sums))
    shares = lambda counts: counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return [r[0] for r in rows], {"characters": shares(table[:, :len(CLASSES)]),
                                  "common_words": shares(table[:, len(CLASSES):])}


def references_for(lang: str | None, languages: list[str | None]) -> list[int]:
    """Which references a text is held against: all if its language is unknown, else its own.

    Languages with listed common words share theirs, since texts are at times taken for a related language.
    """
    group = COMMON_WORDS if lang in COMMON_WORDS else (lang,)
    return [i for i, known in enumerate(languages) if lang is None or known in group]


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance, base 2, of each row's shares to the nearest reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    part = lambda x, m: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(axis=1)
    nearest = np.full(len(p), np.inf)
    for q in references:
        m = (p + q) / 2
        nearest = np.minimum(nearest, np.sqrt(np.maximum((part(p, m) + part(q[None, :], m)) / 2, 0)))
    return nearest


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure every document and decide whether it stays.

    docs has the columns doc_id, text and lang, which may be null. Returns per
    row: doc_id, the counts, base_failed, character_distance, word_distance
    (0 where a text is too short or its language has no reference) and kept. A null or
    empty text has no words and fails. Repeated rows get equal results.
    """
    measured = stored(measure(docs.select("doc_id", "lang", "text")).withColumn("base_failed", F.expr(
        f"n_words < {rules.least_words} OR 100 * n_repeat_words > {rules.repeated_percent} * n_words")), "text-measures")
    languages, references = language_references(measured, rules.least_documents)
    added = ["character_distance", "word_distance"]
    keep = [c for c in measured.columns if c not in ("lang", "characters", "common_words")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame[keep].copy()
            numbers, names = pd.factorize(frame["lang"])  # null is -1
            for name, column, least in zip(added, ("characters", "common_words"),
                                           (rules.least_characters, rules.least_histogram_words)):
                found = np.zeros(len(frame))
                for number in np.unique(numbers):
                    against = references_for(None if number < 0 else names[number], languages)
                    if against:
                        rows = np.flatnonzero(numbers == number)
                        counts = np.stack(frame[column].to_numpy()[rows]).astype(float)
                        found[rows] = np.where(counts.sum(axis=1) < least, 0.0, distance(counts, references[column][against]))
                out[name] = found
            yield out

    schema = T.StructType([measured.schema[c] for c in keep] + [T.StructField(c, T.DoubleType()) for c in added])
    return measured.mapInPandas(run, schema).withColumn(
        "kept", ~F.col("base_failed") & (F.hypot("character_distance", "word_distance") <= rules.distance))
