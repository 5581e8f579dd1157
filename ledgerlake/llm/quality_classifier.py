"""A quality classifier on random-indexing word vectors.

Words are reduced to forms: a frequent word is its own form, any other is told
by its case and the signs around it. Each form has a sparse random index
vector; the vector that stands for it is its own plus what stood next to it in
the sample. A document is the mean over its words and over its distinct words.
A two-layer network trained with numpy turns that into a probability, whose
temperature is set on texts that the network was not fitted to.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.documents import slices, texts, with_columns
from ledgerlake.llm.labelled import SampleSize, held_out, training_sample

SIZE, ONES = 48, 6  # of an index vector, and how many entries are not zero
HIDDEN = 16
THRESHOLD = 0.7
FORMS = 2000
REPEATED = b"(same again)"
CACHED_WORDS = 250_000
SHAPES = [(re.compile(pattern), by) for pattern, by in (
    (rb"[A-Z]{2,}", b"U"), (rb"[a-z\x80-\xff]+", b"a"), (rb"[0-9]+", b"0"), (rb"([^a-zA-Z0-9])\1+", rb"\1\1"))]


def shape(word: bytes) -> bytes:
    """A word with its letters and digits reduced to their kind, such as a, Aa, U!! or a**."""
    for pattern, by in SHAPES:
        word = pattern.sub(by, word)
    return word[:12]


def index_vector(form: bytes) -> np.ndarray:
    """The form's own vector: a few entries of 1 or -1 at places drawn from its checksum."""
    random = np.random.default_rng(zlib.crc32(form))
    vector = np.zeros(SIZE, np.float32)
    vector[random.choice(SIZE, ONES, replace=False)] = random.choice([-1, 1], ONES)
    return vector


@dataclass
class QualityModel:
    """Vectors of the known forms and the network above them."""

    forms: dict[bytes, int]  # 0 is any other form
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, shift, outer, last = self.layers
        return np.tanh((pooled - self.mean) / self.spread @ inner + shift) @ outer + last[0]

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


class Pooler:
    """Turns texts into the sequence of their forms and into pooled vectors."""

    def __init__(self, forms: dict[bytes, int], vectors: np.ndarray):
        self.forms, self.vectors = forms, vectors
        self.known: dict[bytes, tuple[int, int]] = {}

    def number(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For each word a number of its own and that of its form."""
        words = text.split()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                form = self.forms.get(word) or self.forms.get(shape(word), 0)
                self.known[word] = len(self.known), form
        found = np.array([self.known[w] for w in words], np.int64).reshape(-1, 2)
        own, forms = found[:, 0], found[:, 1].copy()
        forms[1:][own[1:] == own[:-1]] = self.forms[REPEATED]
        return own, forms

    def pool(self, text: bytes) -> np.ndarray:
        own, forms = self.number(text)
        if not len(own):
            return np.zeros(2 * SIZE + 2)
        first = np.unique(own, return_index=True)[1]
        share = lambda numbers: np.bincount(numbers, minlength=len(self.vectors)) @ self.vectors / len(numbers)
        return np.concatenate([share(forms), share(forms[first]), [np.log1p(len(own)), len(first) / len(own)]])


def word_vectors(documents: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """The forms of a sample and their vectors: each form's own and the mean of its neighbours'."""
    seen, shapes = Counter(), Counter()
    for text in documents:
        words = set(text.split())
        seen.update(words)
        shapes.update({shape(w) for w in words})
    least = max(3, len(documents) // 100)
    names = [f for counter in (shapes, seen) for f, n in counter.most_common(FORMS // 2) if n >= least]
    forms = {f: i for i, f in enumerate(dict.fromkeys([b"(other)", REPEATED, *names]))}
    own = np.stack([index_vector(f) for f in forms])
    pooler, around, count = Pooler(forms, own), np.zeros_like(own), np.ones(len(forms))
    for text in documents:
        numbers = pooler.number(text)[1]
        for a, b in ((numbers[:-1], numbers[1:]), (numbers[1:], numbers[:-1])):
            pairs, times = np.unique(a * len(forms) + b, return_counts=True)
            np.add.at(around, pairs // len(forms), own[pairs % len(forms)] * times[:, None].astype(np.float32))
            count += np.bincount(a, minlength=len(forms))
    return forms, (own + around / count[:, None]).astype(np.float32)


def train(sample: pd.DataFrame, steps: int = 400, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit word vectors, network and temperature to a sample (text, label, weight).

    Every fifth text is left for the temperature. An empty sample or one with a
    single label gives a model that answers with how common the labels are.
    """
    random = np.random.default_rng(seed)
    documents = [t.encode() for t in sample["text"]]
    forms, vectors = word_vectors(documents)
    pooler = Pooler(forms, vectors)
    pooled = np.stack([pooler.pool(t) for t in documents]) if documents else np.zeros((0, 2 * SIZE + 2))
    labels, weights = sample["label"].to_numpy(float), sample["weight"].to_numpy(float)
    inputs = 2 * SIZE + 2
    start = np.clip((labels * weights).sum() / weights.sum(), 0.01, 0.99) if len(labels) else 0.5
    layers = [random.normal(0, inputs ** -0.5, (inputs, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
              np.array([np.log(start / (1 - start))])]
    model = QualityModel(forms, vectors, np.zeros(inputs), np.ones(inputs), layers)
    if len(set(labels)) < 2:
        return model
    model.mean, model.spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    fit = np.arange(len(labels)) % 5 > 0
    x, y, w = (pooled[fit] - model.mean) / model.spread, labels[fit], weights[fit] / weights[fit].sum()
    means = [[np.zeros_like(p), np.zeros_like(p)] for p in layers]
    for step in range(1, steps + 1):
        inner, shift, outer, last = layers
        hidden = np.tanh(x @ inner + shift)
        error = w * (1 / (1 + np.exp(-np.clip(hidden @ outer + last[0], -30, 30))) - y)
        back = error[:, None] * outer * (1 - hidden ** 2)
        gradients = [x.T @ back + 1e-3 * inner, back.sum(axis=0), hidden.T @ error + 1e-3 * outer, error.sum(keepdims=True)]
        for p, g, m in zip(layers, gradients, means):
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            p -= rate * m[0] / (1 - 0.9 ** step) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
    if not fit.all():
        logits, y, w = model.logits(pooled[~fit]), labels[~fit], weights[~fit]
        loss = lambda t: (w * np.logaddexp(0, np.where(y == 1, -logits, logits) / t)).sum()
        model.temperature = float(min(np.geomspace(0.5, 5, 40), key=loss))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted` (1 from THRESHOLD on) to every row.

    A null or empty text is scored as one without words. Columns of these names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    packed = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FORMS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooler = Pooler(packed.value.forms, packed.value.vectors)
        for batch in slices(batches, 1000):
            score = packed.value.probability(np.stack([pooler.pool(t) for t in texts(batch.column(text))]))
            yield with_columns(batch, keep, score=pa.array(score, pa.float64()))

    return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in keep] + [
        T.StructField("score", T.DoubleType())])).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_scores(docs: DataFrame, labels: DataFrame, size: SampleSize = SampleSize()) -> DataFrame:
    """Train on labelled documents that are not held out, and score all documents."""
    model = train(training_sample(docs, labels, "quality", size))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
