"""A toxicity classifier: a bidirectional gated recurrent network with attention pooling.

The network reads windows of words. A word enters as a vector of its own, if
it is known, and as the mean of vectors of its character trigrams. Attention
weighs the positions of a window. A text is as toxic as its most toxic window;
windows overlap and cover all of it. The network is trained with numpy on a
bounded sample and applied on all executors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.documents import slices, texts, with_columns
from ledgerlake.llm.labelled import SampleSize, held_out, training_sample

WINDOW, STRIDE = 32, 16
HIDDEN = 8
VECTOR = 8  # each of the word's and the trigrams' part
KNOWN_WORDS, TRIGRAM_BUCKETS = 5000, 2048
THRESHOLD = 0.3
LONGEST_PHRASE = 3
EDGES = b""".,;:!?"'()[]{}*#$%&|<>-"""
CACHED_WORDS = 250_000
WINDOWS_AT_ONCE = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def bare(word: bytes) -> bytes:
    return word.lower().strip(EDGES)


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words' character trigrams in order, and where each word's begin.

    A mark before and two after a word make its ends visible and give an empty word one trigram.
    """
    text = np.frombuffer(b"".join([b"^%b$ " % w for w in words]), np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(sizes.sum()) + np.repeat(2 * np.arange(len(words)), sizes)
    mixed = (text[:-2] * np.uint32(961) + text[1:-1] * np.uint32(31) + text[2:]) * np.uint32(2654435761)
    return (mixed[places] >> np.uint32(16)) % TRIGRAM_BUCKETS, firsts


def mean_vectors(table: np.ndarray, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The mean of the table's rows for each word's buckets."""
    sizes = np.diff(firsts, append=len(buckets))
    return np.add.reduceat(table[buckets], firsts, axis=0) / sizes[:, None].astype(np.float32)


def sum_by_number(values: np.ndarray, numbers: np.ndarray, count: int) -> np.ndarray:
    """Rows (of the second last axis) added up by number, for the numbers below count."""
    order = np.argsort(numbers, kind="stable")
    found, firsts = np.unique(numbers[order], return_index=True)
    total = np.zeros((*values.shape[:-2], count, values.shape[-1]), values.dtype)
    total[..., found, :] = np.add.reduceat(values[..., order, :], firsts, axis=-2)
    return total


def window_starts(words: int) -> range | list[int]:
    """Where the windows of a text begin; the last one ends with the text."""
    if words <= WINDOW:
        return [0]
    return [*range(0, words - WINDOW, STRIDE), words - WINDOW]


class Network:
    """Parameters of the recurrent network, its forward pass and its gradients.

    Arrays over both directions have them as their first axis. Gates are
    ordered update, reset, candidate.
    """

    def __init__(self, random: np.random.Generator, size: int = HIDDEN, inputs: int = 2 * VECTOR):
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.size = size
        self.weights = {
            "input": draw(2, inputs, 3 * size), "bias": np.zeros((2, 1, 3 * size), np.float32),
            "state": draw(2, size, 3 * size), "attention": draw(2, size, 1), "output": draw(2, size, 1),
            "shift": np.zeros(1, np.float32)}

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What word vectors (n, inputs) add to the gates, per direction."""
        return vectors @ self.weights["input"] + self.weights["bias"]

    def step(self, gates: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        h = self.size
        own = state @ self.weights["state"]
        both = sigmoid(gates[..., :2 * h] + own[..., :2 * h])
        update, reset = both[..., :h], both[..., h:]
        candidate = np.tanh(gates[..., 2 * h:] + reset * own[..., 2 * h:])
        return candidate + update * (state - candidate), update, reset, candidate, own[..., 2 * h:]

    def score(self, gates: np.ndarray, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The logit of each window of rows (windows, WINDOW) into projected gates."""
        count, length = rows.shape
        state = np.zeros((2, count, self.size), np.float32)
        seen = np.empty((2, 2, count, length), np.float32)  # attention and output, by direction
        heads = np.concatenate([self.weights["attention"], self.weights["output"]], axis=2)
        for t in range(length):
            at = np.stack([gates[0][rows[:, t]], gates[1][rows[:, length - 1 - t]]])
            after = self.step(at, state)
            if trace is not None:
                trace.append((state, *after))
            state = after[0]
            both = state @ heads
            seen[:, 0, :, t], seen[:, 1, :, length - 1 - t] = both[0].T, both[1].T
        attention, output = seen.sum(axis=1)
        weight = np.exp(attention - attention.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        if trace is not None:
            trace.append((weight, output))
        return (weight * output).sum(axis=1) + self.weights["shift"]

    def gradients(self, vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean cross-entropy for the weights and for the word vectors."""
        trace: list = []
        gates = self.project(vectors)
        error = ((sigmoid(self.score(gates, rows, trace)) - labels) / len(labels)).astype(np.float32)
        weight, output = trace.pop()
        d_output = weight * error[:, None]
        d_attention = d_output * (output - (weight * output).sum(axis=1, keepdims=True))
        w, h, length = self.weights, self.size, rows.shape[1]
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["shift"][0] = error.sum()
        d_inputs, d_state = np.empty((2, *rows.shape, 3 * h), gates.dtype), np.zeros((2, len(rows), h), np.float32)
        for t in range(length - 1, -1, -1):
            before, after, update, reset, candidate, own = trace[t]
            at = np.array([t, length - 1 - t])
            da, do = d_attention[:, at].T[..., None], d_output[:, at].T[..., None]
            grad["attention"] += after.transpose(0, 2, 1) @ da
            grad["output"] += after.transpose(0, 2, 1) @ do
            d_state = d_state + da * w["attention"].transpose(0, 2, 1) + do * w["output"].transpose(0, 2, 1)
            d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
            d_update = d_state * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * own * reset * (1 - reset)
            d_input = np.concatenate([d_update, d_reset, d_candidate], axis=2)
            d_own = np.concatenate([d_update, d_reset, d_candidate * reset], axis=2)
            grad["state"] += before.transpose(0, 2, 1) @ d_own
            d_state = d_state * update + d_own @ w["state"].transpose(0, 2, 1)
            d_inputs[0, :, at[0]], d_inputs[1, :, at[1]] = d_input
        d_gates = sum_by_number(d_inputs.reshape(2, -1, 3 * h), rows.ravel(), gates.shape[1])
        grad["input"] = vectors.T @ d_gates
        grad["bias"] = d_gates.sum(axis=1, keepdims=True)
        return grad, (d_gates @ w["input"].transpose(0, 2, 1)).sum(axis=0)


class Adam:
    """Adaptive steps for a set of named arrays."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.means = rate, 0, {}

    def update(self, weights: dict, gradients: dict) -> None:
        self.steps += 1
        for name, g in gradients.items():
            first, second = self.means.get(name, (0.0, 0.0))
            first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
            self.means[name] = first, second
            weights[name] -= (self.rate * first / (1 - 0.9 ** self.steps)
                              / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-7)).astype(np.float32)


@dataclass
class ToxicityModel:
    """A trained network with its word and trigram vectors and the cut between labels."""

    network: Network
    numbers: dict[bytes, int]  # of known words; 0 is any other word
    words: np.ndarray
    pieces: np.ndarray
    cut: float = 0.0

    def vectors(self, words: list[bytes]) -> np.ndarray:
        own = self.words[[self.numbers.get(w, 0) for w in words]]
        return np.concatenate([own, mean_vectors(self.pieces, *trigrams(words))], axis=1)


class Scorer:
    """Scores texts with a model; what a word adds to the gates is computed once and kept."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.gates = np.zeros((2, 1024, 3 * self.model.network.size), np.float32)
        self.learn([b""])  # row 0 pads texts shorter than a window

    def learn(self, words: list[bytes]) -> None:
        first = len(self.rows)
        self.rows |= {w: first + i for i, w in enumerate(words)}
        while self.gates.shape[1] < len(self.rows):
            self.gates = np.concatenate([self.gates, np.zeros_like(self.gates)], axis=1)
        self.gates[:, first:len(self.rows)] = self.model.network.project(
            self.model.vectors([bare(w) for w in words]))

    def logits(self, batch: list[bytes]) -> np.ndarray:
        """The logit of the most toxic window of each text."""
        found = np.full(len(batch), -np.inf)
        windows, owners, held = [], [], 0
        for i, text in enumerate(batch):
            words = text.split()
            new = [w for w in set(words) if w not in self.rows]
            if new:
                self.learn(new)
            ids = np.zeros(max(WINDOW, len(words)), np.int32)
            ids[:len(words)] = np.fromiter(map(self.rows.__getitem__, words), np.int32, len(words))
            starts = np.asarray(window_starts(len(words)))
            for at in range(0, len(starts), WINDOWS_AT_ONCE):
                some = starts[at:at + WINDOWS_AT_ONCE]
                windows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[some])
                owners.append(np.full(len(some), i))
                held += len(some)
                if held >= WINDOWS_AT_ONCE:
                    self.settle(found, windows, owners)
                    windows, owners, held = [], [], 0
            if len(self.rows) > CACHED_WORDS:
                self.settle(found, windows, owners)
                windows, owners, held = [], [], 0
                self.forget()
        self.settle(found, windows, owners)
        return found

    def settle(self, found: np.ndarray, windows: list, owners: list) -> None:
        if windows:
            np.maximum.at(found, np.concatenate(owners), self.model.network.score(self.gates, np.concatenate(windows)))


def phrase_keys(ids: np.ndarray) -> list[np.ndarray]:
    """A number for the phrase of 1, 2, ... words that begins at each word; ids are the words' numbers."""
    keys = [(ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)]
    for length in range(1, LONGEST_PHRASE):
        before, word = keys[-1][:-1], keys[0][length:]
        keys.append(((before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word)[:len(word)])
    return keys


def telling_phrases(documents: list[np.ndarray], labels: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Where each text of label 1 holds the phrases that speak most for this label, as (first word, words).

    Phrases are weighed by the log-likelihood ratio of their presence in texts
    of either label. Of each text, those count that reach half its highest
    ratio; texts without any telling phrase are left out.
    """
    present = lambda ids: np.unique(np.concatenate(phrase_keys(ids)))
    toxic = [i for i in np.flatnonzero(labels == 1) if len(documents[i])]
    if not toxic:
        return {}
    keys, ones = np.unique(np.concatenate([present(documents[i]) for i in toxic]), return_counts=True)
    keys, ones = keys[ones >= 3], ones[ones >= 3]
    zeros = np.zeros(len(keys), np.int64)
    for i in np.flatnonzero(labels == 0):
        zeros += np.isin(keys, present(documents[i]), assume_unique=True)
    seen, totals = np.stack([zeros, ones]), np.array([[(labels == 0).sum()], [(labels == 1).sum()]]) + 1.0
    rates, rate = (seen + 0.5) / (totals + 1), (seen.sum(axis=0) + 0.5) / (totals.sum() + 1)
    ratio = (seen * np.log(rates / rate) + (totals - seen) * np.log((1 - rates) / (1 - rate))).sum(axis=0)
    ratio = np.append(np.where(rates[1] > rates[0], ratio, 0), 0)  # the last one stands for all other phrases

    found = {}
    for i in toxic:
        weights = []
        for some in phrase_keys(documents[i]):
            at = np.searchsorted(keys, some)
            known = np.append(keys, np.uint64(0))[at] == some
            weights.append(ratio[np.where(known, at, len(keys))])
        best = max(w.max(initial=0) for w in weights)
        if best > 0:
            found[i] = [(int(first), length) for length, w in enumerate(weights, 1)
                        for first in np.flatnonzero(w >= best / 2)]
    return found


def train(sample, steps: int = 300, batch: int = 128, seed: int = 7) -> ToxicityModel:
    """Fit the network to a sample with the columns text, label and weight.

    Labels belong to whole texts, most of whose words have nothing to do with
    them. So an example of toxicity is a window of a toxic text that holds one
    of its most telling phrases, or, every other time, a window of a clean text
    into which such a phrase is put. Windows are drawn anew for each step, from
    all places of all texts. With no example of one label the model still
    scores, without knowledge.
    """
    random = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(np.int64)
    documents = [[bare(w) for w in text.encode().split()] for text in sample["text"]]
    seen = Counter(w for words in documents for w in dict.fromkeys(words))
    every = {w: i for i, w in enumerate(seen)}
    telling = telling_phrases([np.array([every[w] for w in words], np.int64) for words in documents], labels)
    told = [w for i, phrases in telling.items() for first, length in phrases for w in documents[i][first:first + length]]
    known = [w for w in dict.fromkeys(told + [w for w, _ in seen.most_common(KNOWN_WORDS)]) if seen[w] >= 3][:KNOWN_WORDS]
    numbers = {w: i + 1 for i, w in enumerate(known)}
    model = ToxicityModel(Network(random), numbers,
                          random.normal(0, 0.1, (len(known) + 1, VECTOR)).astype(np.float32),
                          random.normal(0, 0.1, (TRIGRAM_BUCKETS, VECTOR)).astype(np.float32))
    clean, toxic = np.flatnonzero(labels == 0), list(telling)
    if not len(clean) or not toxic:
        return model

    def window(words: list[bytes], first: int = 0, last: int | None = None) -> list[bytes]:
        """A window that begins at a place drawn from first to last, filled up at its end."""
        end = max(0, len(words) - WINDOW)
        start = random.integers(min(max(first, 0), end), min(end if last is None else last, end) + 1)
        return words[start:start + WINDOW] + [b""] * (WINDOW - len(words))

    def toxic_window(real: bool) -> list[bytes]:
        i = toxic[random.integers(len(toxic))]
        first, length = telling[i][random.integers(len(telling[i]))]
        if real:
            return window(documents[i], first + length - WINDOW, first)
        words, at = window(documents[random.choice(clean)]), random.integers(WINDOW - length + 1)
        words[at:at + length] = documents[i][first:first + length]
        return words

    optimizer = Adam(0.01)
    for _ in range(steps):
        chosen = [window(documents[i]) for i in random.choice(clean, batch // 2)]
        chosen += [toxic_window(real=i % 2 == 0) for i in range(batch // 2)]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for words in chosen for w in words))}
        rows = np.array([[distinct[w] for w in words] for words in chosen])
        buckets, firsts = trigrams(list(distinct))
        # some words are read by their letters only
        own = np.array([numbers.get(w, 0) for w in distinct]) * (random.random(len(distinct)) > 0.1)
        vectors = np.concatenate([model.words[own], mean_vectors(model.pieces, buckets, firsts)], axis=1)
        gradients, d_vectors = model.network.gradients(vectors, rows, np.repeat([0, 1], batch // 2))
        sizes = np.diff(firsts, append=len(buckets))
        d_words = sum_by_number(d_vectors[:, :VECTOR], own, len(model.words))
        d_pieces = sum_by_number(np.repeat(d_vectors[:, VECTOR:] / sizes[:, None], sizes, axis=0), buckets, TRIGRAM_BUCKETS)
        optimizer.update({**model.network.weights, "words": model.words, "pieces": model.pieces},
                         {**gradients, "words": d_words, "pieces": d_pieces})
    found = Scorer(model).logits([t.encode() for t in sample["text"]])
    model.cut = best_cut(found, labels, sample["weight"].to_numpy())
    return model


def best_cut(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between scores at which the fewest texts, by weight, are on the wrong side."""
    order = np.argsort(scores)
    scores, signed = scores[order], (weights * np.where(labels == 1, 1, -1))[order]
    wrong = np.concatenate([[0], np.cumsum(signed)])  # up to a constant, with the first i texts called clean
    gaps = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    edges = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    widest = gaps[np.argmax(edges[gaps + 1] - edges[gaps])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from THRESHOLD on) to every row.

    The score is THRESHOLD at the model's cut. A null or empty text is scored
    as a window of padding. Columns of these names are replaced.
    """
    keep = [c for c in docs.columns if c not in ("score", "predicted")]
    offset = float(np.log(THRESHOLD / (1 - THRESHOLD))) - model.cut
    packed = docs.sparkSession.sparkContext.broadcast(model)  # bounded by KNOWN_WORDS and TRIGRAM_BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(packed.value)
        for batch in slices(batches, 1000):
            score = sigmoid(scorer.logits(texts(batch.column(text))) + offset)
            yield with_columns(batch, keep, score=pa.array(score, pa.float64()))

    return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in keep] + [
        T.StructField("score", T.DoubleType())])).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, size: SampleSize = SampleSize()) -> DataFrame:
    """Train on labelled documents that are not held out, and score all documents."""
    model = train(training_sample(docs, labels, "toxic", size))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
