"""Packing tokenised documents into training sequences of a fixed length.

A document longer than a window is first cut into full windows. What is left
of each document is placed by best-fit decreasing: the longest piece first,
each into the open window with the least room that still holds it. A segment
tree over the remaining capacities finds that window in a few steps.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlake.llm.bpe import byte_characters
from ledgerlake.llm.documents import slices, stored, texts

WINDOW = 2048
END_OF_DOCUMENT = 1
PIECES_PER_TASK = 20_000
WORD_END = "</w>"
# words that the tokenizer splits into their letters and the marks after them; an apostrophe may join to letters
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
CACHED_WORDS = 500_000
CACHED_BYTES = 64


class WordIds:
    """Ids of texts for a tokenizer that drops white space, word by word.

    White space separates words for certain there, so a text's ids are its
    words' ids in order. Words are encoded once and then looked up.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added, to_byte = self.tokenizer.get_added_tokens_decoder(), byte_characters()
        # a zero byte marks the end of a word here; plain words hold none
        ranks = {bytes(to_byte[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END): i
                 for token, i in self.tokenizer.get_vocab().items() if i not in added}
        self.merger = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[i for raw, i in ranks.items() if raw.endswith(b"\0")]] = True
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode strings without white space: the plain ones together, any other by the tokenizer itself."""
        plain, parts, sizes = [], [], []
        for word in words:
            if found := PLAIN_WORD.fullmatch(word.decode().lower()):
                letters, mark = found.groups()
                plain.append(word)
                parts.append(f"{letters}\0{mark}\0" if mark else letters + "\0")
                sizes.append(2 if mark else 1)
            else:
                ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        if plain:
            ids = np.array(self.merger.encode_ordinary("".join(parts)), "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids])[np.cumsum(sizes) - 1] + 1)).tolist()
            packed = ids.tobytes()
            self.known.update(zip(plain, [packed[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        words = text.split()
        new = [w for w in set(words) if w not in self.known]
        self.learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        else:
            for w in new:
                if len(w) > CACHED_BYTES:
                    del self.known[w]
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One encoder for each Python worker."""
    return WordIds(path)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW,
                    end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise documents, end each with end_id, and cut the long ones into full windows.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens and the packed ids. A null or empty text is a document
    of one token. Repeated rows are documents of their own.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_ids(tokenizer_path)
        for batch in slices(batches, 2000):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                ids = own.encode(text) + end
                total = len(ids) // 4
                rows += [(doc, at, min(window, total - at), total, ids[4 * at:4 * (at + window)])
                         for at in range(0, total, window)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("doc_id").type, pa.int64(),
                                                          pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = T.StructType([docs.schema["doc_id"]] + [
        T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")] + [
        T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


class OpenWindows:
    """Windows that still have room, found by the tightest fit."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)  # a segment tree: node i sums nodes 2i and 2i+1
        self.by_room: dict[int, list[int]] = {}

    def add(self, room: int, sequence: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The room and number of the tightest window that holds length, taken out; None if none does."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing wider lies under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.size
        self._change(room, -1)
        return room, self.by_room[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fit = windows.take(length)
        if fit is None:
            fit, opened = (window, opened), opened + 1
        room, sequence[i] = fit
        offset[i] = window - room
        if room > length:
            windows.add(room - length, int(sequence[i]))
    return sequence, offset


def pack(pieces: DataFrame, window: int = WINDOW, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to a table of pieces no longer than the window.

    The pieces are dealt evenly over tasks of about pieces_per_task, each of
    which fills sequences of its own, so at most the last few sequences of a
    task are not full. `pieces` should be a stored table: it is counted first.
    All columns pass; columns already named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        held, rows = [], 0

        def placed() -> pd.DataFrame:
            frame = pd.concat(held, ignore_index=True)
            frame["sequence_id"], frame["offset"] = best_fit_decreasing(frame["length"].to_numpy(), window)
            frame["sequence_id"] += first
            return frame

        for frame in frames:
            held, rows = [*held, frame], rows + len(frame)
            if rows >= 4 * pieces_per_task:  # keeps memory bounded if rows were dealt unevenly
                out = placed()
                first, held, rows = int(out["sequence_id"].max()) + 1, [], 0
                yield out
        if rows:
            yield placed()

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return pieces.repartition(tasks, "doc_id", "start").mapInPandas(run, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = cut_into_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
