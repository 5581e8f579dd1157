"""Byte-pair encoding and decoding of whole texts.

A byte pair that lies inside no vocabulary token can never be merged across,
so a text may be cut there for certain. Between a visible character and the
white space after it such a cut is also a boundary of the tokenizer's own
word split, so each fragment encodes as it would in place and the fragments'
ids concatenate to the ids of the text. Fragments repeat a great deal: each
task encodes one the first time it meets it and looks it up afterwards.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlake.llm.documents import slices, texts, with_columns

WHITE = b"\t\n\x0b\x0c\r "
WIDE_WHITE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# how the byte-level tokenizer splits a text into words before it merges bytes
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_FRAGMENTS = 250_000
CACHED_BYTES = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class FragmentCodec:
    """Encodes texts fragment by fragment and decodes ids byte by byte."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        to_byte = byte_characters()
        self.token_bytes = [b""] * tokenizer.get_vocab_size()
        inside = np.zeros(1 << 16, dtype=bool)
        for token, i in tokenizer.get_vocab().items():
            raw = bytes(to_byte[c] for c in token)
            self.token_bytes[i] = raw
            for pair in zip(raw, raw[1:]):
                inside[pair[0] << 8 | pair[1]] = True
        left, right = np.divmod(np.arange(1 << 16), 256)
        white = list(WHITE)
        self.cut = ~inside & np.isin(right, white) & ~np.isin(left, white)
        self.cut_after_ascii = self.cut & (left < 128)
        # ids are numbered in the order of the merges, which makes them merge ranks
        ranks = {raw: i for i, raw in enumerate(self.token_bytes) if i not in special.values()}
        self.merger = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=ranks,
                                        special_tokens=special)
        self.special = [s.encode() for s in special]
        self.known: dict[bytes, bytes] = {}

    def fragments(self, text: bytes) -> list[bytes]:
        """The text in order, cut at every certain boundary."""
        raw = np.frombuffer(text, dtype=np.uint8)
        pairs = raw[:-1].astype(np.uint16) << 8 | raw[1:]
        # a wide white-space character ends in a byte that other letters end in too
        wide = not text.isascii() and WIDE_WHITE.search(text.decode())
        cuts = (np.flatnonzero((self.cut_after_ascii if wide else self.cut)[pairs]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def encode_fragment(self, part: bytes) -> bytes:
        """The packed ids of one fragment; the strings of special tokens become those tokens."""
        if any(s in part for s in self.special):
            ids = self.merger.encode(part.decode(), allowed_special="all")
        else:
            ids = self.merger.encode_ordinary(part.decode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        parts = self.fragments(text)
        new = [p for p in set(parts) if p not in self.known]
        for part in new:
            self.known[part] = self.encode_fragment(part)
        ids = b"".join(map(self.known.__getitem__, parts))
        if len(self.known) > CACHED_FRAGMENTS:
            self.known.clear()
        else:
            for p in new:
                if len(p) > CACHED_BYTES:
                    del self.known[p]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> FragmentCodec:
    """One codec for each Python worker."""
    return FragmentCodec(path)


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its token ids, packed as unsigned 32-bit little-endian binary.

    tokenizer_path names a byte-level BPE file that every executor can read.
    A null text counts as empty and has no ids. An existing column named as
    `ids` is replaced. Rows, repeated ones included, pass one to one.
    """
    keep = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in slices(batches, 2000):
            packed = [own.encode(t) for t in texts(batch.column(text))]
            yield with_columns(batch, keep, **{ids: pa.array(packed, pa.binary())})

    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(ids, T.BinaryType())])
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that packed ids stand for; null ids give an empty text."""
    keep = [c for c in tokens.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in slices(batches, 2000):
            found = [own.decode(i or b"") for i in batch.column(ids).to_pylist()]
            yield with_columns(batch, keep, **{text: pa.array(found, pa.string())})

    schema = T.StructType([tokens.schema[c] for c in keep] + [T.StructField(text, T.StringType())])
    return tokens.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the text decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer_path)
    return decode(encoded, tokenizer_path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
