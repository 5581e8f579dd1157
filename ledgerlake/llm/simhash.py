"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: each is the majority of that bit over the hashes of
a text's word shingles. Texts are linked when their fingerprints differ in few
bits. To find such pairs without comparing all, a fingerprint is embedded as
the number of ones in each of its 32 segments of two bits. The Manhattan
distance of two embeddings is never larger than the number of differing bits,
so close fingerprints lie in neighbouring points of that grid. Pairs found
there are then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.documents import slices, stored, texts, with_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
GROUPS = 8  # of four segments, a byte of the embedding each
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; zero if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])], dtype="<u8")
        ones += count_bits(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set.

    Eight bits at a time are spread over the bytes of a word, so that one sum
    of up to 255 hashes counts eight bits.
    """
    counts = np.zeros((8, 8), np.int64)
    lanes = np.uint64(0x0101010101010101)
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, blocks)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Replace the text column by `fingerprint`; null and empty texts have fingerprint zero."""
    keep = [c for c in docs.columns if c not in (text, "fingerprint")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            found = [fingerprint(t, shingle_words) for t in texts(batch.column(text))]
            yield with_columns(batch, keep, fingerprint=pa.array(found, pa.int64()))

    return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in keep] + [
        T.StructField("fingerprint", T.LongType())]))


def embedding(fingerprint: Column) -> Column:
    """The ones in each segment of two bits, written as that many low bits of the segment.

    Written so, the Manhattan distance of two embeddings is the number of bits
    in which they differ.
    """
    low = F.lit(0x5555555555555555)
    first, second = fingerprint.bitwiseAND(low), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(low)
    return first.bitwiseOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def cells(embedded: Column, distance: int = MAX_DISTANCE) -> Column:
    """The grid cells of an embedding, as an array of (choice, cell).

    Points within Manhattan distance d differ in at most d of the coordinate
    groups. For every choice of d groups to leave out, a cell is what the
    others hold; such points share the cell of at least one choice.
    """
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    choices = [sum(255 << 8 * g for g in range(GROUPS) if g not in left_out)
               for left_out in combinations(range(GROUPS), distance)]
    return F.array(*[F.struct(F.lit(i).cast("byte").alias("choice"), embedded.bitwiseAND(
        F.lit(signed(mask))).alias("cell")) for i, mask in enumerate(choices)])


def close_pairs(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of the column `fingerprint` that differ in at most `distance` bits, a < b."""
    points = distinct.select("fingerprint", F.explode(cells(embedding(F.col("fingerprint")), distance)).alias("at"))
    points = points.select("fingerprint", "at.choice", "at.cell")
    a = points.withColumnRenamed("fingerprint", "a")
    b = points.withColumnRenamed("fingerprint", "b")
    manhattan = F.bit_count(embedding(F.col("a")).bitwiseXOR(embedding(F.col("b"))))
    return (a.hint("merge").join(b, ["choice", "cell"]).filter(F.col("a") < F.col("b"))
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
            .filter(manhattan <= distance).select("a", "b").distinct())


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                keep: Sequence[str] = ()) -> DataFrame:
    """Per row: doc_id, the columns named in `keep`, its fingerprint and `first`, the row that stands for its group.

    A group is what can be reached over links between fingerprints that differ
    in at most `distance` bits. Fingerprints are linked, not ids, so rows that
    share an id or lack one are told apart. `first` holds doc_id and `keep` of
    the row with the smallest id; rows without an id come last.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text", *keep), shingle_words), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", *keep)
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    moved = connected_components(close_pairs(distinct.select("fingerprint"), distance))
    members = stored(distinct.join(moved, distinct["fingerprint"] == moved["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "linked-fingerprints")
    # stored, so that both sides of the join are shuffled and a large group can be split over tasks
    firsts = stored(members.groupBy("component").agg(F.min("first").alias("first")), "group-firsts")
    groups = stored(members.select("fingerprint", "component").hint("merge").join(firsts, "component").select(
        "fingerprint", "first"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", *keep, "fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: doc_id, its fingerprint and component_id, the smallest doc_id of its group.

    Equal fingerprints are one point of the search, however many documents
    share them. Repeated rows get the same result. component_id is null only
    where no document of a group has an id.
    """
    return near_groups(docs, shingle_words, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))
