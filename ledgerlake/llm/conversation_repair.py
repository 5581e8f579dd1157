"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, the assistant speaking last. Turns are aligned to such role
strings of every length that could still be cheapest (Wagner-Fischer), inside a
band that the cheapest repair found so far allows (Ukkonen). Of repairs that cost
the same, the one whose audit comes first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlake.llm.documents import slices, texts

DELETE, INSERT, REROLE, COMPLETE = 4, 3, 3, 3  # what the edits cost; COMPLETE is for a kept turn that breaks off
BLOCK = 32  # turns aligned at once
IMPOSSIBLE = 1 << 60

# what has been written so far: nothing, a system turn, up to a user turn, up to an assistant turn
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {"u": b"user", "a": b"assistant"}


class Turn(NamedTuple):
    role: bytes
    text: bytes
    fault: str  # blank, duplicate, truncated or nothing

    @property
    def initial(self) -> str:
        return self.role[:1].decode("latin-1")


def after(state: int, letter: str) -> int:
    """Where a written role leads."""
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}[letter]


def role_strings(entry: int, most: int) -> Iterator[tuple[str, int]]:
    """Every string of role initials, up to a length, that may follow a state, and where it leads."""
    alternating = ("au" if entry == USER else "ua") * (most // 2 + 1)
    for opening in ("", "s") if entry == START else ("",):
        for length in range(most + 1 - len(opening)):
            string = opening + alternating[:length]
            yield string, after(entry, string[-1]) if string else entry


def edit_bound(turns: list[Turn], length: int) -> int:
    """What aligning turns to a string of this length costs at least."""
    dropped = sum(t.fault in ("blank", "duplicate") for t in turns)
    broken = sum(t.fault == "truncated" for t in turns)
    surplus = len(turns) - dropped - length
    least = DELETE * dropped + COMPLETE * broken
    if surplus <= 0:
        return least - INSERT * surplus
    return least + (DELETE - COMPLETE) * min(surplus, broken) + DELETE * max(0, surplus - broken)


def align(turns: list[Turn], string: str, limit: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits that give turns these roles, as cost and audit; None if they cost more than limit.

    Costs are filled in from the end, so that the audit can be read off from
    the start by taking the first letter in order that stays cheapest. Cells
    that no alignment within the limit can touch are left out. Only the last
    block of a conversation may end in an insertion.
    """
    n, m = len(turns), len(string)
    shift = lambda d: INSERT * d if d > 0 else -DELETE * d
    offsets = [d for d in range(-n, m + 1) if shift(d) + shift(m - n - d) <= limit]
    if not offsets:
        return None
    lowest, highest = offsets[0], offsets[-1]

    def edits(i: int, j: int, below: dict, here: dict) -> Iterator[tuple[int, str]]:
        """What each edit leads to from turn i and role j, letters in order."""
        if i < n:
            yield DELETE + below.get(j, IMPOSSIBLE), "D"
        if j < m and string[j] != "s" and (i < n or last):
            yield INSERT + here.get(j + 1, IMPOSSIBLE), "I"
        if i < n and j < m and turns[i].fault not in ("blank", "duplicate"):
            extra = COMPLETE if turns[i].fault == "truncated" else 0
            if turns[i].initial == string[j]:
                yield extra + below.get(j + 1, IMPOSSIBLE), "K"
            elif string[j] != "s":
                yield REROLE + extra + below.get(j + 1, IMPOSSIBLE), "R"

    costs: list[dict[int, int]] = [{} for _ in range(n + 2)]
    for i in range(n, -1, -1):
        for j in range(min(m, i + highest), max(0, i + lowest) - 1, -1):
            costs[i][j] = 0 if (i, j) == (n, m) else min(
                (cost for cost, _ in edits(i, j, costs[i + 1], costs[i])), default=IMPOSSIBLE)
    total = costs[0].get(0, IMPOSSIBLE)
    if total > limit or total >= IMPOSSIBLE:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        letter = next(edit for cost, edit in edits(i, j, costs[i + 1], costs[i]) if cost == costs[i][j])
        audit.append(letter)
        i, j = i + (letter != "I"), j + (letter != "D")
    return total, "".join(audit)


def cheapest_edits(turns: list[Turn], entry: int, last: bool) -> dict[int, tuple[int, str]]:
    """For every state that a block of turns can lead to, the cheapest edits and their audit."""
    ends = (START, ASSISTANT) if last else (START, SYSTEM, USER, ASSISTANT)
    strings = sorted((edit_bound(turns, len(string)), string, state)
                     for string, state in role_strings(entry, 2 * len(turns) + 2) if state in ends)
    best: dict[int, tuple[int, str]] = {}
    for bound, string, state in strings:
        limit = best[state][0] if state in best else DELETE * len(turns) + INSERT * len(string)
        if bound <= limit:
            found = align(turns, string, limit, last)
            if found and (state not in best or found < best[state]):
                best[state] = found
    return best


def repaired_lines(turns: list[Turn], audit: str, entry: int) -> Iterator[bytes]:
    """The turns that an audit leaves, as role:text."""
    state, waiting = entry, iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(waiting)
        if edit == "D":
            continue
        letter = turn.initial if edit == "K" else "a" if state == USER else "u"
        yield (turn.role if edit == "K" else NAMES[letter]) + b":" + (turn.text if turn else b"")
        state = after(state, letter)


class Repair:
    """A repair of the turns seen so far: its cost, audit and the digest of what it writes."""

    def __init__(self, cost: int = 0, audit: str = "", digest=None, written: bool = False):
        self.cost, self.audit, self.digest, self.written = cost, audit, digest or hashlib.sha256(), written

    def then(self, turns: list[Turn], entry: int, cost: int, audit: str) -> Repair:
        new = Repair(self.cost + cost, self.audit + audit, self.digest.copy(), self.written)
        for line in repaired_lines(turns, audit, entry):
            new.digest.update(b"\n" + line if new.written else line)
            new.written = True
        return new


def repair(turns: Iterable[Turn]) -> Repair:
    """The cheapest repair of one conversation.

    A long conversation is aligned block by block. The best way to each state
    is carried on, so the result is that of aligning all turns at once, while
    memory holds one block and the audits. A block ends with the edit of a turn,
    hence no audit to a state begins another one and the least stays the least.
    """
    turns, settled = iter(turns), []
    ways, block = {START: Repair()}, list(islice(turns, BLOCK))
    while block:
        following = list(islice(turns, BLOCK))
        steps: dict[int, tuple[int, str, int, int, str]] = {}
        for entry, way in ways.items():
            for state, (cost, audit) in cheapest_edits(block, entry, not following).items():
                step = (way.cost + cost, way.audit + audit, entry, cost, audit)
                steps[state] = min(step, steps.get(state, step))
        ways = {state: ways[entry].then(block, entry, cost, audit)
                for state, (_, _, entry, cost, audit) in steps.items()}
        # what all audits share is set aside, so that only their ends are compared and copied
        settled.append(os.path.commonprefix([way.audit for way in ways.values()]))
        for way in ways.values():
            way.audit = way.audit[len(settled[-1]):]
        block = following
    best = min(ways.values(), key=lambda way: (way.cost, way.audit))
    best.audit = "".join(settled) + best.audit
    return best


RESULT = T.StructType([T.StructField(name, T.LongType()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])


def examine(rows: Iterable[tuple]) -> tuple:
    """The columns of RESULT for the rows of one conversation: (present, turn, role, text, repeated) in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    first = newest = before = None
    numbers = 0

    def turns() -> Iterator[Turn]:
        nonlocal first, newest, before, numbers
        for present, number, role, text, repeated in rows:
            if not present:
                continue
            if number is not None and number != newest:
                first, newest, numbers = number if first is None else first, number, numbers + 1
            said = text.rstrip()
            fault = ("blank" if not said else "duplicate" if repeated
                     else "truncated" if said[-1:] not in (b".", b"!", b"?") else "")
            if fault:
                counts[fault] += 1
            turn = Turn(role, text, fault)
            counts["illegal"] += before is not None and before + turn.initial not in ("su", "ua", "au")
            before = turn.initial
            yield turn

    best = repair(turns())
    gaps = 0 if first is None else newest - first + 1 - numbers
    return (gaps, *counts.values(), best.cost, best.audit, best.digest.hexdigest())


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conversation.

    turns has conv_id, turn, role and text; other columns are ignored. Turns are
    taken by number, those without one first, equal numbers by role and text. A
    null role or text counts as empty, and an empty text as blank. A turn that
    repeats an earlier role and text is a duplicate. Conversations named only in
    `conversations` (conv_id) are reported too, with zeros and an empty audit.

    Repeats are found by Spark's own windows, and each conversation passes
    through its task as a stream, of which one block is held at a time.
    """
    rows = turns.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("present", F.lit(False)),
                                allowMissingColumns=True)
    # dealt out once: the window and the order both lie within a conversation
    rows = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1)
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    schema = T.StructType([turns.schema["conv_id"], *RESULT.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream() -> Iterator[tuple]:
            for batch in slices(batches, 1000):
                yield from zip(batch["conv_id"].to_pylist(), batch["present"].to_pylist(), batch["turn"].to_pylist(),
                               texts(batch["role"]), texts(batch["text"]), batch["repeated"].to_pylist())

        results = ((conv_id, *examine(row[1:] for row in rows)) for conv_id, rows in groupby(stream(), lambda r: r[0]))
        while some := list(islice(results, 1000)):
            columns = [pa.array(c, field_type) for c, field_type in zip(zip(*some), arrow_types)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    arrow_types = [to_arrow_type(f.dataType) for f in schema]
    return rows.mapInArrow(run, schema)
