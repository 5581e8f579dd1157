import hashlib
import random

import pytest

from ledgerlake.llm import conversation_repair
from ledgerlake.llm.conversation_repair import ASSISTANT, START, Turn, after, repair, repair_conversations

# all turns in this file are made up for the test
NOTHING = hashlib.sha256().hexdigest()


def every_repair(turns):
    """Cost, audit and text of the best repair, found by trying all edits."""
    best = None

    def go(i, state, cost, audit, lines):
        nonlocal best
        if cost > 4 * len(turns) or (best and cost > best[0]):
            return
        if i == len(turns) and state in (START, ASSISTANT):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        for letter, role in (("u", b"user"), ("a", b"assistant")):
            if (letter == "a") == (state == 2):
                go(i, after(state, letter), cost + 3, audit + "I", lines + [role + b":"])
                if i < len(turns) and turns[i].fault in ("", "truncated"):
                    more = 3 if turns[i].fault else 0
                    go(i + 1, after(state, letter), cost + 3 + more, audit + "R", lines + [role + b":" + turns[i].text])
                    if turns[i].initial == letter:
                        go(i + 1, after(state, letter), cost + more, audit + "K", lines + [turns[i].role + b":" + turns[i].text])
        if i < len(turns):
            go(i + 1, state, cost + 4, audit + "D", lines)
            if state == START and turns[i].initial == "s" and turns[i].fault in ("", "truncated"):
                go(i + 1, 1, cost + (3 if turns[i].fault else 0), audit + "K", lines + [b"system:" + turns[i].text])

    go(0, START, 0, "", [])
    return best


def some_turns(rng, n):
    return [Turn(rng.choice([b"user", b"assistant", b"user", b"assistant", b"system", b"tool"]), b"t%d" % i,
                 rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for i in range(n)]


@pytest.mark.parametrize("block", [1, 2, 3, 32])
def test_repairs_are_the_cheapest_of_all(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(150):
        turns = some_turns(rng, rng.randrange(6))
        found, (cost, audit, lines) = repair(turns), every_repair(turns)
        assert (found.cost, found.audit) == (cost, audit), turns
        assert found.digest.hexdigest() == hashlib.sha256(b"\n".join(lines)).hexdigest()


def test_long_conversations_do_not_depend_on_the_block(monkeypatch):
    rng = random.Random(5)
    turns = some_turns(rng, 60)
    whole = []
    for block in (64, 32, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        found = repair(turns)
        whole.append((found.cost, found.audit, found.digest.hexdigest()))
    assert len(set(whole)) == 1


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "user", "One?"), (2, 6, "user", "One?"), (2, 7, "assistant", "it breaks off"),
        (3, 1, None, None), (3, None, "assistant", "No number."), (None, None, "user", " \t"),
        (4, 0, "user", "long " * 100_000 + "."), (4, 1, "assistant", "ends é."), (4, 1, "assistant", "ends é.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn int, role string, text string, repeated string")
    every = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, every).collect()}
    text = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", text("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert found[2] == (2, 0, 1, 1, 1, 7, "KDK", text("user:One?", "assistant:it breaks off"))
    assert found[3] == (0, 1, 0, 0, 1, 7, "IKD", text("user:", "assistant:No number."))
    assert found[None] == (0, 1, 0, 0, 0, 4, "D", NOTHING)
    assert found[4] == (0, 0, 1, 0, 1, 4, "KKD", text("user:" + rows[9][3], "assistant:ends é."))
    assert found[5] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    assert len(found) == 6
    assert repair_conversations(turns.limit(0)).count() == 0


def test_one_conversation_may_hold_most_turns(spark):
    turns = spark.range(6000).selectExpr(
        "if(id % 3 = 0, id, -1) AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('turn ', id, '.') AS text")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert len(found) == 2001 and len(found[-1].audit.replace("I", "")) == 4000
