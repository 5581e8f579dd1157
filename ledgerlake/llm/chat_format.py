"""Formatting conversations as training text with a loss mask.

A declarative template says how each role's turns are marked, which roles are
learned from, and which role may follow which. A finite-state machine over the
roles checks the order of turns. The output is a list of text segments, each
with a flag that says whether it counts towards the loss.

Turn marks inside a text are escaped by one backslash more than they had, so
reading an output back gives every text unchanged. All of it is built from
Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "start", "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may speak."""

    tag: str = "turn"
    learned: tuple[str, ...] = ("assistant",)
    # state and role to next state; a pair that is missing breaks the order
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        (START, "system"): "system",
        (START, "user"): "user",
        ("system", "user"): "user",
        ("user", "assistant"): "assistant",
        ("assistant", "user"): "user",
        ("assistant", "tool"): "tool",
        ("tool", "assistant"): "assistant",
    })
    final: tuple[str, ...] = ("assistant",)

    def open(self, role: Column) -> Column:
        return F.concat(F.lit(f"<{self.tag}:"), F.url_encode(role), F.lit(">\n"))

    @property
    def close(self) -> str:
        return f"\n</{self.tag}>\n"

    @property
    def mark(self) -> str:
        """A pattern of the control strings that only the template may write."""
        return f"<{self.tag}:|</{self.tag}>"


TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Put one more backslash before every control string; a run of backslashes is looked at once."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*(?:{template.mark}))", r"\\$1")


def unescape(text: Column, template: ChatTemplate = TEMPLATE) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*(?:{template.mark}))", "$1")


def final_state(turns: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The state in which the machine ends after the roles of all turns."""
    moves = F.create_map(*chain.from_iterable(
        (F.lit(f"{state} {role}"), F.lit(after)) for (state, role), after in template.moves.items()))
    return F.aggregate(turns, F.lit(START), lambda state, turn: F.coalesce(
        moves[F.concat_ws(" ", state, turn.role)], F.lit(BROKEN)))


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, segments, formatted and valid.

    turns has the columns conv_id, turn, role and text; others are ignored.
    Turns are ordered by number, those without one first, and ties by role and
    text, so the result does not depend on how rows are stored. A null text or
    role is empty; rows without a conv_id form one conversation. Repeated rows
    are turns of their own. `segments` holds (text, loss) in order, `formatted`
    their concatenation. A conversation that breaks the order of roles or ends
    in a wrong one is formatted too, with valid = false.
    """
    spoken = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"))
    close = F.lit(template.close)

    def written(turn: Column) -> Column:
        return F.array(
            F.struct(template.open(turn.role).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn.text, template).alias("text"), turn.role.isin(*template.learned).alias("loss")),
            F.struct(close.alias("text"), F.lit(False).alias("loss")))

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(spoken)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                    final_state(F.col("turns"), template).isin(*template.final).alias("valid"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "valid"))


def parse_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The (role, text) turns of a formatted conversation, texts unescaped.

    A mark is the template's own exactly when no backslash stands before it:
    the template puts a line break there.
    """
    blocks = F.filter(F.split(formatted, rf"(?<!\\)<{template.tag}:", -1), lambda b: b != "")

    def read(block: Column) -> Column:
        head = F.locate(">\n", block)  # an encoded role holds neither character
        text = F.substr(block, head + 2, F.char_length(block) - head - 1 - len(template.close))
        return F.struct(F.url_decode(F.substr(block, F.lit(1), head - 1)).alias("role"),
                        unescape(text, template).alias("text"))

    return F.transform(blocks, read)


def conversation_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Per conversation: counts and digests of its turns and learned text, read back from the output."""
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text, template))
    read = format_conversations(turns, template).select(
        "conv_id", "valid", "formatted", parse_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(learned, "").alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
