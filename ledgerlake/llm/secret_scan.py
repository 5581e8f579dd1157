"""Finding secrets in texts: known formats, and strings that look random.

Known formats are assignments to names such as password, access keys and long
hexadecimal strings. Besides these, every candidate string is scanned with a
sliding window whose Shannon entropy is kept up to date from character counts
as it moves; each class of characters has its own threshold. What an allow-list
knows to be harmless is cut out of a candidate first, so a path in front of a
secret does not hide it. Everything is built from Spark SQL functions;
positions count code points, with the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
SHORTEST_VALUE = 8

WINDOW = 20
# a whole string of letters, digits and the signs of base 64
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW
# class of characters, and the bits per character from which a window looks random
CLASSES = (("^[0-9]+$", math.inf), ("^[0-9a-fA-F]+$", 3.2), ("^[0-9A-Z]+$|^[0-9a-z]+$", 3.7), ("", 3.9))
# what says that a part of a path is made up
MADE_UP = "(?i)example|sample|placeholder|x{6}|0123456789|abcdefgh"
MATCHES_AT_ONCE = 200


def spans(text: Column, pattern: str, kind: int) -> Column:
    """The matches of a pattern as an array of (start, kind, end, found), in order.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state.at + F.char_length(pair.gap)
        end = start + F.char_length(pair.found)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair.found.alias("found"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    def follow(state: Column, some: Column) -> Column:
        """Add a group of matches, whose positions count from the end of the one before."""
        moved = F.transform(some.spans, lambda s: F.struct(
            (s.start + state.at).alias("start"), s.kind.alias("kind"), (s.end + state.at).alias("end"), s.found.alias("found")))
        return F.struct((state.at + some.at).alias("at"), F.concat(state.spans, F.array(moved)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("found")))
    # in groups, as an array is copied whenever it grows
    groups = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(MATCHES_AT_ONCE)), lambda at: F.aggregate(
        F.slice(pairs, at, MATCHES_AT_ONCE), begin, step))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<array<struct<start:int,kind:int,end:int,found:string>>>").alias("spans"))
    every = F.aggregate(groups, none, follow, lambda state: F.flatten(state.spans))
    return F.when(F.regexp_like(text, F.lit(pattern)), every).otherwise(nothing)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of an ASCII string.

    The state holds the window and the sum of count * log2(count) over its
    characters; moving on by one character changes two counts.
    """
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    times = lambda text, character: F.length(text) - F.length(F.replace(text, character, F.lit("")))
    begin = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("highest"))

    def move(state: Column, new: Column) -> Column:
        full = F.length(state.window) == window
        old = F.substring(state.window, 1, 1)
        before = times(state.window, old)
        less = F.when(full, state.sum - weight(before) + weight(before - 1)).otherwise(state.sum)
        rest = F.when(full, F.substring(state.window, 2, window)).otherwise(state.window)
        others = times(rest, new)
        total = less - weight(others) + weight(others + 1)
        entropy = F.when(F.length(rest) == window - 1, F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(F.concat(rest, new).alias("window"), total.alias("sum"),
                        F.greatest(state.highest, entropy).alias("highest"))

    return F.aggregate(F.split(string, ""), begin, move, lambda state: state.highest)


def unexplained(string: Column) -> Column:
    """What is left of a candidate without the parts that the allow-list knows, as an array.

    These are the parts of a path that say they are made up, and three or more
    words in a row that each end in a separator.
    """
    has = lambda text, pattern: F.regexp_like(text, F.lit(pattern))
    made_up = lambda text: F.array_join(F.transform(
        F.split(text, "/"), lambda part: F.when(has(part, MADE_UP), " ").otherwise(part)), "/")
    pieces = F.split(F.when(has(string, MADE_UP), made_up(string)).otherwise(string), "(?<=[-_/ ])(?![-_/ ])")
    words = F.transform(pieces, lambda piece: F.struct(piece.alias("text"), (
        has(piece, "^[A-Z]+[-_/]+$") | has(piece, "^[A-Za-z]+[-_/]+$") & ~has(piece, "[A-Z](?![a-z])")).alias("word")))

    def blank(pieces: Column) -> Column:
        word = lambda at: F.coalesce(F.when(at >= 0, F.get(pieces, at).word), F.lit(False))
        in_a_row = lambda at: word(at) & (word(at - 1) & (word(at - 2) | word(at + 1)) | word(at + 1) & word(at + 2))
        return F.array_join(F.transform(pieces, lambda piece, at: F.when(in_a_row(at), " ").otherwise(piece.text)), "")

    # passed on as an element, so that the pieces are cut once and not at every use
    return F.split(F.element_at(F.transform(F.array(words), blank), 1), " +")


def names_words(part: Column) -> Column:
    """Whether a string is a name of several words, such as that of a function.

    Random letters rarely have a small one after every capital.
    """
    has = lambda pattern: F.regexp_like(part, F.lit(pattern))
    return (has("^[A-Za-z/_-]+$") & ~has("[A-Z](?![a-z])|[a-z]{16}") & has("[a-z][-_/]*[A-Z]|[a-z][-_/]+[a-z]"))


def looks_random(string: Column) -> Column:
    """Whether some window of a candidate, outside what the allow-list names, reaches its class's threshold."""
    def reaches(part: Column) -> Column:
        threshold = F.coalesce(*[F.when(F.regexp_like(part, F.lit(kind)), F.lit(bits)) for kind, bits in CLASSES])
        return (F.char_length(part) >= WINDOW) & ~names_words(part) & (highest_entropy(part) >= threshold)

    return F.exists(unexplained(string), reaches)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `secrets`, the spans found in each text as an array of (start, kind, end, found).

    `kind` is an index into KINDS; spans are ordered by start, then kind. The
    three known formats are matched leftmost and without overlap, each kind by
    itself. Random-looking strings are added where they touch none of these.
    A null or empty text has no spans. Rows pass one to one with all columns;
    one already named `secrets` is replaced.
    """
    whole = F.coalesce(text, F.lit(""))
    assigned = F.filter(spans(whole, ASSIGN, 0), lambda s: F.char_length(
        F.regexp_extract(s.found, ASSIGN, 2)) >= SHORTEST_VALUE)
    # a candidate that touches a key or hexadecimal string holds all of it
    touches = lambda s: F.regexp_like(s.found, F.lit(f"{ACCESS}|{HEX}")) | F.exists(
        "secrets", lambda k: (k.start < s.end) & (s.start < k.end))
    random = F.filter(spans(whole, CANDIDATE, 3), lambda s: ~touches(s) & looks_random(s.found))
    return docs.withColumn("secrets", assigned).withColumn("secrets", F.array_sort(F.concat(
        "secrets", spans(whole, ACCESS, 1), spans(whole, HEX, 2), random)))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """A text with every span replaced by a mark; overlapping spans are covered by one."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.when(span.start < state.at, F.struct(
            F.greatest(state.at, span.end).alias("at"), state.text.alias("text"))).otherwise(F.struct(
                span.end.alias("at"), F.concat(state.text, before, F.lit(mark)).alias("text")))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, begin, step, lambda state: F.concat(
        state.text, F.substr(text, state.at + 1, F.char_length(text))))).otherwise(text)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document: the number of secrets of each known format and where all spans lie."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s.kind + 1)
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", name(s), s.start.cast("string"), s.end.cast("string"))), ",")
    known = F.filter("secrets", lambda s: s.kind < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(listed(known), 256).alias("base_sha256"), listed("secrets").alias("spans"))
