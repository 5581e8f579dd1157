"""Web archives (WARC 1.1): writing pages to them, and reading any archive back in chunks.

Spark's text writer and reader do the input and output, so archives may lie on
any file system that Spark knows. A long payload is written as a record and its
continuation records, as the format provides, and read as a table of numbered
chunks, each with the digest of the payload up to there. So no task ever has to
hold a whole record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.documents import stored

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
SPREAD = 64  # over how many keys a group of equal payloads is dealt out
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32, as archives write it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, digest) whose payload another page has too, with the smallest such page_id as refers_to.

    Payloads below least_bytes are left out. First the pages of each group are
    reduced under several keys, then these few rows meet, so that a payload
    which a third of all pages share never comes together in one task.
    """
    small = stored(pages.where(F.length("payload") >= least_bytes).select(
        "page_id", "digest", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).alias("part")), "payload-digests")
    parts = stored(small.groupBy("digest", "part").agg(
        F.min("page_id").alias("least"), F.count("*").alias("pages")), "digest-parts")
    shared = parts.groupBy("digest").agg(F.min("least").alias("refers_to"), F.sum("pages").alias("pages")).where("pages > 1")
    meeting = parts.select("digest", "part").join(shared.select("digest", "refers_to"), "digest")
    return small.join(meeting, ["digest", "part"]).where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every page (page_id, url, html) to compressed archives in a new folder.

    A page whose payload of at least least_bytes an earlier page_id has too
    becomes a revisit, which refers to that page and repeats no payload. Rows
    that repeat the first page are full responses. Null html is an empty
    payload; a page without url has no target in its record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id"), "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    again = revisits(pages, least_bytes).select(F.col("page_id").alias("again_id"), F.col("digest").alias("again"), "refers_to")
    marked = pages.join(again, F.col("page_id").eqNullSafe(F.col("again_id")) & (F.col("digest") == F.col("again")), "left")

    size = F.length("payload")
    repeats = F.col("again").isNotNull()
    cuts = F.when(repeats, F.lit(1)).otherwise(F.greatest(F.ceil(size / segment_bytes), F.lit(1))).cast("int")
    segments = marked.select("*", size.alias("bytes"), cuts.alias("segments"), F.explode(F.transform(
        F.sequence(F.lit(0), cuts - 1), lambda i: F.struct(i.alias("number"), F.when(~repeats, F.substring(
            "payload", i * segment_bytes + 1, F.lit(segment_bytes))).alias("data")))).alias("segment"))

    number = F.col("segment.number")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.concat(F.when(number == 0, http).otherwise(""), F.coalesce(F.col("segment.data").cast("string"), F.lit("")))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    own = urn(F.col("page_id"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    more = number > 0
    fields = {
        "WARC-Type": F.when(more, "continuation").when(repeats, "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(more, urn(F.concat_ws(":", "page_id", number + 1))).otherwise(own),
        "WARC-Date": now,
        # a line break in an address would end the field
        "WARC-Target-URI": F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "WARC-Payload-Digest": F.when(~more, F.concat(F.lit("sha1:"), F.col("digest"))),
        "WARC-Profile": F.when(repeats, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(repeats, urn(F.col("refers_to"))),
        "WARC-Segment-Number": F.when(F.col("segments") > 1, number + 1),
        "WARC-Segment-Origin-ID": F.when(more, own),
        "WARC-Segment-Total-Length": F.when(more & (number == F.col("segments") - 1), F.octet_length(http) + F.col("bytes")),
        "Content-Type": F.when(~more, "application/http;msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    # a field without a value is null and left out
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value.cast("string"))
                                                      for name, value in fields.items()])
    segments.select(F.concat(header, F.lit("\r\n\r\n"), block)).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(path)


CHUNKS = ("record_id string, record_type string, uri string, refers_to string, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean, intact boolean")


class Record:
    """The payload of one record as it streams past."""

    def __init__(self, fields: dict[bytes, bytes]):
        text = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
        self.about = (text(b"warc-record-id"), text(b"warc-type"), text(b"warc-target-uri"), text(b"warc-refers-to"))
        self.claimed = (text(b"warc-payload-digest") or "").removeprefix("sha1:") or None
        self.in_http = fields.get(b"content-type", b"").replace(b" ", b"").startswith(b"application/http")
        self.digest, self.size, self.chunk, self.held = hashlib.sha1(), 0, 0, bytearray()
        self.stated_size = None

    def take(self, piece: bytes) -> None:
        if self.in_http:  # these lines come before the payload
            name, _, value = piece.partition(b":")
            if name.strip().lower() == b"content-length" and value.strip().isdigit():
                self.stated_size = int(value)
            self.in_http = bool(piece.strip())
            return
        self.digest.update(piece)
        self.size += len(piece)
        self.held += piece

    def row(self, last: bool, whole: bool = True) -> tuple:
        """What was read since the last row, as a row of CHUNKS."""
        digest, size = base64.b32encode(self.digest.digest()).decode(), self.size
        intact = (whole and self.claimed in (None, digest)) if last else None
        if last and whole and self.about[1] == "revisit":  # its payload lies in another record
            digest, size, intact = self.claimed, self.stated_size, True
        data, self.held = bytes(self.held), bytearray()
        self.chunk += 1
        return (*self.about, self.chunk - 1, data, size, digest, last, intact)


def record_chunks(lines: Iterator[tuple[int, bytes]], chunk_bytes: int) -> Iterator[tuple]:
    """Rows of CHUNKS from the lines of archives, as (file, line without its line feed)."""
    file = fields = record = None
    left = 0  # bytes of the block still to come
    open_ended = False  # more segments follow
    for source, line in lines:
        if source != file:
            if record:
                yield record.row(last=True, whole=False)
            file, fields, record, left, open_ended = source, None, None, 0, False
        if left:
            piece = (line + b"\n")[:left]
            left -= len(piece)
            record.take(piece)
            if len(record.held) >= chunk_bytes and (left or open_ended):
                yield record.row(last=False)
        elif fields is None:
            if line.startswith(b"WARC/"):
                fields = {}
            continue
        elif line.strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip()
            continue
        else:
            goes_on = (record and fields.get(b"warc-type") == b"continuation"
                       and fields.get(b"warc-segment-origin-id", b"").decode("utf-8", "replace") == record.about[0])
            if not goes_on:
                if record:
                    yield record.row(last=True, whole=False)
                record = Record(fields)
            open_ended = b"warc-segment-number" in fields and b"warc-segment-total-length" not in fields
            length = fields.get(b"content-length", b"")
            left, fields = int(length) if length.isdigit() else 0, None
        if not left and not open_ended:
            yield record.row(last=True)
            record = None
    if record:
        yield record.row(last=True, whole=False)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of compressed archives as a table of chunks, numbered from 0 within each record.

    payload_bytes and payload_digest (SHA-1, base 32) cover the payload up to
    and including the chunk; for a revisit they are those of the payload it
    refers to. `last` marks the end of a record, and `intact` says there whether
    all of it was found and agrees with its digest. Segments that follow one
    another in a file are one record. Chunks end with a line, so a single very
    long line of a foreign archive makes a large one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
        kinds = [types[field.split()[1]] for field in CHUNKS.split(", ")]
        arrow = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
        stream = (line for batch in batches for line in zip(batch["file"].to_pylist(), batch["line"].to_pylist()))
        rows, size = [], 0
        for row in record_chunks(stream, chunk_bytes):
            rows.append(row)
            size += len(row[5]) + 200
            if size >= BATCH_BYTES:
                yield arrow(rows)
                rows, size = [], 0
        if rows:
            yield arrow(rows)

    return lines.mapInArrow(run, CHUNKS)


def page_records(chunks: DataFrame) -> DataFrame:
    """One row for each page in archives that write_archives made."""
    page = lambda urn: F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return chunks.where("last").select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"), "intact")
