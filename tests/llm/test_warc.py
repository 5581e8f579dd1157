import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from ledgerlake.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def round_trip(spark, rows, path, least_bytes=0, segment_bytes=1000, chunk_bytes=300):
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    warc.write_archives(pages, path, least_bytes, segment_bytes)
    return warc.read_chunks(spark, path, chunk_bytes)


def test_pages_read_back_from_archives(spark, scratch):
    # made-up pages; one payload imitates a record
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["<p>é\r\n\r\n</p>\n", fake, None, "", "x" * 5000, "line\n" * 900, fake, "é" * 1500, "\n", "line\n" * 900, "x"]
    rows = [(i, None if i == 2 else "http://example.org/\r\na b", h, "x") for i, h in enumerate(html)]
    chunks = round_trip(spark, rows, f"{scratch}/a").cache()
    found = {r.page_id: r for r in warc.page_records(chunks).collect()}
    assert len(found) == len(rows)
    first = {}
    for i, text in enumerate(html):
        data = (text or "").encode()
        origin = first.setdefault(data, i)
        assert tuple(found[i])[1:] == (len(data), sha1(data), "response" if origin == i else "revisit",
                                       None if origin == i else origin, True)
    pieces = chunks.groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct(
        "chunk", "data", "payload_bytes", "payload_digest", "record_type"))).alias("parts")).collect()
    for record in pieces:
        data = b"".join(p.data for p in record.parts)
        assert [p.chunk for p in record.parts] == list(range(len(record.parts)))
        if record.parts[0].record_type == "response":
            assert data == (html[int(record.record_id[10:-1])] or "").encode()
            for p in record.parts:
                assert p.payload_digest == sha1(data[:p.payload_bytes])
    assert max(len(p.data) for r in pieces for p in r.parts) < 1300


def test_short_payloads_and_repeated_pages_are_written_in_full(spark, scratch):
    rows = [(3, "u", "same", ""), (1, "u", "same", ""), (1, "u", "same", ""), (None, "u", "same", ""),
            (5, "u", "a longer text", ""), (4, "u", "a longer text", ""), (None, "u", "alone", ""), (None, "u", "alone", "")]
    kinds = lambda chunks: sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0)
                                  for r in warc.page_records(chunks).collect())
    longer = [(4, 13, "response", 0), (5, 13, "revisit", 4)]
    alone = [(0, 5, "response", 0)] * 2
    assert kinds(round_trip(spark, rows, f"{scratch}/all")) == [
        (0, 4, "revisit", 1), *alone, (1, 4, "response", 0), (1, 4, "response", 0), (3, 4, "revisit", 1), *longer]
    assert kinds(round_trip(spark, rows, f"{scratch}/long", least_bytes=10)) == [
        (0, 4, "response", 0), *alone, (1, 4, "response", 0), (1, 4, "response", 0), (3, 4, "response", 0), *longer]
    assert kinds(round_trip(spark, [], f"{scratch}/none")) == []


def test_archives_of_other_writers(spark, scratch):
    def record(kind, name, block, *more):
        head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <" + name + b">", *more,
                b"Content-Length: %d" % len(block)]
        return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"

    image = bytes(range(256)) * 20
    whole = [record(b"warcinfo", b"info", b"software: x\r\n"), record(b"resource", b"image", image),
             record(b"response", b"page", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nhi\r\n\r\n", b"Content-Type: application/http",
                    b"WARC-Payload-Digest: sha1:WRONG"),
             record(b"response", b"cut", b"the end is missing")[:-12]]
    with open(os.path.join(scratch, "a.warc.gz"), "wb") as out:
        out.write(b"".join(gzip.compress(r) for r in whole))  # a member for each record
    found = {r.record_id: r for r in warc.read_chunks(spark, scratch).where("last").collect()}
    assert found["<image>"].payload_digest == sha1(image) and found["<image>"].intact
    assert found["<page>"].data == b"hi\r\n\r\n" and not found["<page>"].intact
    assert found["<info>"].intact and not found["<cut>"].intact
