import hashlib
import random

import xxhash

from ledgerlake.llm import exact_dedup, simhash
from ledgerlake.llm.components import connected_components


def test_equal_texts_keep_the_largest_id(make_docs):
    texts = ["Same Text", "same text", None, "", "É", "é", "other", "SAME TEXT"]
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(make_docs(texts)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()} == {
        0: (7, 3, False), 1: (7, 3, False), 7: (7, 3, True), 2: (3, 2, False), 3: (3, 2, True),
        4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True)}
    assert rows[0].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    assert exact_dedup.deduplicate(make_docs(["x"]).limit(0)).count() == 0


def test_a_later_batch_is_matched_with_the_index(spark, make_docs, scratch):
    path = f"{scratch}/index"
    exact_dedup.deduplicate(make_docs(["a", "b"]), exact_dedup.DigestIndex(spark, path, buckets=4)).collect()
    again = exact_dedup.DigestIndex(spark, path, buckets=4)  # another table name over the same files
    rows = exact_dedup.deduplicate(make_docs(["B", "c", "c"], first_id=10), again).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {(10, 1, False), (11, 12, False), (12, 12, True)}
    assert again.table().count() == 3


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(make_docs):
    draw = random.Random(3)
    base = [" ".join(draw.choice("abcdefgh") * 3 for _ in range(400)) for _ in range(6)]
    texts = [None, "", " \n", "one", "one two", "x " * 3000]
    for text in base:
        words = text.split()
        for _ in range(12):
            changed = words[:]
            changed[draw.randrange(len(words))] = "zzz"
            texts.append(" ".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id until nothing changes
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                 for i in range(len(texts))]
    rows = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(make_docs(["x"]).limit(0)).count() == 0


def test_close_pairs_find_every_pair_of_close_fingerprints(spark):
    draw = random.Random(5)
    points = {draw.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1}
    for p in list(points):
        points |= {p ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 2}
    assert {tuple(r) for r in found.collect()} == expected


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 101: 100}
