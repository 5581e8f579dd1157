import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, packing

ODD_TEXTS = [
    None, "", " ", "\n\n b", "a  b   c\n\n\nd", "don't  you'll 's", "tab\tand\r\nreturn", "é à ü wide　space ",
    "<|endoftext|>", "a <|endoftext|>  b<|startoftext|>c", "WORDS, Words*** words!!", "日本語 テキスト", "ΣΑΣ ǅ İstanbul",
    "x" * 5000, "word " * 9000, "12345 67.89 user@host.example \U0001f600\U0001f600", "a\x00b \x1c c", "same", "same",
]


def test_ids_and_text_match_the_tokenizer(make_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.round_trip_digests(make_docs(ODD_TEXTS), path).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids), text
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), text
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), text


def test_encoding_keeps_other_columns_and_empty_tables(make_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = make_docs(["one", "two"])
    out = bpe.decode(bpe.encode(docs, path), path)
    assert {(r.doc_id, r.text, r.score) for r in out.collect()} == {(0, "one", "kept as it is"), (1, "two", "kept as it is")}
    assert bpe.round_trip_digests(docs.limit(0), path).count() == 0


def test_pieces_cover_every_id_once(make_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.packed_pieces(make_docs(ODD_TEXTS), path).collect()
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens, text
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own), text
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.packed_pieces(make_docs(["x"]).limit(0), path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_decreasing_matches_a_plain_search(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 300)
    sequence, offset = packing.best_fit_decreasing(lengths, 100)
    rooms, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[i]]
        room = min(fitting, default=100)
        if fitting:
            rooms.remove(room)
        expected[i] = 100 - room
        rooms.append(room - lengths[i])
    assert [expected[i] for i in range(300)] == offset.tolist()
    assert len(set(sequence.tolist())) == len(rooms)
