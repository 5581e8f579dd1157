import random

import corpus_pipeline
from ledgerlake.llm import simhash


def bits_apart(a, b):
    a, b = (simhash.fingerprint(t.encode()) for t in (a, b))
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def near_copy(draw, text):
    """The text with a few words changed, so that its fingerprint is one or two bits away."""
    while True:
        words = text.split()
        for _ in range(3):
            words[draw.randrange(len(words))] = "zzz"
        if 1 <= bits_apart(text, " ".join(words)) <= 2:
            return " ".join(words)


def test_each_text_has_its_own_fate_when_ids_repeat_or_lack(spark):
    draw = random.Random(11)
    text = lambda: " ".join(draw.choice("abcdefgh") * 3 for _ in range(600))
    first, second, third = text(), text(), text()
    near = near_copy(draw, first)
    rows = [(1, first), (5, near), (5, second), (None, near), (None, third), (None, first.upper()), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, digest string")

    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert sorted(map(str, exact.collect())) == sorted(str(r) for r in docs.collect() if (r.doc_id, r.text) not in (
        (None, near), (None, first.upper()), (7, None)))
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, first), (5, second), (None, third), (7, None)}
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_one_row_of_each_near_group_stays(spark):
    draw = random.Random(12)
    text = lambda: " ".join(draw.choice("abcdefgh") * 3 for _ in range(600))
    shared, nameless, alone = text(), text(), text()
    rows = [(1, shared), (1, near_copy(draw, shared)), (None, near_copy(draw, shared)),
            (None, nameless), (None, near_copy(draw, nameless)), (1, alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 3 and (1, alone) in left
    assert len(set(left) & set(rows[:2])) == len(set(left) & set(rows[3:5])) == 1
    groups = simhash.near_duplicates(docs).groupBy("component_id").count().collect()
    assert {tuple(r) for r in groups} == {(1, 4), (None, 2)}
