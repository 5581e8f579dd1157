import random
import re
from collections import Counter

import numpy as np

from ledgerlake.llm import quality_classifier, quality_rules, toxicity
from ledgerlake.llm.labelled import SampleSize, training_sample


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def prose(draw, words):
    common = quality_rules.COMMON_WORDS["en"].split()
    return " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(
        draw.choice("aeioulnrst") for _ in range(draw.randint(3, 9))) for _ in range(words)) + "."


def test_rules_count_like_a_plain_search_and_keep_prose(make_docs):
    draw = random.Random(1)
    clean = [prose(draw, draw.randint(80, 400)) for _ in range(60)]
    odd = [None, "", "\n", "a b c d e a b c d e", "x y\nx y\n\n z", "é|é <b> é", "w " * 5000]
    noisy = [re.sub(" ", "### ", clean[0]), " | ".join(f"C{i}#%" for i in range(200))]
    texts = clean + odd + noisy
    rows = {r.doc_id: r for r in quality_rules.apply_rules(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i][c] for c in quality_rules.COUNTS) == plain_counts(text), text
    assert all(rows[i].kept for i in range(len(clean)))
    assert not any(rows[i].kept for i in range(len(clean) + len(odd), len(texts)))
    assert quality_rules.apply_rules(make_docs(["x"]).limit(0)).count() == 0


def test_prose_of_any_language_is_kept(spark):
    draw = random.Random(6)
    other = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 10))) for _ in range(90))
    rows = [("en", prose(draw, 100)) for _ in range(30)] + [("ru", other("оеаинтсрвл")) for _ in range(30)]
    rows += [("el", other("αοιετσνηυρ"))]  # too few for a reference
    noisy = " | ".join(f"C{i}#%" for i in range(200))
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, ("en", noisy), ("ru", noisy)])],
                                 "doc_id long, lang string, text string")
    assert {r.doc_id for r in quality_rules.apply_rules(docs).collect() if r.kept} == set(range(len(rows)))


def labelled_texts(bad):
    """Prose of which every third text is made bad; the words are invented for the test."""
    draw = random.Random(2)
    texts = [prose(draw, draw.randint(20, 150)) for _ in range(400)]
    return [bad(draw, t) if i % 3 == 0 else t for i, t in enumerate(texts)], [int(i % 3 == 0) for i in range(400)]


def accuracy(scored, truth):
    rows = [r for r in scored.collect() if r.held_out]
    assert rows and all(0 <= r.score <= 1 for r in rows)
    return np.mean([r.predicted == truth[r.doc_id] for r in rows])


def test_the_sample_has_one_text_of_each_id(spark):
    docs = spark.createDataFrame([(i % 20, f"text {i}") for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    sample = training_sample(docs, labels, "toxic")
    assert 0 < len(sample) <= 20 and set(sample["label"]) == {0, 1}


def test_toxicity_is_learned_from_marked_texts(spark, make_docs):
    def bad(draw, text):
        words = text.split()
        words.insert(draw.randrange(len(words)), draw.choice(["Grumblewit!", "snarkfool", "blightface,"]))
        return " ".join(words)

    texts, toxic = labelled_texts(bad)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(make_docs(texts), labels, SampleSize(per_label=300))
    assert accuracy(scored, toxic) > 0.95
    odd = toxicity.toxicity_scores(make_docs([None, "", "x " * 20_000]), labels.limit(0))
    assert odd.count() == 3


def test_toxicity_made_of_common_words_is_learned(spark, make_docs):
    def bad(draw, text):
        words = text.split()
        at = draw.randrange(len(words))
        # made up for the test: each of these words is common in clean texts, only their sequence is not
        words[at:at] = draw.choice(["this is for that", "it was by an", "are from the as"]).split()
        return " ".join(words)

    texts, toxic = labelled_texts(bad)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = [r for r in toxicity.toxicity_scores(make_docs(texts), labels, SampleSize(per_label=300)).collect() if r.held_out]
    found = [r.predicted for r in rows if toxic[r.doc_id]]
    assert np.mean(found) >= 0.9
    assert np.mean([r.predicted for r in rows if not toxic[r.doc_id]]) <= 0.1


def test_quality_is_learned_from_marked_texts(spark, make_docs):
    texts, worse = labelled_texts(lambda draw, text: text.upper().replace(" ", "!! "))
    quality = [1 - w for w in worse]
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    scored = quality_classifier.quality_scores(make_docs(texts), labels, SampleSize(per_label=300))
    assert accuracy(scored, quality) > 0.95
    odd = quality_classifier.quality_scores(make_docs([None, "", "x " * 20_000]), labels.limit(0))
    assert odd.count() == 3


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    network = toxicity.Network(draw)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    vectors, rows = draw.normal(size=(20, 16)), draw.integers(0, 20, (5, toxicity.WINDOW))
    labels = np.array([0, 1, 1, 0, 1])

    def loss():
        p = toxicity.sigmoid(network.score(network.project(vectors), rows))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in network.gradients(vectors, rows, labels)[0].items():
        weights, at = network.weights[name], tuple(draw.integers(0, n) for n in network.weights[name].shape)
        before = weights[at]
        weights[at] = before + 0.01
        above = loss()
        weights[at] = before - 0.01
        below = loss()
        weights[at] = before
        assert abs((above - below) / 0.02 - gradient[at]) < 1e-4, name
