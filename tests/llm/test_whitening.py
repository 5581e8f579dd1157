import numpy as np
import pytest

from ledgerlake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def as_whole(vectors):
    return np.floor(1024 * np.array(vectors, dtype=float)) + 100_000


def check(spark, vectors, components):
    data = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    found = {(r.vec_id, r.component): r for r in whitening.whitened(data, components=components).collect()}
    x = as_whole(vectors)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == len(vectors) * components
    for c in range(1, components + 1):
        expected = (x - x.mean(axis=0)) @ directions[:, -c] / np.sqrt(values[-c])
        got = np.array([found[i, c].whitened for i in range(len(x))])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-6
        assert found[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-6)
    sums = [int(s) for s in x.sum(axis=0)]
    for i, row in enumerate(x):
        exact = sum((len(x) * int(a) - s) ** 2 for a, s in zip(row, sums))
        assert found[i, 1].deviation == (exact if exact < 2**63 else None)
    assert found[0, 1].identity_error < 1e-6 and found[0, 1].n == len(x)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(0)
    check(spark, (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist(), 4)


def test_large_entries_stay_exact(spark):
    rng = np.random.default_rng(1)
    check(spark, (rng.normal(size=(40, 3)) * [1, 1e7, 1e9]).tolist(), 2)


def test_covariance_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(50, 4)) * 1e5).tolist()
    n, sums, matrix = whitening.covariance(spark.createDataFrame([(0, v, "") for v in vectors], SCHEMA), "embedding")
    x = [[int(v) for v in row] for row in as_whole(vectors)]
    for i in range(4):
        for j in range(4):
            exact = sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x)
            assert matrix[i, j] == exact / n**3


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0], "x"), (1, None, "x"), (2, [1.0, None], "x"), (3, [nan, 1.0], "x"), (4, [1.0, -inf], "x"),
            (5, [1.0], "x"), (6, [], "x"), (None, [3.0, 2.0], "x"), (0, [1.0, 2.0], "x")]
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id is None, r.vec_id, r.component) for r in found if r.vec_id is not None) == [
        (False, 0, 1), (False, 0, 1), (False, 0, 2), (False, 0, 2)]
    first = {abs(r.whitened) for r in found if r.component == 1}
    assert sorted(round(v, 6) for v in first) == [round(0.5**0.5, 6), round(2**0.5, 6)]
    assert {r.whitened for r in found if r.component == 2} == {None} and found[0].n == 3
    assert whitening.whitened(spark.createDataFrame(rows[1:5], SCHEMA)).count() == 0
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    same = whitening.whitened(spark.createDataFrame([rows[0]], SCHEMA)).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in same] == [(None, 0, 0.0)] * 2
    whitening.whitened(spark.createDataFrame([(0, [1e300, 1.0], ""), (1, [-1e300, 2.0], "")], SCHEMA)).collect()
