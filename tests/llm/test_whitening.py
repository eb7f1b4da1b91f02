"""Whitened embeddings against a dense eigendecomposition."""

import numpy as np
import pytest

from boletim.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x long, n long, component int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 7, 7, 7)
                                  for i, v in enumerate(vectors)], SCHEMA)


def whitened(rows):
    vectors = whitening.whole_vectors(rows)
    return whitening.whiten(vectors, whitening.fit(vectors)).toPandas().sort_values(["component", "vec_id"])


@pytest.mark.parametrize("dimensions,decay", [(40, 0.8), (40, 0.97), (6, 0.5), (2, 0.5)])
def test_components_equal_a_dense_decomposition(spark, dimensions, decay):
    r = np.random.default_rng(dimensions)
    vectors = [*(r.standard_normal((300, dimensions)) * 3 * decay**np.arange(dimensions) + 0.7)]
    vectors += [vectors[0]] * 50  # copies count once in the fit
    odd = [None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("-inf"), *vectors[0][1:]]]
    got = whitened(table(spark, vectors + odd))
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    once = np.unique(x, axis=0)
    n, sums = len(once), once.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    assert len(got) == len(vectors) * min(4, dimensions)
    assert got.identity_error.max() < 1e-8
    for component, rows in got.groupby("component"):
        want = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        want *= np.sign(want[0]) * np.sign(rows.whitened.iloc[0])
        np.testing.assert_allclose(rows.whitened, want, atol=1e-8)
        np.testing.assert_allclose(rows.explained, values[-component] / values.sum(), rtol=1e-9)
        assert rows.deviation.tolist() == ((n * x - sums)**2).sum(axis=1).tolist() and set(rows.n) == {n}


def test_vectors_without_variance_have_no_components(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3, [[]]):
        assert len(whitened(table(spark, vectors))) == 0
    line = whitened(table(spark, [[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [2.0, 4.0, 5.0], [3.0, 6.0]]))
    assert set(line.component) == {1, 2} and len(line) == 8  # the shorter vector ends in a zero


def test_components_too_large_for_whole_numbers_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        whitened(table(spark, [[3e38, 1.0], [1.0, 2.0]]))
