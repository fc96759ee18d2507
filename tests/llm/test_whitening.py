"""Whitening against the eigenvectors of the covariance, on vectors made up for the test."""

import numpy as np
import pytest

from cadenza.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def plain(vectors):
    """Whole-number vectors by id, the fit list, and its eigenvalues and vectors."""
    x = {i: np.floor(64 * np.float32(v).astype(float)).astype(np.int64) + 1_000_000 for i, v in vectors}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    centred = fit - fit.mean(axis=0)
    values, lines = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, fit, values[::-1], lines[:, ::-1]


@pytest.mark.parametrize("kind", ["plain", "uneven", "dependent"])
def test_whitening_equals_eigenvectors(spark, kind):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 20)) * np.linspace(1, 4, 20)
    if kind == "uneven":
        data *= np.logspace(0, 4, 20)
    if kind == "dependent":
        # Whole steps, so that rounding down keeps the sums exact.
        data = np.round(data * 4) / 4
        data[:, 5:] = data[:, :1] + data[:, 1:2]
    good = list(enumerate(data.tolist())) + [(900 + i, data[0].tolist()) for i in range(40)]
    bad = [(1000, None), (1001, [None, *data[0][1:].tolist()]), (1002, [float("nan")] * 20), (1003, [float("-inf")] * 20), (1004, []), (1005, [1.0, 2.0])]
    rows = [(i, v, "a", None) for i, v in good + bad]
    out = whitening.whiten(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), components=16).toPandas()
    x, fit, values, lines = plain(good)
    rank = 5 if kind == "dependent" else 16
    assert len(out) == len(good) * rank and set(out.vec_id) == {i for i, _ in good} and set(out.n) == {len(fit)}
    assert out.identity_error.max() < 1e-6
    sums = fit.sum(axis=0)
    for i, rows_of in out.groupby("vec_id"):
        assert set(rows_of.deviation) == {sum(int(len(fit) * a - s) ** 2 for a, s in zip(x[i].tolist(), sums.tolist(), strict=True))}
    wide = out.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    ids = wide.index.to_numpy()
    expected = (np.array([x[i] for i in ids]) - fit.mean(axis=0)) @ lines[:, :rank] / np.sqrt(values[:rank])
    signs = np.sign((wide.to_numpy() * expected).sum(axis=0))
    assert np.allclose(wide.to_numpy() * signs, expected, atol=1e-6)
    shares = out.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[:rank] / values.sum(), rtol=1e-6)


def test_vectors_without_variance(spark):
    assert whitening.whiten(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(3)], SCHEMA)
    assert whitening.whiten(spark, same).count() == 0


def test_whitened_embeddings_of_a_folder(spark, data_root):
    out = queries.whitened_embeddings(spark, f"{data_root}/sf0.001").toPandas()
    assert out.groupby("vec_id").size().eq(16).all() and out.identity_error.max() < 1e-6
