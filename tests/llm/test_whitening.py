"""Whitening against a dense eigendecomposition, on vectors made up here."""

import numpy as np

from sponsorpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_components_match_a_dense_decomposition(spark):
    rnd = np.random.default_rng(1)
    data = rnd.standard_normal((500, 40)) @ np.diag(np.linspace(1, 2, 40))
    data[:, 3] *= 9
    rows = [(i, v.tolist(), "r") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), "copy") for i in range(300)]
    odd = [(2000, None, ""), (2001, [], ""), (2002, [1.0] * 39 + [None], ""), (2003, [float("nan")] * 40, ""), (2004, [float("inf")] * 40, ""), (2005, [1.0], "")]
    vectors = whitening.fixed_point(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    found = whitening.whiten(vectors, whitening.fit(vectors)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i, *_ in rows for c in (1, 2, 3, 4)]
    x = np.floor(256 * np.array([v for _, v, _ in rows], np.float32).astype(float))
    fitted = x[:500]
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.allclose(whitened * np.sign(whitened[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose([r.explained for r in found[:4]], values[::-1][:4] / values.sum())
    assert [r.deviation for r in found[::4]] == np.square(500 * x - fitted.sum(axis=0)).sum(axis=1).astype(int).tolist()
    assert {r.n for r in found} == {500} and max(r.identity_error for r in found) < 1e-9


def test_tables_without_variance_give_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    for table in (same, same.limit(0)):
        vectors = whitening.fixed_point(table)
        assert whitening.whiten(vectors, whitening.fit(vectors)).count() == 0


def test_vectors_with_few_dimensions_or_large_entries(spark):
    rows = [(i, [float(i), float(i * i), 1e15 * (i % 2)], "") for i in range(9)]
    vectors = whitening.fixed_point(spark.createDataFrame(rows, SCHEMA))
    found = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    assert {r.component for r in found} <= {1, 2, 3} and all(r.deviation is None for r in found)
