"""Whitening against a plain eigendecomposition of the centred covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import whitening


def scatter(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize("rows", [1, 3, 40, 500])
def test_rank_one_updates_give_the_scatter(rows):
    random = np.random.default_rng(rows)
    data = random.normal(size=(rows, 8)) * [1, 1, 1, 5, 0, 0.01, 30, 2] + 1000
    data[: rows // 3] = data[0]  # repeated rows
    left, right, one_by_one = (whitening.Spectrum(8) for _ in range(3))
    left.add_vectors(data[: rows // 2 + 1])
    if rows > 1:
        right.add_vectors(data[rows // 2 + 1 :])
        left.add(right.n, right.mean, right.directions())
    for row in data:
        one_by_one.add_vectors(row[None])
    for got in (left, one_by_one):
        assert got.n == rows and got.mean == pytest.approx(data.mean(axis=0))
        assert got.directions().T @ got.directions() == pytest.approx(scatter(data), rel=1e-8, abs=1e-7 * max(1, scatter(data).max()) )
        assert got.vectors.T @ got.vectors == pytest.approx(np.eye(8), abs=1e-6)


def test_whitened_rows_equal_a_plain_decomposition(spark):
    # Invented whole numbers far from the origin, with copies of one vector, unusable rows and a column named like an output.
    random = np.random.default_rng(3)
    data = np.floor(random.normal(size=(300, 6)) * [1, 4, 9, 20, 3, 50]).astype(int) + 1_000_000
    rows = [(i, row.tolist(), "clash") for i, row in enumerate(data)] + [(1000 + i, data[0].tolist(), "clash") for i in range(200)]
    odd = [(2000, None, "clash"), (2001, [None] * 6, "clash"), (2002, [], "clash"), (2003, [1, 2], "clash")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, v string").repartition(9)
    model = whitening.fit_whitening(vectors, "x", 4)
    fitted = np.unique(data, axis=0)
    values, axes = np.linalg.eigh(scatter(fitted.astype(float)) / len(fitted))
    assert model.n == len(fitted) and model.sums == fitted.sum(axis=0).tolist()
    assert model.variances == pytest.approx(values[::-1][:4], rel=1e-12)
    assert model.trace == pytest.approx(values.sum(), rel=1e-12) and model.identity_error < 1e-10
    got = {r["id"]: r["whitened"] for r in whitening.whiten(vectors, model, "vec_id", "x").collect()}
    assert got.keys() == {r[0] for r in rows}
    signs = np.sign((model.axes * axes[:, ::-1][:, :4]).sum(axis=0))
    expected = (data - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]) * signs
    assert np.array([got[i] for i in range(len(data))]) == pytest.approx(expected, abs=1e-8)
    assert got[1000] == got[0]


def test_real_numbers_and_tables_without_variance(spark):
    random = np.random.default_rng(4)
    data = random.normal(size=(50, 3))
    data[:, 2] = data[:, 0]  # two equal columns leave two directions
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)], "id long, e array<double>")
    vectors = vectors.union(spark.createDataFrame([(99, [1.0, float("nan"), 0.0]), (98, [float("inf"), 0.0, 0.0])], vectors.schema))
    model = whitening.fit_whitening(vectors, "e", 16)
    assert len(model.variances) == 2 and model.identity_error < 1e-10
    assert whitening.whiten(vectors, model, "id", "e").count() == 50
    assert whitening.fit_whitening(vectors.filter("id = 3"), "e", 16) is None
    assert whitening.fit_whitening(vectors.filter(F.lit(False)), "e", 16) is None
