"""Whitening against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import whitening


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn(
        "x", whitening.whole_numbers(F.col("embedding")))


def test_whole_numbers_drop_incomplete_vectors(spark):
    odd = [[-0.0, 0.999], [float("nan"), 1], [1, None], None, [float("-inf"), 1], [-0.001, 2.5], []]
    assert [r["x"] for r in frame(spark, odd).orderBy("vec_id").collect()] == [[0, 255], None, None, None, None, [-1, 640], []]


@pytest.mark.parametrize("width", [3, 40])
def test_components_equal_the_eigenvectors_of_the_distinct_vectors(spark, width):
    rnd = np.random.default_rng(width)
    vectors = (rnd.normal(size=(300, width)) * np.linspace(3, 1, width) + 5).astype(np.float32)
    repeated = np.concatenate([vectors, np.repeat(vectors[:1], 200, axis=0)])
    df = frame(spark, [*repeated.tolist(), None])
    fit = whitening.fit_whitening(df, "x", components=4)
    x = np.floor(repeated.astype(np.float64) * 256)
    once = np.unique(x, axis=0)
    centred = once - once.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(once))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert fit.count == len(once) and fit.sums == once.sum(axis=0).tolist()
    assert fit.variances == pytest.approx(values, rel=1e-10) and fit.identity_error < 1e-9
    assert fit.total == pytest.approx((centred ** 2).sum() / len(once), rel=1e-12)
    got = df.select("vec_id", whitening.whitened(F.col("x"), fit).alias("w")).orderBy("vec_id").collect()
    assert got.pop()["w"] is None
    white, expected = np.array([r["w"] for r in got]), (x - once.mean(axis=0)) @ directions / np.sqrt(values)
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-8


def test_directions_without_variance_are_left_out(spark):
    flat = frame(spark, [[1, 2, 3], [2, 4, 3], [3, 6, 3]])
    assert len(whitening.fit_whitening(flat, "x").variances) == 1
    for few in (flat.where("vec_id = 0"), flat.where("vec_id < 0")):
        fit = whitening.fit_whitening(few, "x")
        assert len(fit.variances) == 0 and fit.count == few.count()
        assert [r["w"] for r in few.select(whitening.whitened(F.col("x"), fit).alias("w")).collect()] == [[]] * few.count()


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="from 1 to 2"):
        whitening.fit_whitening(frame(spark, [[1], [1, 2]]), "x")
