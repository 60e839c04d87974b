"""Error intervals from hashed bootstrap weights."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.evaluate import error_intervals, poisson_weights
from encore.plans import knn


def test_weights_follow_the_poisson_law():
    weights = poisson_weights(np.arange(20000), 20)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(weights.T)[0, 1:]).max() < 0.03


def test_intervals_match_the_standard_error_and_ignore_partitions(spark):
    rng = np.random.default_rng(6)
    squares = np.stack((rng.chisquare(1, 5000), rng.chisquare(1, 5000) * 1.01, np.full(5000, 4.0)), axis=1)
    errors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(squares)], "i long, squares array<double>").select(
        F.xxhash64("i").alias("key"), "squares")
    rows = error_intervals(errors, [10, 20, 30]).collect()
    again = error_intervals(errors.repartition(7), [10, 20, 30]).collect()
    np.testing.assert_allclose(np.array(rows), np.array(again), rtol=1e-9)
    for row, own in zip(rows, squares.T):
        assert row.rmse == pytest.approx(np.sqrt(own.mean()))
        half = 1.96 * own.std() / np.sqrt(len(own)) / (2 * row.rmse)
        assert (row.high - row.low) / 2 == pytest.approx(half, rel=0.25, abs=1e-9)
    # The first two are too close to call, the third is never the best.
    assert 0.05 < rows[0].best_share < 0.95 and rows[2].best_share == 0
    assert [r.rmse for r in error_intervals(errors.limit(0), [10]).collect()] == [None]


def test_sweep_has_the_same_errors(spark, sf001):
    sweep = {r.k: r.rmse for r in knn.knn_k_sweep(spark, sf001).collect()}
    rows = knn.knn_sweep_intervals(spark, sf001).collect()
    assert {r.k: pytest.approx(r.rmse) for r in rows} == sweep
    assert all(r.low <= r.high for r in rows) and sum(r.best_share for r in rows) == pytest.approx(1)
