"""Rating blocks: sums over blocks equal plain sums, and half-steps leave ratings in place."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators.rating_blocks import RatingBlocks

RANK = 3


def cells(rng):
    """Ratings in which one user rates everything and one track is rated by everyone."""
    return [(u, t, int(rng.integers(1, 6))) for u in range(40) for t in range(30) if u == 7 or t == 3 or rng.random() < 0.1]


@pytest.mark.parametrize("block_ratings, n_blocks", [(1 << 19, 1), (11, None)])
def test_sums_equal_plain_sums_and_ratings_stay(spark, capfd, block_ratings, n_blocks):
    rng = np.random.default_rng(5)
    rated, matrix = cells(rng), rng.random((RANK, RANK))
    factors = rng.random((30, RANK))
    ratings = spark.createDataFrame(rated, "user_id long, track_id long, rating int")
    fixed = spark.createDataFrame([(t, factors[t].tolist()) for t in range(30)], "id long, features array<double>")
    blocks = RatingBlocks.cut(ratings, "user_id", "track_id", block_ratings)
    assert n_blocks is None or blocks.ratings.count() == n_blocks
    solved = blocks.weighted_sums(fixed, RANK, matrix)
    wanted = np.zeros((40, RANK))
    for u, t, r in rated:
        wanted[u] += r * matrix @ factors[t]
    got = {row.id: row.features for row in solved.collect()}
    assert sorted(got) == sorted({u for u, _, _ in rated})
    np.testing.assert_allclose([got[u] for u in sorted(got)], wanted[sorted(got)])

    # Between the stored blocks and the place where they meet the factors nothing is exchanged.
    solved.explain()
    plan = capfd.readouterr().out
    lines = plan[plan.index("FlatMapCoGroups"):].splitlines()
    first_scan = next(i for i, line in enumerate(lines) if "InMemoryTableScan" in line)
    assert not any("Exchange" in line for line in lines[:first_scan])
    blocks.release()


def test_no_ratings_give_no_factors(spark):
    none = spark.createDataFrame([], "user_id long, track_id long, rating int")
    fixed = spark.createDataFrame([(1, [1.0] * RANK)], "id long, features array<double>")
    assert RatingBlocks.cut(none, "user_id", "track_id").weighted_sums(fixed, RANK, np.eye(RANK)).count() == 0
