"""Placing users against stored track factors, and answering requests from a stored model."""

from __future__ import annotations

import numpy as np

from encore.operators import factorize


def test_folded_users_are_where_the_next_half_step_would_put_them(spark):
    rng = np.random.default_rng(2)
    rows = [(u, t, int(rng.integers(1, 6))) for u in range(12) for t in range(8) if rng.random() < 0.5 or t == u % 8]
    ratings = spark.createDataFrame(rows, "user_id long, track_id long, rating int")
    start = spark.createDataFrame([(t, rng.random(3).tolist()) for t in range(8)], "id long, features array<double>")
    model = factorize.fit(ratings, start, rank=3, iterations=2)
    # A new user, who rated a track that the model doesn't know as well, and one with changed ratings.
    asking = [(77, 1, 5), (77, 2, 4), (77, 99, 5), (3, 0, 5)]
    placed = factorize.fold_in(model, spark.createDataFrame(asking, "user_id long, track_id long, rating int"), 12)
    tracks = {r.id: np.array(r.features) for r in model.tracks.collect()}
    inverse = np.linalg.inv(sum(np.outer(y, y) for y in tracks.values()) + 0.001 * 12 * np.eye(3))
    got = {r.id: r.features for r in placed.users.collect()}
    assert set(got) == {77, 3}
    np.testing.assert_allclose(got[77], inverse @ (5 * tracks[1] + 4 * tracks[2]), rtol=1e-9)
    np.testing.assert_allclose(got[3], inverse @ (5 * tracks[0]), rtol=1e-9)
