"""List quality against plain counting."""

from __future__ import annotations

import numpy as np
from encore.operators import evaluate
from encore.plans import als, knn


def test_recommended_track_has_the_best_penalised_score(spark, sf0001):
    ratings = als.export_ratings(spark, sf0001)
    model = als.fit_random(ratings)
    users = {r.id: np.array(r.features) for r in model.users.collect()}
    tracks = {r.id: np.array(r.features) for r in model.tracks.collect()}
    rated = {(r.user_id, r.track_id) for r in ratings.collect()}
    for row in als.als_recommend_job(spark, sf0001).collect():
        best = max(users[row.user_id] @ y - 5 * ((row.user_id, t) in rated) for t, y in tracks.items())
        assert abs(row.score - users[row.user_id] @ tracks[row.track_id]) < 1e-6
        assert row.score - 5 * ((row.user_id, row.track_id) in rated) > best - 1e-6


def test_holdout_counts_pairs_known_in_training(spark, sf0001):
    split = knn.train_test_split(spark, sf0001)
    train = evaluate.training(split)
    known = (evaluate.testing(split).join(train.select("user_id").distinct(), "user_id", "left_semi")
             .join(train.select("track_id").distinct(), "track_id", "left_semi"))
    assert als.als_holdout_rmse(spark, sf0001).first().n == known.count()
