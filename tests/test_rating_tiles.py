"""Comparison and scoring in blocks against plain computations."""

from __future__ import annotations

import math
import time
from collections import defaultdict

import numpy as np
import pytest

from encore.operators import neighbors, rating_tiles
from encore.plans import knn


@pytest.fixture(scope="module")
def rated():
    rng = np.random.default_rng(5)
    return {(u, t): int(rng.integers(1, 6)) for u in range(40) for t in range(60) if rng.random() < 0.9 / (1 + t / 12)}


@pytest.fixture(scope="module")
def train(spark, rated):
    return spark.createDataFrame([(*key, r) for key, r in rated.items()], "user_id long, track_id long, rating int")


def plain_neighbours(rated, k, min_common):
    of_user = defaultdict(dict)
    for (user, track), rating in rated.items():
        of_user[user][track] = rating
    lists = {}
    for u, own in of_user.items():
        found = []
        for v, other in of_user.items():
            both = own.keys() & other.keys()
            if u != v and len(both) >= min_common:
                dot, a, b = (sum(x[t] * y[t] for t in both) for x, y in ((own, other), (own, own), (other, other)))
                found.append((-round(dot / math.sqrt(a) / math.sqrt(b), 9), v, len(both)))
        lists[u] = sorted(found)[:k]
    return of_user, lists


@pytest.mark.parametrize("block_ratings", [None, 150])
def test_nearest_users_and_their_tracks(train, rated, block_ratings):
    of_user, lists = plain_neighbours(rated, 7, 5)
    edges = rating_tiles.compare_users(train, min_common=5, k=7, block_ratings=block_ratings)
    near = neighbors.rank_neighbors(edges, 7, 5)
    got = defaultdict(list)
    for r in near.orderBy("user_id", "rank").collect():
        got[r.user_id].append((-round(r.cosine, 9), r.neighbor_id, r.n_common))
    assert got == {u: found for u, found in lists.items() if found}

    scores = neighbors.knn_scores(near, train, block_rows=block_ratings, best=3, unseen_only=True)
    best = defaultdict(dict)
    for r in scores.collect():
        best[r.user_id][r.track_id] = r.score
    for u, found in lists.items():
        sums = defaultdict(lambda: [0.0, 0.0])
        for minus, v, _ in found:
            for track, rating in of_user[v].items():
                if track not in of_user[u]:
                    sums[track][0] -= minus * rating
                    sums[track][1] -= minus
        wanted = sorted((-round(a / b, 6), t) for t, (a, b) in sums.items())[:3]
        assert sorted((-round(s, 6), t) for t, s in best[u].items())[:3] == wanted


@pytest.mark.parametrize("job", [knn.user_cosine, knn.user_pairs, knn.top_neighbors, knn.knn_top_unseen, knn.knn_predict, knn.log_to_knn_top5],
                         ids=lambda job: job.__name__)
def test_no_row_is_made_for_two_ratings_that_meet(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().toString()
    assert "_blk_a" not in plan and "rating_b" not in plan


def test_scoring_does_not_visit_tracks_that_no_neighbour_rated(spark):
    # 1,000 listeners of one track each, beside one account with a million others: a billion cells, a thousand of them rated.
    fans = spark.range(1000).selectExpr("id AS user_id", "id % 10 AS track_id", "3 AS rating")
    crowd = spark.range(1_000_000).selectExpr("5000L AS user_id", "id + 100 AS track_id", "1 AS rating")
    near = spark.range(1000).selectExpr("id AS user_id", "1 AS rank", "(id + 1) % 1000 AS neighbor_id", "0.5D AS cosine")
    began = time.monotonic()
    scores = rating_tiles.score_tracks(near, fans.unionByName(crowd), 5, block_ratings=1 << 21).collect()
    assert time.monotonic() - began < 30
    assert sorted(map(tuple, scores)) == [(u, (u + 1) % 1000 % 10, 3.0, 1) for u in range(1000)]
