"""Operators on small hand-built rows with values worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from encore.operators import evaluate, factorize, lsh, neighbors, scoring
from encore.operators.indexing import dense_index
from encore.plans import als


def test_dense_index_matches_sorted_rank(spark):
    keys = [f"k{i:04d}" for i in range(500)] * 3 + [None]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = {r.key: r.idx for r in dense_index(df, ["key"], "idx", num_partitions=5).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(k for k in set(keys) if k is not None))}
    expected[None] = 0
    assert got == expected


# Training ratings of the neighbour example: users 0-3, tracks 0-4.
TRAIN = [(0, 0, 5), (0, 1, 3), (0, 2, 4),
         (1, 0, 5), (1, 1, 3), (1, 3, 1),
         (2, 0, 1), (2, 1, 5), (2, 2, 2), (2, 3, 4), (2, 4, 5),
         (3, 4, 2)]
TEST = [(0, 3, 2), (0, 4, 4), (1, 2, 3), (3, 0, 1), (9, 0, 3)]


@pytest.fixture(scope="module")
def knn_model(spark):
    train = spark.createDataFrame(TRAIN, "user_id long, track_id long, rating int")
    test = spark.createDataFrame(TEST, "user_id long, track_id long, rating int")
    sim = neighbors.user_cosine(train)
    lists = neighbors.top_neighbors(sim, k=200, min_common=2)
    return train, test, sim, lists


def test_cosine_over_co_rated_tracks(knn_model):
    _, _, sim, _ = knn_model
    got = {(r.user_a, r.user_b): (round(r.cosine, 6), r.n_common) for r in sim.collect()}
    assert got[(0, 1)] == (1.0, 2)
    assert got[(0, 2)] == (0.722957, 3)
    assert got[(1, 2)] == (0.625969, 3)
    assert got[(2, 3)] == (1.0, 1)


def test_salted_join_equals_plain_join(spark):
    rng = np.random.default_rng(7)
    rows = [(int(u), int(t), int(rng.integers(1, 6))) for u in range(60) for t in range(12)
            if rng.random() < (0.9 if t == 0 else 0.3)]
    train = spark.createDataFrame(rows, "user_id long, track_id long, rating int")
    salted = neighbors.user_cosine(train, block_rows=4)
    plain = neighbors.user_cosine(train, block_rows=10_000)
    key = lambda r: (r.user_a, r.user_b, round(r.cosine, 9), r.n_common)
    assert sorted(map(key, salted.collect())) == sorted(map(key, plain.collect()))


@pytest.mark.parametrize("min_common", [2, 5, 10])
def test_users_with_large_overlaps_are_found_without_joining_hits(spark, min_common):
    rng = np.random.default_rng(11)
    rows = [(int(u), int(t), int(rng.integers(1, 6))) for u in range(50) for t in range(40) if rng.random() < 0.95 / (1 + t / 6)]
    train = spark.createDataFrame(rows, "user_id long, track_id long, rating int")
    key = lambda r: (r.user_a, r.user_b, round(r.cosine, 12), r.n_common)
    every = neighbors.user_cosine(train).where(F.col("n_common") >= min_common)
    assert sorted(map(key, neighbors.user_cosine(train, min_common, 16, skip_hits=True).collect())) == sorted(map(key, every.collect()))


def test_neighbour_order_and_predictions(spark, knn_model):
    train, test, _, lists = knn_model
    order = {}
    for r in lists.orderBy("user_id", "rank").collect():
        order.setdefault(r.user_id, []).append(r.neighbor_id)
    assert order == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    means = evaluate.user_means(train)
    preds = neighbors.knn_predictions(test, lists, train, means, [1, 2]).collect()
    got = {(r.user_id, r.track_id): (round(r.prediction_1, 6), round(r.prediction_2, 6)) for r in preds}
    assert got[(0, 3)] == (2.0, 3.090966)
    assert got[(0, 4)] == (4.0, 5.6)
    assert got[(1, 2)] == (3.0, 2.461025)
    assert got[(3, 0)] == (2.0, 2.0)
    assert got[(9, 0)] == (0.0, 0.0)
    sweep = {r.k: round(r.rmse, 6) for r in evaluate.knn_sweep(test, lists, train, means, [1, 2, 3]).collect()}
    assert sweep == {1: 1.414214, 2: 1.675751, 3: 1.675751}


def test_empty_holdout_gives_null_rmse(spark):
    pred = spark.createDataFrame([], "user_id long, track_id long, prediction double")
    actual = spark.createDataFrame([(1, 1, 3)], "user_id long, track_id long, rating int")
    row = evaluate.rmse(pred, actual).first()
    assert row.n == 0 and row.rmse is None


# Ratings of the factorisation example: users 0-2, tracks 0-3.
ALS_RATINGS = [(0, 0, 5), (0, 1, 3), (0, 3, 1), (1, 0, 4), (1, 3, 1), (2, 1, 1), (2, 2, 5)]


def test_rank1_updates_match_hand_values(spark):
    ratings = spark.createDataFrame(ALS_RATINGS, "user_id long, track_id long, rating int")
    start = factorize.constant_factors(spark.range(4).select(F.col("id")), 1.0, 1)
    model = factorize.fit(ratings, start, rank=1, iterations=3)
    users = [round(r.features[0], 6) for r in model.users.orderBy("id").collect()]
    tracks = [round(r.features[0], 6) for r in model.tracks.orderBy("id").collect()]
    assert users == [2.499794, 1.601125, 0.701648]
    assert tracks == [2.030692, 0.88099, 0.37687, 0.440538]
    assert [round(v, 6) for v in model.history] == [1.65477, 1.584351, 1.560933]
    positions = spark.createDataFrame([(t, t) for t in range(4)], "track_id long, position long")
    factors_u = model.users.select(F.col("id").alias("user_id"), "features")
    factors_t = model.tracks.select(F.col("id").alias("track_id"), "features").join(positions, "track_id")
    best = scoring.top_tracks_all_cells(factors_u, factors_t, ratings.select("user_id", "track_id"),
                                        1, 3, penalty=5.0, block_size=2)
    got = {r.user_id: (r.track_id, round(r.score, 6)) for r in best.collect()}
    assert got == {0: (2, 0.942098), 1: (1, 1.410575), 2: (0, 1.424831)}


def test_dense_factorisation_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n_u, n_t, rank, reg = 9, 7, 3, 0.001
    cells = [(u, t, int(rng.integers(1, 6))) for u in range(n_u) for t in range(n_t) if rng.random() < 0.4]
    cells += [(u, u % n_t, 2) for u in range(n_u) if not any(c[0] == u for c in cells)]
    ids_t = sorted({t for _, t, _ in cells})
    ids_u = sorted({u for u, _, _ in cells})
    dense = np.zeros((len(ids_u), len(ids_t)))
    for u, t, r in cells:
        dense[ids_u.index(u), ids_t.index(t)] = r
    y = rng.random((len(ids_t), rank))
    ratings = spark.createDataFrame(cells, "user_id long, track_id long, rating int")
    start = spark.createDataFrame([(t, y[i].tolist()) for i, t in enumerate(ids_t)],
                                  "id long, features array<double>")
    model = factorize.fit(ratings, start, rank=rank, iterations=4, reg=reg)
    expected_rmse = []
    for _ in range(4):
        x = np.linalg.solve(y.T @ y + reg * len(ids_u) * np.eye(rank), (dense @ y).T).T
        y = np.linalg.solve(x.T @ x + reg * len(ids_t) * np.eye(rank), (dense.T @ x).T).T
        expected_rmse.append(math.sqrt(((dense - x @ y.T) ** 2).mean()))
    got_x = np.array([r.features for r in model.users.orderBy("id").collect()])
    np.testing.assert_allclose(got_x, x, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(model.history, expected_rmse, rtol=1e-6)


def test_ratings_scan_rules(spark):
    from encore.sources.ratings_csv import RATINGS_HEADER, scan_ratings, scan_track_names

    # Made-up export lines covering quoting, repeated headers and malformed rows.
    lines = [RATINGS_HEADER,
             "0,One :by Alpha,3,0,0,5",
             '2,"Yes, No :by Alpha",2,0,2,3',
             '3,"""Quoted"" :by Alpha",1,1,0,3',
             "5,  :by Alpha,1,1,3,3",
             RATINGS_HEADER,
             "6,Bad :by Alpha,1,1,x,3",
             "7,New :by Alpha,1,1,9,3.0",
             "",
             "8,Cut :by Alpha,1,1",
             "9,Extra,field :by Alpha,1,1,4,2"]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    rows = {r.row_id: (r.song, r.user_id, r.track_id, r.rating) for r in scan_ratings(df).collect()}
    assert rows == {0: ("One :by Alpha", 0, 0, 5), 2: ("Yes, No :by Alpha", 0, 2, 3),
                    3: ('"Quoted" :by Alpha', 1, 0, 3), 5: ("  :by Alpha", 1, 3, 3)}
    assert sorted(r.row_id for r in scan_ratings(df, drop_comma_labels=True).collect()) == [0, 3, 5]
    names = {r.row_id: r.track_id for r in scan_track_names(df).collect()}
    assert names == {0: 0, 2: 2, 3: 0, 5: 3, 7: 9}


def test_log_line_parsing_rules(spark):
    from encore.sources.listen_log import log_line_rejects, parse_log_lines

    # Made-up dump lines covering quoting, missing tokens and wrong field counts.
    tab = "\t"
    lines = [tab.join(["u1", "2026-01-01T00:00:00Z", "a1", "Alpha", "t1", "One"]),
             tab.join(["u1", "2026-01-01T00:00:01Z", "", "Bëta", "t2", '"Two ""live"""']),
             tab.join(["u2", "NA", "null", "N/A", "t3", "Mirror (12\" Mix)"]),
             tab.join(["u3", "2026-01-01T00:00:02Z", "a1", "Alpha"]),
             tab.join(["u4", "x", "a1", "Alpha", "t4", "Four", "extra"]),
             ""]
    df = spark.createDataFrame([("d.tsv", i + 1, line) for i, line in enumerate(lines)],
                               "source_file string, line_no long, line string")
    got = {r.line_no: tuple(r)[2:] for r in parse_log_lines(df).collect()}
    assert got == {
        1: ("u1", "2026-01-01T00:00:00Z", "a1", "Alpha", "t1", "One"),
        2: ("u1", "2026-01-01T00:00:01Z", None, "Bëta", "t2", 'Two "live"'),
        3: ("u2", None, None, None, "t3", 'Mirror (12" Mix)'),
        4: ("u3", "2026-01-01T00:00:02Z", "a1", "Alpha", None, None),
    }
    rejects = {r.line_no: r.reason for r in log_line_rejects(df).collect()}
    assert rejects == {5: "too_many_fields", 6: "blank"}


def test_salted_scores_of_a_neighbour_shared_by_all(spark):
    lists = spark.createDataFrame([(u, 1, 0, 0.5 + u / 1000) for u in range(1, 200)],
                                  "user_id long, rank int, neighbor_id long, cosine double")
    train = spark.createDataFrame([(0, t, t % 5 + 1) for t in range(70)], "user_id long, track_id long, rating int")
    plain, salted = (sorted(map(tuple, neighbors.knn_scores(lists, train, block_rows=size).collect())) for size in (10**6, 16))
    assert plain == salted and len(plain) == 199 * 70


def test_a_crowded_band_gives_every_pair(spark):
    signatures = spark.range(230).select(F.col("id").alias("user_id"), F.lit(5).cast("long").alias("signature"))
    assert lsh.candidate_pairs(signatures, block_rows=50).count() == 230 * 229 // 2


def test_weighted_factorisation_takes_large_ids(spark):
    rows = [(2**40 + u, -(2**35) - t, (u * t) % 5 + 1) for u in range(12) for t in range(9) if (u + t) % 3]
    train = spark.createDataFrame(rows, "user_id long, track_id long, rating int")
    got = als.weighted_predictions(als.fit_weighted(train, rank=4), train).collect()
    assert {(r.user_id, r.track_id) for r in got} == {r[:2] for r in rows}


@pytest.mark.parametrize("exclude", [False, True])
def test_pruned_ranking_equals_all_scores(spark, exclude):
    rng = np.random.default_rng(4)
    users, tracks = rng.normal(size=(30, 4)), rng.normal(size=(90, 4)) * rng.pareto(1, (90, 1))
    rated = {(u, t) for u in range(30) for t in range(90) if u == 3 or rng.random() < 0.1}
    frame = lambda name, x, *more: spark.createDataFrame(
        [(i, row.tolist(), *(i for _ in more)) for i, row in enumerate(x)], ", ".join((f"{name} long, features array<double>", *more)))
    best = scoring.top_tracks_all_cells(
        frame("user_id", users), frame("track_id", tracks, "position long"),
        spark.createDataFrame(sorted(rated), "user_id long, track_id long"), 3, 30, 5.0, exclude, block_size=8)
    got = {(r.user_id, r["rank"]): r.track_id for r in best.collect()}
    scores = users @ tracks.T
    expected = {}
    for u in range(30):
        cells = [(-round(scores[u, t] - 5.0 * ((u, t) in rated), 9), t) for t in range(90) if not (exclude and (u, t) in rated)]
        expected |= {(u, k + 1): t for k, (_, t) in enumerate(sorted(cells)[:3])}
    assert got == expected


def test_only_requested_users_ratings_are_ranked(spark):
    ratings = spark.createDataFrame([(u, t, 3) for u in range(20) for t in range(5)], "user_id long, track_id long, rating int")
    assert als.rated_cells(ratings, spark.range(7, 8).withColumnRenamed("id", "user_id")).count() == 5
    assert als.rated_cells(ratings).count() == 100


def test_rounds_visit_few_blocks_and_keep_the_best_tracks(spark, monkeypatch):
    """Most tracks are short, so users are finished long before the last of the 40 blocks."""
    rng = np.random.default_rng(4)
    users, tracks = rng.normal(size=(30, 4)), rng.normal(size=(200, 4)) / (1 + np.arange(200)[:, None] / 8)
    rows = lambda matrix: [(i, row.tolist(), i) for i, row in enumerate(matrix)]
    visited = []

    def counting(visits, *rest, score=scoring._score_blocks):
        visited.append(visits.count())
        return score(visits, *rest)

    monkeypatch.setattr(scoring, "_score_blocks", counting)
    monkeypatch.setattr(scoring, "ROUND_GROWTH", 2)
    best = scoring.top_tracks_all_cells(
        spark.createDataFrame(rows(users), "user_id long, features array<double>, position long").drop("position"),
        spark.createDataFrame(rows(tracks), "track_id long, features array<double>, position long"),
        spark.createDataFrame([(0, 0)], "user_id long, track_id long"), 2, 30, 5.0, block_size=5).collect()
    scores = users @ tracks.T
    scores[0, 0] -= 5
    wanted = np.argsort(-scores, axis=1)[:, :2]
    assert {(r.user_id, r.rank): r.track_id for r in best} == {(u, k + 1): wanted[u, k] for u in range(30) for k in range(2)}
    assert visited[0] == 30 and sum(visited) < 30 * 40 / 3
