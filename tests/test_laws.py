"""Jobs without one fixed answer checked by their laws and error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import evaluate
from encore.plans import als, approximate, incremental, knn, preparation, preparation_sql
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_sketched_distinct_counts_within_five_percent(spark, tables):
    exact = preparation.dataset_stats(spark, tables).first()
    approx = approximate.approx_dataset_stats(spark, tables).first()
    assert approx.n_rows == exact.n_rows
    for col in ("n_users", "n_tracks"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_sketched_listeners_within_bound(spark, tables):
    approx = {r.track_key: (r.plays, r.listeners)
              for r in approximate.approx_track_listeners(spark, tables).collect()}
    plays = preparation.clean_plays(spark, tables)
    exact = {r.track_key: (r.p, r.l) for r in plays.groupBy("track_key").agg(
        F.count(F.lit(1)).alias("p"), F.count_distinct("user_key").alias("l")).collect()}
    assert approx.keys() == exact.keys()
    for key, (p, listeners) in exact.items():
        got_p, got_l = approx[key]
        assert got_p == p
        assert abs(got_l - listeners) <= (1 if listeners < 20 else 0.05 * listeners)


def test_count_quantiles_are_actual_values_near_exact_rank(spark, tables):
    got = {r.user_key: r for r in approximate.approx_count_quantiles(spark, tables).collect()}
    counts = {}
    for r in preparation.play_counts(spark, tables).collect():
        counts.setdefault(r.user_key, []).append(r.play_count)
    assert got.keys() == counts.keys()
    for user, values in counts.items():
        values = sorted(values)
        n = len(values)
        row = got[user]
        assert row.n_rows == n and row.max_count == values[-1]
        tol = max(1, 0.01 * n)
        for p, q in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert q in values
            exact_rank = max(1, math.ceil(p * n))
            first, last = values.index(q) + 1, n - values[::-1].index(q)
            assert first - tol <= exact_rank <= last + tol, (user, p, q)


def test_sample_is_reproducible_and_bounded(spark, tables):
    a = {tuple(r) for r in approximate.sample_ratings(spark, tables, 0.1, 7).collect()}
    b = {tuple(r) for r in approximate.sample_ratings(spark, tables, 0.1, 7).collect()}
    assert a == b
    full = {tuple(r) for r in preparation.dedupe_ratings(spark, tables)
            .select("user_id", "track_id", "rating").collect()}
    assert a <= full
    n = len(full)
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_weighted_als_beats_mean_on_training_cells(spark, tables):
    split = knn.train_test_split(spark, tables)
    train = evaluate.training(split)
    model = als.fit_weighted(train)
    preds = als.weighted_predictions(model, train)
    fit_rmse = evaluate.rmse(preds, train).first().rmse
    base = evaluate.mean_baseline(train, evaluate.user_means(train)).first().rmse
    assert fit_rmse <= base
    test_preds = als.als_weighted(spark, tables).collect()
    assert all(math.isfinite(r.prediction) for r in test_preds)
    known_users = {r.user_id for r in train.select("user_id").distinct().collect()}
    known_tracks = {r.track_id for r in train.select("track_id").distinct().collect()}
    assert all(r.user_id in known_users and r.track_id in known_tracks for r in test_preds)


def test_model_comparison_rows(spark, tables):
    rows = {r.model: r for r in als.model_comparison(spark, tables).collect()}
    knn_row = knn.knn_holdout_rmse(spark, tables).first()
    base = knn.user_mean_baseline(spark, tables).first()
    assert abs(rows["knn"].rmse - knn_row.rmse) < 1e-9 and rows["knn"].n == knn_row.n
    assert abs(rows["user_mean"].rmse - base.rmse) < 1e-9 and rows["user_mean"].n == base.n
    assert rows["als_weighted"].rmse >= 0 and math.isfinite(rows["als_weighted"].rmse)


def test_als_history_and_init_are_reproducible(spark, tables):
    a = als.als_history_job(spark, tables).orderBy("iteration").collect()
    b = als.als_history_job(spark, tables).orderBy("iteration").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert len(a) == 10 and all(r.rmse >= 0 for r in a)
    assert abs(a[0].mean_rmse - np.mean([r.rmse for r in a])) < 1e-12
    init = als.als_init_factors(spark, tables).collect()
    assert all(len(r.features) == 15 and all(0 <= v < 1 for v in r.features) for r in init)


def test_incremental_merge_equals_batch_bins_and_reruns_are_no_ops(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    store = spark.sparkContext._jsc.sc().getCheckpointDir().get() + "/merge-test"
    result = incremental.incremental_ratings_merge(spark, tables, store)
    assert_same_rows(result, preparation_sql.BIN_RATINGS_SQL, tables)
    again = incremental.incremental_ratings_merge(spark, tables, store)
    assert_same_rows(again, preparation_sql.BIN_RATINGS_SQL, tables)


def test_hashed_neighbours_are_true_similarities_with_good_recall(spark, tables):
    approx = {(r.user_id, r.neighbor_id): (r.cosine, r.n_common, r.rank)
              for r in knn.approx_similar_users(spark, tables, k=10).collect()}
    exact_pairs = {}
    for r in knn.user_cosine(spark, tables).collect():
        exact_pairs[(r.user_a, r.user_b)] = exact_pairs[(r.user_b, r.user_a)] = (r.cosine, r.n_common)
    for pair, (cosine, n_common, _) in approx.items():
        assert abs(exact_pairs[pair][0] - cosine) < 1e-12 and exact_pairs[pair][1] == n_common >= 10
    exact_top = {(r.user_id, r.neighbor_id) for r in knn.top_neighbors(spark, tables, k=10).collect()}
    assert len(set(approx) & exact_top) >= 0.9 * len(exact_top)
