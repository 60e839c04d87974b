"""The zero-filled alternating least squares model and its recommendations.

Ratings are the ratings export, scanned and deduplicated (the last line of
a user and track wins).  The model fits every user x track cell of the ids
present, unrated cells counting as 0 (see ``encore.operators.factorize``).
The best track of a user is the largest score after subtracting 5 from
every rated cell, ties going to the track seen first in the export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog, evaluate, factorize, scoring
from encore.operators.indexing import dense_index
from encore.plans.preparation import scanned_ratings
from encore.session import materialize, workspace

SEED = 42
PENALTY = 5.0
RATED_THRESHOLD = 0.5


def export_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per user and track from the export, checkpointed for the iterations."""
    deduped = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    return materialize(deduped.select("user_id", "track_id", "rating"))


def _ids(ratings: DataFrame, col: str) -> DataFrame:
    return ratings.select(F.col(col).alias("id")).distinct()


def fit_random(ratings: DataFrame, rank: int = factorize.RANK, iterations: int = factorize.ITERATIONS,
               reg: float = factorize.REG, seed: int = SEED) -> factorize.FactorModel:
    """The zero-filled model from a seeded start: track factors uniform in [0, 1)."""
    start = factorize.random_factors(_ids(ratings, "track_id"), "track", rank, seed)
    return factorize.fit(ratings, start, rank, reg, iterations)


def fit_rank1(ratings: DataFrame, iterations: int = factorize.ITERATIONS,
              reg: float = factorize.REG) -> factorize.FactorModel:
    """Rank 1 from every track factor equal to 1: a fully determined fit."""
    start = factorize.constant_factors(_ids(ratings, "track_id"), 1.0, 1)
    return factorize.fit(ratings, start, 1, reg, iterations)


def track_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-break order of tracks: their first appearance in the export."""
    first = catalog.first_seen_index(scanned_ratings(spark, tables_dir), ("track",))
    return first.select(F.col("id").alias("track_id"), "position")


def rated_cells(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """(user_id, track_id) of the cells that count as rated, for all or the given users."""
    rated = ratings.where(F.col("rating") >= RATED_THRESHOLD).select("user_id", "track_id")
    return rated if users is None else rated.join(users.select("user_id").distinct(), "user_id", "left_semi")


def recommend(model: factorize.FactorModel, ratings: DataFrame, positions: DataFrame, n: int,
              users: DataFrame | None = None, exclude_rated: bool = False) -> DataFrame:
    """The n best tracks per user over every track (rated cells penalised or excluded).

    ``users`` restricts the work to those users' factors and ratings.
    """
    user_factors = model.users.select(F.col("id").alias("user_id"), "features")
    rated = rated_cells(ratings, users)
    if users is not None:
        user_factors = user_factors.join(users.select("user_id").distinct(), "user_id", "left_semi")
    track_factors = (model.tracks.select(F.col("id").alias("track_id"), "features")
                     .join(positions, "track_id"))
    stats = user_factors.agg(F.count(F.lit(1)).alias("u")).first()
    return scoring.top_tracks_all_cells(user_factors, track_factors, rated, n, int(stats["u"]),
                                        PENALTY, exclude_rated)


def write_model(model: factorize.FactorModel, folder: str) -> str:
    """Store the factors of a model in a new folder and return it."""
    model.users.select("id", "features").write.parquet(f"{folder}/users")
    model.tracks.select("id", "features").write.parquet(f"{folder}/tracks")
    return folder


def read_model(spark: SparkSession, folder: str, rank: int = factorize.RANK) -> factorize.FactorModel:
    """The model that ``write_model`` stored."""
    return factorize.FactorModel(spark.read.parquet(f"{folder}/users"), spark.read.parquet(f"{folder}/tracks"), rank)


def _write_factors(model: factorize.FactorModel, name: str) -> str:
    return write_model(model, workspace(model.users.sparkSession, name))


def _history_frame(spark: SparkSession, history: list[float]) -> DataFrame:
    mean = sum(history) / len(history) if history else None
    rows = [(i + 1, float(v), mean) for i, v in enumerate(history)]
    return spark.createDataFrame(rows, "iteration int, rmse double, mean_rmse double")


# --- the zero-filled rank-15 model -------------------------------------------

def als_init_factors(spark: SparkSession, tables_dir: str, rank: int = factorize.RANK,
                     seed: int = SEED) -> DataFrame:
    """Seeded starting factors for every user and track present."""
    ratings = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    users = factorize.random_factors(_ids(ratings, "user_id"), "user", rank, seed)
    tracks = factorize.random_factors(_ids(ratings, "track_id"), "track", rank, seed)
    return (users.select(F.lit("user").alias("kind"), "id", "features")
            .unionByName(tracks.select(F.lit("track").alias("kind"), "id", "features")))


def als_history_job(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Fit rank 15 for 10 iterations; training RMSE after each; factors written."""
    model = fit_random(export_ratings(spark, tables_dir), seed=seed)
    _write_factors(model, "als-factors")
    return _history_frame(spark, model.history)


def _recommend_job(spark: SparkSession, tables_dir: str, users: DataFrame | None,
                   seed: int) -> DataFrame:
    ratings = export_ratings(spark, tables_dir)
    model = fit_random(ratings, seed=seed)
    folder = _write_factors(model, "als-factors")
    # Score from the written factors, so reported scores are theirs exactly.
    stored = read_model(spark, folder, model.rank)
    best = recommend(stored, ratings, track_positions(spark, tables_dir), 1, users)
    names = catalog.track_catalog(scanned_ratings(spark, tables_dir), "first")
    return best.join(names, "track_id", "left").select("user_id", "track_id", "score", "song")


def als_recommend_job(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Best single track per user (rated tracks penalised by 5) and its label."""
    return _recommend_job(spark, tables_dir, None, seed)


def als_entry_for_user(spark: SparkSession, tables_dir: str, user_id: int = 5,
                       seed: int = SEED) -> DataFrame:
    """The recommended track of one requested user id (no row for an unknown id)."""
    wanted = spark.range(1).select(F.lit(user_id).cast("bigint").alias("user_id"))
    return _recommend_job(spark, tables_dir, wanted, seed)


def als_holdout_rmse(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Hold-out RMSE of the rank-15 model fitted on the training split only."""
    deduped = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    split = materialize(evaluate.train_test_split(deduped).select("user_id", "track_id", "rating", "is_train"))
    train, test = evaluate.training(split), evaluate.testing(split)
    model = fit_random(train, seed=seed)
    scored = factorize.cell_scores(test, model)
    err = F.col("score") - F.col("rating")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n"))


# --- the rank-1 model from a fixed start -------------------------------------

def _rank1(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, factorize.FactorModel]:
    ratings = export_ratings(spark, tables_dir)
    return ratings, fit_rank1(ratings)


def als_rank1_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rank-1 factors after 10 iterations from all-ones track factors."""
    _, model = _rank1(spark, tables_dir)
    return (model.users.select(F.lit("user").alias("kind"), "id", F.col("features")[0].alias("factor"))
            .unionByName(model.tracks.select(F.lit("track").alias("kind"), "id",
                                             F.col("features")[0].alias("factor"))))


def als_rank1_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE after each rank-1 iteration, with the mean."""
    _, model = _rank1(spark, tables_dir)
    return _history_frame(spark, model.history)


def als_rated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-1 score and error of every rated cell."""
    ratings, model = _rank1(spark, tables_dir)
    scored = factorize.cell_scores(ratings, model)
    return scored.select("user_id", "track_id", "rating", "score",
                         (F.col("score") - F.col("rating")).alias("error"))


def penalize_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated cells with their rank-1 score and the score less the penalty of 5."""
    ratings, model = _rank1(spark, tables_dir)
    rated = ratings.where(F.col("rating") >= RATED_THRESHOLD)
    scored = factorize.cell_scores(rated, model)
    return scored.select("user_id", "track_id", "score", (F.col("score") - PENALTY).alias("adjusted"))


def als_top_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best track per user by penalised rank-1 score, ties to the earliest-seen track."""
    ratings, model = _rank1(spark, tables_dir)
    best = recommend(model, ratings, track_positions(spark, tables_dir), 1)
    return best.select("user_id", "track_id", "score")


def als_top_unseen(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n best never-rated tracks per user by rank-1 score."""
    ratings, model = _rank1(spark, tables_dir)
    best = recommend(model, ratings, track_positions(spark, tables_dir), n, exclude_rated=True)
    return best.select("user_id", "rank", "track_id", "score")


# --- weighted ALS: squared error on rated cells, count-scaled penalties -------

WEIGHTED_REG = 0.05


@dataclass
class WeightedModel:
    """Factors of the weighted fit, by the original ids: (user_id, features) and (track_id, features)."""
    users: DataFrame
    tracks: DataFrame


def fit_weighted(train: DataFrame, rank: int = factorize.RANK, iterations: int = factorize.ITERATIONS,
                 reg: float = WEIGHTED_REG, seed: int = SEED) -> WeightedModel:
    """Spark ML's explicit ALS: squared error on rated cells, penalty scaled by rating counts.

    That scaling (each user's and track's penalty multiplied by its number
    of ratings) is exactly the weighted objective.  The estimator takes ids in the int
    range only, so users and tracks are numbered densely first.
    """
    from pyspark.ml.recommendation import ALS

    users, tracks = dense_index(train, ["user_id"], "user"), dense_index(train, ["track_id"], "item")
    data = materialize(train.join(users, "user_id").join(tracks, "track_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.col("rating").cast("float")))
    estimator = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="item",
                    ratingCol="rating", implicitPrefs=False, nonnegative=False, seed=seed,
                    coldStartStrategy="drop", checkpointInterval=5)
    model = estimator.fit(data)
    return WeightedModel(
        users.join(model.userFactors, F.col("user") == F.col("id")).select("user_id", "features"),
        tracks.join(model.itemFactors, F.col("item") == F.col("id")).select("track_id", "features"))


def weighted_predictions(model: WeightedModel, pairs: DataFrame) -> DataFrame:
    """Predictions for pairs whose user and track both have factors (others dropped)."""
    as_double = lambda features: F.col(features).cast("array<double>")
    return (pairs.select("user_id", "track_id")
            .join(model.users.withColumnRenamed("features", "_x"), "user_id")
            .join(model.tracks.withColumnRenamed("features", "_y"), "track_id")
            .select("user_id", "track_id", factorize.dot(as_double("_x"), as_double("_y")).alias("prediction")))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    return materialize(evaluate.train_test_split(deduped).select("user_id", "track_id", "rating", "is_train"))


def als_weighted(spark: SparkSession, tables_dir: str, reg: float = WEIGHTED_REG,
                 seed: int = SEED) -> DataFrame:
    """Weighted ALS fitted on the training split; predictions for the test pairs it can score.

    User and track factors are written to a workspace folder.
    """
    split = _split(spark, tables_dir)
    model = fit_weighted(evaluate.training(split), reg=reg, seed=seed)
    folder = workspace(spark, "weighted-als")
    model.users.write.parquet(f"{folder}/users")
    model.tracks.write.parquet(f"{folder}/tracks")
    stored = WeightedModel(spark.read.parquet(f"{folder}/users"), spark.read.parquet(f"{folder}/tracks"))
    return weighted_predictions(stored, evaluate.testing(split))


def model_comparison(spark: SparkSession, tables_dir: str, k: int = 20, reg: float = WEIGHTED_REG,
                     seed: int = SEED) -> DataFrame:
    """Hold-out RMSE and n of the neighbour model, the user-mean baseline and weighted ALS."""
    from encore.plans import knn

    split = _split(spark, tables_dir)
    train, test = evaluate.training(split), evaluate.testing(split)
    means = evaluate.user_means(train)
    knn_row = (evaluate.knn_sweep(test, knn.neighbor_lists(train), train, means, [k])
               .select(F.lit("knn").alias("model"), "rmse", "n"))
    mean_row = evaluate.mean_baseline(test, means).select(F.lit("user_mean").alias("model"), "rmse", "n")
    preds = weighted_predictions(fit_weighted(train, reg=reg, seed=seed), test)
    als_row = evaluate.rmse(preds, test).select(F.lit("als_weighted").alias("model"), "rmse", "n")
    return knn_row.unionByName(mean_row).unionByName(als_row)
