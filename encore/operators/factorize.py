"""Alternating least squares over the zero-filled rating matrix.

The model fits every user x track cell, unrated cells counting as 0, with
the ridge penalty scaled by the number of rows being solved::

    x_u = (Y'Y + reg * n_users  * I)^-1 * sum_{i rated by u} r_ui * y_i
    y_i = (X'X + reg * n_tracks * I)^-1 * sum_{u who rated i} r_ui * x_u

Zeros add nothing to the right-hand sides, and every row of one half-step
shares the same small matrix, so the dense result is computed exactly from
the sparse ratings:

* the Gram matrix ``Y'Y`` is summed per partition in NumPy; only one
  rank x rank partial per partition reaches the driver, which adds them
  and inverts the small matrix;
* ratings are cut into blocks once by user and once by track
  (``encore.operators.rating_blocks``); a half-step sends each block the factor
  rows it needs and never moves a rating;
* each block sums its right-hand sides and multiplies them by that inverse in NumPy.

Training RMSE over all n_users x n_tracks cells needs no dense matrix::

    SSE = sum_rated r^2 - 2 * sum_rated r * x_u.y_i + sum_jk (X'X)_jk (Y'Y)_jk

and ``sum_rated r * x_u.y_i = sum_i y_i . c_i`` where ``c_i = (X'X + reg * n_tracks * I) y_i``
is the track step's own right-hand side.  Summed over all tracks that is a product
of two small matrices, so the error costs no extra pass.

Factor tables: ``id bigint, features array<double>``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import unit_interval_hash
from encore.operators.rating_blocks import RatingBlocks, feature_matrix
from encore.session import release, write_and_read

RANK = 15
REG = 0.001
ITERATIONS = 10

@dataclass
class RatingStats:
    n_users: int
    n_tracks: int
    sum_sq: float


@dataclass
class FactorModel:
    """Fitted factors and the training RMSE after each iteration."""
    users: DataFrame
    tracks: DataFrame
    rank: int
    history: list[float] = field(default_factory=list)


def rating_stats(ratings: DataFrame) -> RatingStats:
    """Distinct users, distinct tracks and the sum of squared ratings."""
    row = ratings.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("track_id").alias("t"),
                      F.sum(F.col("rating").cast("double") ** 2).alias("s")).first()
    return RatingStats(int(row["u"]), int(row["t"]), float(row["s"] or 0.0))


def random_factors(ids: DataFrame, kind: str, rank: int = RANK, seed: int = 0) -> DataFrame:
    """Uniform [0, 1) starting factors from a hash of (seed, kind, id, position)."""
    features = F.transform(F.sequence(F.lit(0), F.lit(rank - 1)),
                           lambda j: unit_interval_hash(F.lit(seed), F.lit(kind), F.col("id"), j))
    return ids.select(F.col("id").cast("bigint").alias("id"), features.alias("features"))


def constant_factors(ids: DataFrame, value: float = 1.0, rank: int = RANK) -> DataFrame:
    """Every factor component equal to ``value`` (a deterministic start)."""
    return ids.select(F.col("id").cast("bigint").alias("id"),
                      F.array_repeat(F.lit(float(value)), rank).alias("features"))


def gram(factors: DataFrame, rank: int) -> np.ndarray:
    """``F'F`` as a rank x rank NumPy matrix.

    Each partition reduces its rows to one rank x rank partial sum in NumPy;
    only those partials (one per partition, independent of the row count)
    reach the driver, which adds them.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            rows = feature_matrix(batch["features"], rank)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"gram": [total.ravel()]})

    partials = factors.select("features").mapInArrow(partial, "gram array<double>").collect()
    return sum((np.reshape(row["gram"], (rank, rank)) for row in partials), np.zeros((rank, rank)))


def half_step(blocks: RatingBlocks, fixed: DataFrame, fixed_gram: np.ndarray, n_solve: int, rank: int,
              reg: float = REG) -> DataFrame:
    """Solve the factors of every id that ``blocks`` are cut by, given the other side's factors.

    ``(G + reg * n_solve * I)^-1 * sum r * f`` for each row, G being the Gram matrix of ``fixed``.
    """
    return blocks.weighted_sums(fixed, rank, np.linalg.inv(fixed_gram + reg * n_solve * np.eye(rank)))


def full_rmse(sum_sq: float, cross: float, user_gram: np.ndarray, track_gram: np.ndarray,
              n_users: int, n_tracks: int) -> float:
    """RMSE over every cell from the three sufficient statistics (clamped at 0)."""
    sse = sum_sq - 2.0 * cross + float(np.sum(user_gram * track_gram))
    return float(np.sqrt(max(sse, 0.0) / (n_users * n_tracks)))


def fit(ratings: DataFrame, initial_tracks: DataFrame, rank: int = RANK, reg: float = REG,
        iterations: int = ITERATIONS, stats: RatingStats | None = None) -> FactorModel:
    """Alternate user and track steps a fixed number of times on all ratings.

    ``ratings`` (user_id, track_id, rating) should hold one rating per cell.
    Every half-step's factors are written to the shared checkpoint folder
    and read back: the next step's plan starts from those files, so plans
    stay the same size across iterations and a lost executor never replays
    more than one half-step.  Only the last factors are kept.
    """
    stats = stats or rating_stats(ratings)
    by_user = RatingBlocks.cut(ratings, "user_id", "track_id")
    by_track = RatingBlocks.cut(ratings, "track_id", "user_id")
    users, tracks = None, write_and_read(initial_tracks, "als-tracks")
    track_gram = gram(tracks, rank)
    history: list[float] = []
    for _ in range(iterations):
        replaced = [f for f in (users, tracks) if f is not None]
        users = write_and_read(half_step(by_user, tracks, track_gram, stats.n_users, rank, reg), "als-users")
        user_gram = gram(users, rank)
        tracks = write_and_read(half_step(by_track, users, user_gram, stats.n_tracks, rank, reg), "als-tracks")
        track_gram = gram(tracks, rank)
        release(*replaced)
        cross = float(np.sum((user_gram + reg * stats.n_tracks * np.eye(rank)) * track_gram))
        history.append(full_rmse(stats.sum_sq, cross, user_gram, track_gram, stats.n_users, stats.n_tracks))
    by_user.release()
    by_track.release()
    return FactorModel(users, tracks, rank, history)


def fold_in(model: FactorModel, ratings: DataFrame, n_users: int, reg: float = REG) -> FactorModel:
    """The model with factors for just the users of ``ratings``, solved from their ratings against its track factors.

    A new or changed user is placed by one ridge solve, as the next half-step of the fit would place them; the tracks stay as
    they are.  ``n_users`` is the number of users that the model was fitted on.  Ratings of tracks that
    the model doesn't know count for nothing.
    """
    known = ratings.join(model.tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
    blocks = RatingBlocks.cut(known, "user_id", "track_id")
    users = write_and_read(half_step(blocks, model.tracks, gram(model.tracks, model.rank), n_users, model.rank, reg), "folded-users")
    blocks.release()
    return FactorModel(users, model.tracks, model.rank)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def cell_scores(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """``score = x_u . y_i`` for given (user_id, track_id) pairs (two joins)."""
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("_x"))
    tracks = model.tracks.select(F.col("id").alias("track_id"), F.col("features").alias("_y"))
    return (pairs.join(users, "user_id").join(tracks, "track_id")
            .withColumn("score", dot(F.col("_x"), F.col("_y"))).drop("_x", "_y"))


def model_rmse(ratings: DataFrame, users: DataFrame, tracks: DataFrame, rank: int,
               stats: RatingStats | None = None) -> DataFrame:
    """Training RMSE of given factor tables over every user x track cell (zeros unrated).

    Uses the sufficient statistics: the rated cells' scores (one join per
    side) and the two Gram matrices; the dense grid is never built.
    Output: one row, rmse and n_cells.
    """
    spark = ratings.sparkSession
    stats = stats or rating_stats(ratings)
    model = FactorModel(users, tracks, rank)
    scored = cell_scores(ratings.select("user_id", "track_id", "rating"), model)
    cross = scored.agg(F.sum(F.col("rating") * F.col("score")).alias("c")).first()["c"] or 0.0
    user_gram, track_gram = gram(users, rank), gram(tracks, rank)
    value = full_rmse(stats.sum_sq, float(cross), user_gram, track_gram, stats.n_users, stats.n_tracks)
    return spark.createDataFrame([(value, stats.n_users * stats.n_tracks)], "rmse double, n_cells bigint")
