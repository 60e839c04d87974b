"""Hold-out evaluation: the split, user means, RMSE, neighbourhood-size sweeps."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.hashing import split_bucket
from encore.operators.neighbors import knn_predictions

DEFAULT_KS = list(range(10, 130, 10))


def train_test_split(ratings: DataFrame, train_buckets: int = 7, buckets: int = 10,
                     seed: str | None = None) -> DataFrame:
    """Add ``is_train``: a rating is training when its MD5 bucket is below 7 of 10.

    The bucket depends only on (user_id, track_id) and the optional seed, so
    the split is reproducible and independent of partitioning.
    """
    bucket = split_bucket("user_id", "track_id", buckets, seed)
    return ratings.withColumn("is_train", bucket < train_buckets)


def training(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_train")).drop("is_train")


def testing(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_train")).drop("is_train")


def user_means(train: DataFrame) -> DataFrame:
    """Mean training rating and rating count per user."""
    return train.groupBy("user_id").agg(F.avg(F.col("rating").cast("double")).alias("mean_rating"),
                                        F.count(F.lit(1)).alias("n_ratings"))


def user_profiles(train: DataFrame) -> DataFrame:
    """Each user's training tracks in ascending order with the matching ratings."""
    history = F.sort_array(F.collect_list(F.struct("track_id", "rating")))
    return (train.groupBy("user_id").agg(history.alias("_h"))
            .select("user_id", F.col("_h.track_id").alias("track_ids"),
                    F.col("_h.rating").alias("ratings")))


def rmse(predicted: DataFrame, actual: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """RMSE of predictions against actual ratings on (user_id, track_id).

    Output: one row, rmse and n.  With no matching pairs n is 0 and rmse is
    null rather than an error.
    """
    joined = predicted.join(actual.select("user_id", "track_id", "rating"), ["user_id", "track_id"])
    err = F.col(prediction_col) - F.col("rating")
    return joined.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def knn_sweep(test: DataFrame, neighbors: DataFrame, train: DataFrame, means: DataFrame,
              ks: list[int] = DEFAULT_KS) -> DataFrame:
    """Hold-out RMSE of neighbour predictions for each neighbourhood size in ``ks``.

    Every test rating counts for every k, including ones whose prediction
    falls back to the user mean or 0.  One aggregate computes all sizes.
    Output: k, rmse, n.
    """
    preds = knn_predictions(test.select("user_id", "track_id", "rating"),
                            neighbors, train, means, ks)
    sums = [F.sum((F.col(f"prediction_{k}") - F.col("rating")) ** 2).alias(f"sse_{k}") for k in ks]
    totals = preds.agg(F.count(F.lit(1)).alias("n"), *sums)
    long = totals.unpivot(["n"], [f"sse_{k}" for k in ks], "name", "sse")
    return long.select(
        F.regexp_extract("name", r"(\d+)$", 1).cast("int").alias("k"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.col("n").cast("bigint").alias("n"))


def poisson_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each row counts in each replicate: Poisson numbers with mean 1 from a hash of its key."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    uniform = (mixed ^ mixed >> np.uint64(31)) / 2.0**64
    return np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(n) for n in range(20)]), uniform, "right")


def error_intervals(errors: DataFrame, names: list[int], replicates: int = 200, level: float = 0.95) -> DataFrame:
    """RMSE of several models on the same rows, with how sure it is: (k, rmse, low, high, best_share).

    ``errors`` has a ``key`` that tells rows apart and a list of ``squares``, one squared error for each of ``names``.  Each replicate
    draws the rows anew by giving each a random weight, so all replicates come from one pass, and equal
    keys and data give equal results in any partitioning.  ``low`` and ``high`` enclose ``level`` of the replicates' RMSEs.  ``best_share`` is
    the share of replicates in which the model is the best one, the first of equals winning.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((replicates + 1, len(names) + 1))
        for batch in batches:
            squares = batch["squares"].flatten().to_numpy().reshape(-1, len(names))
            for at in range(0, len(squares), 4096):
                rows = np.insert(squares[at:at + 4096], 0, 1, axis=1)
                weights = poisson_weights(batch["key"].to_numpy()[at:at + 4096].view(np.uint64), replicates)
                total += np.insert(weights, 0, 1, axis=1).T @ rows
        yield pa.RecordBatch.from_pydict({"replicate": range(replicates + 1), "sums": total.tolist()})

    sums = errors.select("key", "squares").mapInArrow(partial, "replicate long, sums array<double>").groupBy("replicate").agg(
        F.array(*[F.sum(F.col("sums")[j]) for j in range(len(names) + 1)]).alias("sums")).orderBy("replicate").collect()
    total = np.array([row["sums"] for row in sums]).reshape(-1, len(names) + 1)
    schema = "k int, rmse double, low double, high double, best_share double"
    if not len(total) or not total[0, 0]:
        return errors.sparkSession.createDataFrame([(k, None, None, None, None) for k in names], schema)
    rmse = np.sqrt(total[:, 1:] / np.maximum(total[:, :1], 1))
    low, high = np.quantile(rmse[1:], [(1 - level) / 2, (1 + level) / 2], axis=0)
    share = np.bincount(rmse[1:].argmin(axis=1), minlength=len(names)) / replicates
    return errors.sparkSession.createDataFrame(list(zip(names, *(x.tolist() for x in (rmse[0], low, high, share)))), schema)


def knn_sweep_intervals(test: DataFrame, neighbors: DataFrame, train: DataFrame, means: DataFrame,
                        ks: list[int] = DEFAULT_KS) -> DataFrame:
    """``knn_sweep`` with an interval for each size, and how often each size is the best when test ratings are drawn anew."""
    preds = knn_predictions(test.select("user_id", "track_id", "rating"), neighbors, train, means, ks)
    squares = F.array(*[(F.col(f"prediction_{k}") - F.col("rating")) ** 2 for k in ks])
    return error_intervals(preds.select(F.xxhash64("user_id", "track_id").alias("key"), squares.alias("squares")), ks)


def best_k(sweep: DataFrame, rel_tol: float = 1e-12) -> DataFrame:
    """The k with the lowest RMSE; within ``rel_tol`` relative, the smallest k wins."""
    # The sweep holds one row per neighbourhood size, so a global window is tiny.
    everything = Window.partitionBy()
    close = (sweep.withColumn("_min", F.min("rmse").over(everything))
             .where(F.col("rmse") <= F.col("_min") + F.abs(F.col("_min")) * rel_tol))
    return close.agg(F.min_by(F.struct("k", "rmse"), F.col("k")).alias("_b")).select("_b.k", "_b.rmse")


def mean_baseline(test: DataFrame, means: DataFrame) -> DataFrame:
    """Hold-out RMSE of predicting each rating by the user's training mean (0 if none)."""
    preds = (test.join(means.select("user_id", "mean_rating"), "user_id", "left")
             .select("rating", F.coalesce("mean_rating", F.lit(0.0)).alias("prediction")))
    err = F.col("prediction") - F.col("rating")
    return preds.agg(F.when(F.count(F.lit(1)) > 0, F.sqrt(F.avg(err * err))).alias("rmse"),
                     F.count(F.lit(1)).alias("n"))
