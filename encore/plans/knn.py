"""The user-based neighbour model and its evaluation.

Ratings come from the ratings export (scanned, then one rating per user and
track with the last line winning) or from the typed log.  A rating is
training when its MD5 bucket of ``'<user_id>:<track_id>'`` is below 7 of 10.
Neighbours are the most similar users (cosine over co-rated training
tracks) among those sharing at least ten training tracks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog, evaluate, neighbors, prepare, recommend
from encore.plans.preparation import scanned_ratings
from encore.session import materialize, write_and_read
from encore.sources import ratings_csv
from encore.sources.tables import PLAY_LOG, RATING_EXPORT, TRACK_TAGS, read_table

MIN_COMMON = 10
KEPT_NEIGHBORS = 200
JOB_KEPT_NEIGHBORS = 2  # the two-neighbour lists of the batch sweep and recommendation jobs


@dataclass
class SplitRatings:
    """Deduplicated ratings with the split applied, and the two parts."""
    split: DataFrame
    train: DataFrame
    test: DataFrame


def split_ratings(spark: SparkSession, tables_dir: str, seed: str | None = None) -> SplitRatings:
    """Scan, dedupe and split the ratings export; the split is checkpointed once.

    Every later stage (similarity, means, predictions) reads the split, so
    one reliable copy replaces repeated scans and dedupe shuffles.
    """
    deduped = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    split = materialize(evaluate.train_test_split(deduped, seed=seed)
                        .select("user_id", "track_id", "rating", "is_train"))
    return SplitRatings(split, evaluate.training(split), evaluate.testing(split))


def neighbor_lists(train: DataFrame, k: int = KEPT_NEIGHBORS,
                   min_common: int = MIN_COMMON) -> DataFrame:
    """Top-k neighbour lists from training ratings, which should be stored: they are read several times."""
    return neighbors.nearest_users(train, k, min_common)


# --- split, profiles, similarity ---------------------------------------------

def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated ratings with ``is_train``."""
    deduped = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    return evaluate.train_test_split(deduped).select("user_id", "track_id", "rating", "is_train")


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_ratings(spark, tables_dir).train


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's training tracks (ascending) and the matching ratings."""
    return evaluate.user_profiles(_train(spark, tables_dir))


def user_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean training rating and rating count per user."""
    return evaluate.user_means(_train(spark, tables_dir))


def co_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both users' training ratings on every track they share."""
    return neighbors.co_ratings(_train(spark, tables_dir))


def user_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered user pairs sharing at least one training track."""
    return neighbors.user_pairs(_train(spark, tables_dir))


def user_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine over co-rated training tracks, per user pair."""
    return neighbors.user_cosine(_train(spark, tables_dir))


def symmetric_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every similarity pair in both directions."""
    return neighbors.symmetric_similarity(neighbors.user_cosine(_train(spark, tables_dir)))


def top_neighbors(spark: SparkSession, tables_dir: str, k: int = KEPT_NEIGHBORS) -> DataFrame:
    """Each user's k most similar users sharing at least ten training tracks."""
    return neighbor_lists(_train(spark, tables_dir), k)


# --- predictions and errors --------------------------------------------------

def knn_predict(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Mean-centred neighbour prediction for every test pair."""
    parts = split_ratings(spark, tables_dir)
    means = evaluate.user_means(parts.train)
    preds = neighbors.knn_predictions(parts.test.select("user_id", "track_id"),
                                      neighbor_lists(parts.train), parts.train, means, [k])
    return preds.select("user_id", "track_id", F.col(f"prediction_{k}").alias("prediction"))


def knn_holdout_rmse(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Hold-out RMSE of neighbour predictions for one neighbourhood size."""
    return knn_k_sweep(spark, tables_dir, ks=[k])


def knn_k_sweep(spark: SparkSession, tables_dir: str, ks: list[int] | None = None,
                kept: int = KEPT_NEIGHBORS) -> DataFrame:
    """Hold-out RMSE for neighbourhood sizes 10..120 with full neighbour lists."""
    parts = split_ratings(spark, tables_dir)
    means = evaluate.user_means(parts.train)
    return evaluate.knn_sweep(parts.test, neighbor_lists(parts.train, kept), parts.train,
                              means, ks or evaluate.DEFAULT_KS)


def knn_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-neighbour sweep: neighbour lists cut to two, sizes 10..120 (all sizes agree)."""
    return knn_k_sweep(spark, tables_dir, kept=JOB_KEPT_NEIGHBORS)


def knn_sweep_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE for sizes 10 to 120 with 95% intervals, and how surely each size is the best."""
    parts = split_ratings(spark, tables_dir)
    return evaluate.knn_sweep_intervals(parts.test, neighbor_lists(parts.train), parts.train, evaluate.user_means(parts.train))


def best_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbourhood size with the lowest hold-out RMSE."""
    return evaluate.best_k(knn_k_sweep(spark, tables_dir))


def user_mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE of predicting the user's training mean."""
    parts = split_ratings(spark, tables_dir)
    return evaluate.mean_baseline(parts.test, evaluate.user_means(parts.train))


# --- recommendations ---------------------------------------------------------

def knn_scores(spark: SparkSession, tables_dir: str, k: int = KEPT_NEIGHBORS) -> DataFrame:
    """Similarity-weighted mean rating of every track the neighbours rated."""
    train = _train(spark, tables_dir)
    return neighbors.knn_scores(neighbor_lists(train), train, k)


def top_tracks(train: DataFrame, n: int, kept: int, exclude_seen: bool) -> DataFrame:
    """The n best neighbour-scored tracks per user, with or without those rated in training."""
    return recommend.rank_by_score(neighbors.knn_scores(
        neighbor_lists(train, kept), train, kept, best=n, unseen_only=exclude_seen), n)


def knn_top_tracks(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n best neighbour-scored tracks per user; rated tracks allowed."""
    return top_tracks(_train(spark, tables_dir), n, KEPT_NEIGHBORS, False)


def knn_top_unseen(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n best neighbour-scored tracks per user that the user has not rated in training."""
    return top_tracks(_train(spark, tables_dir), n, KEPT_NEIGHBORS, True)


def knn_named_lists(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each training user's recommended labels, in rank order (empty without neighbours)."""
    train = _train(spark, tables_dir)
    recs = top_tracks(train, n, KEPT_NEIGHBORS, False)
    names = catalog.track_catalog(
        ratings_csv.scan_track_names(read_table(spark, tables_dir, RATING_EXPORT)), "last")
    return recommend.named_lists(recommend.attach_names(recs, names), train)


def neighbourless_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training users with no neighbour, their rating count and best shared-track count."""
    train = _train(spark, tables_dir)
    means = evaluate.user_means(train)
    lists = neighbor_lists(train, 1)
    lonely = materialize(means.join(lists, "user_id", "left_anti").select("user_id", "n_ratings"))
    # Shared-track counts only for pairs touching a neighbourless user.
    edges = neighbors.similarity_from(train, lonely, 1)
    best = edges.groupBy("user_id").agg(F.max("n_common").alias("max_common"))
    return (lonely.join(best, "user_id", "left")
            .select("user_id", "n_ratings",
                    F.coalesce("max_common", F.lit(0)).cast("bigint").alias("max_common")))


def recommendation_coverage(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """How many users and tracks the neighbour recommendations reach."""
    parts = split_ratings(spark, tables_dir)
    recs = materialize(top_tracks(parts.train, n, KEPT_NEIGHBORS, False))
    seen = recs.join(parts.train.select("user_id", "track_id"), ["user_id", "track_id"], "left_semi")
    # One tagged union and one aggregate: each count reads only its own tag.
    tagged = (parts.train.select(F.lit("user").alias("kind"), F.col("user_id").alias("v"))
              .unionByName(parts.split.select(F.lit("track").alias("kind"), F.col("track_id").alias("v")))
              .unionByName(recs.select(F.lit("served").alias("kind"), F.col("user_id").alias("v")))
              .unionByName(recs.select(F.lit("recommended").alias("kind"), F.col("track_id").alias("v")))
              .unionByName(seen.select(F.lit("seen").alias("kind"), F.col("user_id").alias("v"))))
    kind, v = F.col("kind"), F.col("v")
    return tagged.agg(
        F.count_distinct(F.when(kind == "user", v)).alias("n_users"),
        F.count_distinct(F.when(kind == "served", v)).alias("n_served"),
        F.count_distinct(F.when(kind == "track", v)).alias("n_tracks"),
        F.count_distinct(F.when(kind == "recommended", v)).alias("n_recommended"),
        F.count(F.when(kind == "seen", v)).alias("n_seen"))


def recommend_from_export(spark: SparkSession, tables_dir: str, users: DataFrame | None = None,
                          n: int = 5, kept: int = JOB_KEPT_NEIGHBORS) -> DataFrame:
    """Two-neighbour ranked recommendations with labels.

    Neighbour lists of ``kept`` users (two, as the job did), scores over
    those neighbours, ranks 1..n, and the label of the last line naming the
    track.  With ``users`` only those users' similarities are computed.
    Output: user_id, rank, track_id, score, song.
    """
    parts = split_ratings(spark, tables_dir)
    if users is None:
        lists = neighbor_lists(parts.train, kept)
    else:
        edges = neighbors.similarity_from(parts.train, users, MIN_COMMON, kept)
        lists = neighbors.rank_neighbors(edges, kept, MIN_COMMON)
    scores = neighbors.knn_scores(lists, parts.train, kept, best=n)
    recs = recommend.rank_by_score(scores, n)
    names = catalog.track_catalog(
        ratings_csv.scan_track_names(read_table(spark, tables_dir, RATING_EXPORT)), "last")
    return recommend.attach_names(recs, names).select("user_id", "rank", "track_id", "score", "song")


def knn_recommend_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top five labels per user from the two most similar users."""
    return recommend_from_export(spark, tables_dir, n=n)


def knn_entry_for_user(spark: SparkSession, tables_dir: str, user_id: int = 10) -> DataFrame:
    """One requested user's recommended labels in rank order.

    Only the requested user's similarities are computed.  A user present in
    the ratings without neighbours gets an empty list; an unknown id no row.
    """
    wanted = spark.range(1).select(F.lit(user_id).cast("bigint").alias("user_id"))
    recs = recommend_from_export(spark, tables_dir, users=wanted)
    present = (catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
               .where(F.col("user_id") == user_id).select("user_id").distinct())
    return recommend.named_lists(recs, present)


# --- straight from the typed log ---------------------------------------------

def log_ratings(log: DataFrame) -> DataFrame:
    """Ratings of a typed log with their keys, one per (user_id, track_id), the last label's kept."""
    rated = prepare.numbered_ratings(log)
    return rated.ratings.join(rated.users, "user_id").join(rated.labels.drop("track_id"), "label_id").select(
        "user_id", "track_id", "rating", "song", "user_key", "track_key")


def log_to_knn_top5(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The typed log straight to the five best tracks per user; every rating trains."""
    return top_from_log_ratings(prepare.numbered_ratings(read_table(spark, tables_dir, PLAY_LOG)), n)


def top_from_log_ratings(rated: prepare.NumberedRatings, n: int = 5, unseen_only: bool = False) -> DataFrame:
    """The n best tracks per user with their keys; every rating trains.

    A track is named as by the last of its listeners.
    """
    recs = top_tracks(rated.ratings.select("user_id", "track_id", "rating"), n, KEPT_NEIGHBORS, unseen_only)
    named = rated.ratings.groupBy("track_id").agg(F.max_by("label_id", "user_id").alias("label_id"))
    return (recs.join(rated.users, "user_id").join(named, "track_id").join(rated.labels.drop("track_id"), "label_id")
            .select("user_key", "rank", "track_key", "score", "song"))


def knn_sweep_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out neighbour RMSE per size, computed from the typed log."""
    ratings = prepare.numbered_ratings(read_table(spark, tables_dir, PLAY_LOG)).ratings.select("user_id", "track_id", "rating")
    split = evaluate.train_test_split(ratings)
    train, test = evaluate.training(split), evaluate.testing(split)
    means = evaluate.user_means(train)
    return evaluate.knn_sweep(test, neighbor_lists(train), train, means)


def taste_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each recommended track share the genre the user plays most?

    A track's genre is its tag (lower-cased, trimmed) with the largest total
    count, ties to the smallest tag, exact repeated tag rows counted once.
    A user's genre is the one held by most of their rated tracks, ties to
    the smallest, untagged tracks ignored.
    """
    rated = prepare.numbered_ratings(read_table(spark, tables_dir, PLAY_LOG))
    recs = top_from_log_ratings(rated)
    tags = read_table(spark, tables_dir, TRACK_TAGS).distinct()
    per_tag = (tags.select("track_key", F.lower(F.trim("tag")).alias("tag"), "tag_count")
               .groupBy("track_key", "tag").agg(F.sum("tag_count").alias("_weight")))
    genre = write_and_read(per_tag.groupBy("track_key").agg(
        F.min_by("tag", F.struct((-F.col("_weight")).alias("w"), F.col("tag"))).alias("genre")), "genres")
    tagged = rated.labels.select("track_id", "track_key").distinct().join(genre, "track_key").select("track_id", "genre")
    held = (rated.ratings.select("user_id", "track_id").join(tagged, "track_id").groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("_tracks")))
    favourite = held.groupBy("user_id").agg(
        F.min_by("genre", F.struct((-F.col("_tracks")).alias("c"), F.col("genre"))).alias("user_genre")).join(rated.users, "user_id")
    out = (recs.join(favourite, "user_key", "left")
           .join(genre.withColumnRenamed("genre", "track_genre"), "track_key", "left"))
    return out.select("user_key", "rank", "track_key", "user_genre", "track_genre",
                      (F.col("user_genre") == F.col("track_genre")).alias("agrees"))


def approx_similar_users(spark: SparkSession, tables_dir: str, k: int = KEPT_NEIGHBORS,
                         band_bits: int = 3, seed: int = 0) -> DataFrame:
    """Likely nearest neighbours from hashed rating vectors, without the co-rating self-join.

    Same columns and ranking rules as ``top_neighbors``; every reported
    cosine is exact, and the neighbour sets approximate the exact ones.
    """
    from encore.operators import lsh

    train = _train(spark, tables_dir)
    active = materialize(neighbors.active_users(train, MIN_COMMON))
    return neighbors.rank_neighbors(lsh.similar_users(active, k, MIN_COMMON, band_bits, seed), k, MIN_COMMON)
