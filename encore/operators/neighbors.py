"""User-based neighbourhoods: co-ratings, cosine similarity, neighbour lists, scores.

Similarity is the uncentred cosine over the tracks two users both rated,
with norms over those shared tracks only::

    s(u, v) = sum_C r_u*r_v / (sqrt(sum_C r_u^2) * sqrt(sum_C r_v^2))

Pairs come from an equi-join on the track, never a cartesian product of
users: two users who share nothing can never be neighbours.

Scale.  Sums over shared tracks and scores of neighbours' tracks are added up
in blocks of users and tracks (see ``rating_tiles``), so ratings are moved and
not the pairs they form.  ``co_ratings`` returns those pairs themselves, by a
self-join on the track.  It emits every pair of a track's listeners, so one
very popular track would put a quadratic amount of work in one task.  The
join is therefore salted by audience size: a track whose audience exceeds
``block_rows`` is cut into ``b = ceil(n / block_rows)`` listener blocks
(by a hash of the user id), each side is replicated across the other
side's blocks, and the join key becomes (track, block_a, block_b).  Every
join key then holds at most ~``block_rows`` listeners per side, whatever
the skew; tracks with small audiences are not replicated at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators import rating_tiles

DEFAULT_BLOCK_ROWS = 2048


def salted_join(left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Join on ``key`` with every hot key cut into blocks on both sides.

    A key's rows are dealt to ``ceil(n / block_rows)`` blocks per side by a hash of
    ``left_id`` and ``right_id``, and each side is repeated for the other side's
    blocks, so one join key holds at most about ``block_rows`` rows per side.
    Every matching pair comes out exactly once, with the columns of both sides.
    """
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / F.lit(block_rows))).cast("int")
    sizes = (left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
             .join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr")), key)
             .select(key, blocks("_nl").alias("_bl"), blocks("_nr").alias("_br")))
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    lhs = left.join(sizes, key).select(*left.columns, dealt(left_id, "_bl").alias("_blk_a"), every("_br").alias("_blk_b"))
    rhs = right.join(sizes, key).select(*right.columns, dealt(right_id, "_br").alias("_blk_b"), every("_bl").alias("_blk_a"))
    return lhs.join(rhs, [key, "_blk_a", "_blk_b"]).drop("_blk_a", "_blk_b")


def salted_track_join(left: DataFrame, right: DataFrame,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Join ``left`` (user_a, track_id, rating_a) to ``right`` (user_b, track_id, rating_b) on the track.

    Both sides are cut into hash blocks of listeners sized by the track's
    audience on that side, so no join key carries more than about
    ``block_rows`` rows per side.  Returns user_a, user_b, track_id,
    rating_a, rating_b for every matching pair, each exactly once.
    """
    return (salted_join(left, right, "track_id", "user_a", "user_b", block_rows)
            .select("user_a", "user_b", "track_id", "rating_a", "rating_b"))


def active_users(train: DataFrame, min_ratings: int) -> DataFrame:
    """Training rows of users with at least ``min_ratings`` ratings."""
    if min_ratings <= 1:
        return train
    counts = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    keep = counts.where(F.col("_n") >= min_ratings).select("user_id")
    return train.join(keep, "user_id", "left_semi")


def co_ratings(train: DataFrame, min_common: int = 1,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every (user_a < user_b, track) both users rated, with both ratings.

    ``min_common`` > 1 first drops users with fewer ratings than that, which
    loses no pair that could reach ``min_common`` shared tracks.
    """
    rows = active_users(train.select("user_id", "track_id", "rating"), min_common)
    left = rows.select(F.col("user_id").alias("user_a"), "track_id", F.col("rating").alias("rating_a"))
    right = rows.select(F.col("user_id").alias("user_b"), "track_id", F.col("rating").alias("rating_b"))
    return (salted_track_join(left, right, block_rows)
            .where(F.col("user_a") < F.col("user_b")))


def user_pairs(train: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Each unordered pair of users sharing at least one training track, once."""
    return user_cosine(train, 1, block_rows).select("user_a", "user_b")


def _rating_sums(pairs: DataFrame, *more: Column) -> DataFrame:
    """Products of both ratings and the number of shared tracks, summed per pair of users."""
    ra, rb = F.col("rating_a").cast("double"), F.col("rating_b").cast("double")
    return pairs.groupBy("user_a", "user_b").agg(
        F.sum(ra * rb).alias("dot"), F.sum(ra * ra).alias("norm_a"), F.sum(rb * rb).alias("norm_b"),
        F.count(F.lit(1)).alias("n_common"), *more)


def _with_cosine(sums: DataFrame, min_common: int) -> DataFrame:
    """(user_a, user_b, cosine, n_common) of the pairs that share enough tracks."""
    denominator = F.nullif(F.sqrt("norm_a") * F.sqrt("norm_b"), F.lit(0.0))
    cosine = F.coalesce(F.try_divide(F.col("dot"), denominator), F.lit(0.0))
    return sums.where(F.col("n_common") >= min_common).select("user_a", "user_b", cosine.alias("cosine"), "n_common")


def user_cosine(train: DataFrame, min_common: int = 1, block_rows: int | None = None,
                skip_hits: bool = False) -> DataFrame:
    """Cosine over co-rated tracks and the number of shared tracks, per user pair.

    ``train`` holds one rating per user and track; it should be stored, as it is read several times.  ``skip_hits`` gives
    the same rows by way of ``large_overlaps``, a join without Python tasks.  ``block_rows`` sets how many ratings a block holds.
    Output: user_a < user_b, cosine (0 when a norm is 0), n_common >= min_common.
    """
    if skip_hits and min_common > 1:
        return _with_cosine(large_overlaps(train, min_common, block_rows or DEFAULT_BLOCK_ROWS), min_common)
    return rating_tiles.compare_users(train, min_common=min_common, block_ratings=block_rows).withColumnsRenamed(
        {"user_id": "user_a", "other_id": "user_b"})


def large_overlaps(train: DataFrame, min_common: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rating sums of at least all user pairs that share ``min_common`` tracks, without joining fans of the same hits.

    Let a user's hits be their ``min_common - 1`` most popular tracks.  Two users who share ``min_common`` tracks share one
    that is a hit of neither: the least popular track they share has all the others after it in both lists.  So
    no row is joined for two users who both count the track among their hits, which is where popular tracks have most of
    their quadratic work.  What such pairs of hits add is looked up at the end, for the pairs that are left.
    """
    rows = active_users(train.select("user_id", "track_id", "rating"), min_common)
    listeners = rows.groupBy("track_id").agg(F.count(F.lit(1)).alias("_n"))
    popularity = Window.partitionBy("user_id").orderBy(F.desc("_n"), "track_id")
    rows = rows.join(listeners, "track_id").select("user_id", "track_id", "rating", (F.row_number().over(popularity) < min_common).alias("hit"))
    # Each track is joined once for a hit of the first user and once for another track of theirs; only rows that are
    # no hit of the second user take part in both.
    part = lambda side: F.struct("track_id", side.alias("hit_of_a"))
    first = rows.select(F.col("user_id").alias("user_a"), F.col("rating").alias("rating_a"), part(F.col("hit")).alias("part"))
    second = rows.select(F.col("user_id").alias("user_b"), F.col("rating").alias("rating_b"), F.col("hit").alias("hit_of_b"), "track_id", F.explode(
        F.when(F.col("hit"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("side")).select(
        "user_b", "rating_b", "hit_of_b", part(F.col("side")).alias("part"))
    pairs = salted_join(first, second, "part", "user_a", "user_b", block_rows).where(F.col("user_a") < F.col("user_b"))
    met = _rating_sums(pairs, F.count_if(~F.col("part.hit_of_a") & ~F.col("hit_of_b")).alias("n_met")).where("n_met > 0")

    lists = rows.where("hit").groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("track_id", F.col("rating").cast("double")))).alias("hits"))
    of = lambda name: lists.select(F.col("user_id").alias(f"user_{name}"), F.col("hits").alias(f"hits_{name}"))
    both = F.filter(F.transform(F.map_entries("hits_a"), lambda e: F.struct(
        e["value"].alias("a"), F.try_element_at("hits_b", e["key"]).alias("b"))), lambda r: r["b"].isNotNull())
    total = lambda product: F.aggregate("both", F.lit(0.0), lambda done, r: done + product(r))
    return met.join(of("a"), "user_a").join(of("b"), "user_b").withColumn("both", both).select(
        "user_a", "user_b", (F.col("dot") + total(lambda r: r["a"] * r["b"])).alias("dot"),
        (F.col("norm_a") + total(lambda r: r["a"] * r["a"])).alias("norm_a"),
        (F.col("norm_b") + total(lambda r: r["b"] * r["b"])).alias("norm_b"), (F.col("n_common") + F.size("both")).alias("n_common"))


def similarity_from(train: DataFrame, users: DataFrame, min_common: int = 1, k: int | None = None) -> DataFrame:
    """Directed similarity edges from the given users to everyone else.

    Output: user_id (one of ``users``), other_id, cosine, n_common.  Only
    pairs touching the requested users are formed, so serving a few users
    never computes the whole similarity graph.  With ``k``, edges that are surely not
    among a user's ``k`` nearest are left out.
    """
    return rating_tiles.compare_users(train, users, min_common, k)


def nearest_users(train: DataFrame, k: int = 200, min_common: int = 10) -> DataFrame:
    """``top_neighbors`` straight from training ratings: only each block's nearest users are moved."""
    return rank_neighbors(rating_tiles.compare_users(train, min_common=min_common, k=k), k, min_common)


def symmetric_similarity(similarity: DataFrame) -> DataFrame:
    """Each pair in both directions: (user_id, other_id, cosine, n_common).

    One generator over the pair rows reads them once, where a union with
    the mirror image would read them twice.
    """
    both = F.array(
        F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("other_id"),
                 "cosine", "n_common"),
        F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("other_id"),
                 "cosine", "n_common"))
    return similarity.select(F.inline(both))


def top_neighbors(similarity: DataFrame, k: int = 200, min_common: int = 10) -> DataFrame:
    """Each user's k most similar users among those sharing at least ``min_common`` tracks.

    Ordered by cosine rounded to 9 places (so bit-level noise cannot reorder
    equal similarities), then neighbour id.  Output: user_id, rank,
    neighbor_id, cosine, n_common.  The rank filter becomes a per-partition
    group limit before the shuffle, so only k rows per user move.
    """
    edges = symmetric_similarity(similarity.where(F.col("n_common") >= min_common))
    return rank_neighbors(edges, k, min_common)


def rank_neighbors(edges: DataFrame, k: int = 200, min_common: int = 10) -> DataFrame:
    """``top_neighbors`` over directed edges (user_id, other_id, cosine, n_common)."""
    edges = edges.where(F.col("n_common") >= min_common)
    order = Window.partitionBy("user_id").orderBy(F.round("cosine", 9).desc(), F.col("other_id").asc())
    return (edges.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", F.col("other_id").alias("neighbor_id"), "cosine", "n_common"))


def knn_scores(neighbors: DataFrame, train: DataFrame, k: int = 200, block_rows: int | None = None,
               best: int | None = None, unseen_only: bool = False) -> DataFrame:
    """Similarity-weighted mean rating of every track the first k neighbours rated.

    score(u, i) = sum cos*r_vi / sum cos over those neighbours; candidates
    with a zero weight sum are dropped.  Output: user_id, track_id, score,
    n_contrib.  For ranking, ``best`` leaves out tracks that are surely not among a user's
    so many best, and ``unseen_only`` those that the user rated in ``train``.
    """
    return rating_tiles.score_tracks(neighbors.where(F.col("rank") <= k), train, best, unseen_only, block_rows)


def knn_predictions(pairs: DataFrame, neighbors: DataFrame, train: DataFrame,
                    means: DataFrame, ks: list[int]) -> DataFrame:
    """Mean-centred neighbour predictions of every pair, for several neighbourhood sizes.

    For size k: p = mean_u + sum_N cos*(r_vi - mean_v) / sum_N |cos| with N
    the first k neighbours who rated the track; mean_u when N is empty; 0
    for a user without training ratings.  No clipping.  A neighbour who did not
    rate the track still holds its rank.  The sums of all sizes are added up together.
    Output: the columns of ``pairs`` plus ``prediction_<k>`` per k.
    """
    deviations = train.join(means.select("user_id", "mean_rating"), "user_id").select(
        "user_id", "track_id", (F.col("rating") - F.col("mean_rating")).alias("deviation"))
    per_pair = rating_tiles.deviation_sums(pairs.select("user_id", "track_id"), neighbors.where(F.col("rank") <= max(ks)), deviations, ks)
    joined = (pairs.join(per_pair, ["user_id", "track_id"], "left")
              .join(means.select("user_id", "mean_rating"), "user_id", "left"))
    base = F.coalesce(F.col("mean_rating"), F.lit(0.0))
    preds = [F.when(F.coalesce(F.col("weight")[j], F.lit(0.0)) != 0,
                    base + F.col("weighted")[j] / F.col("weight")[j])
             .otherwise(base).alias(f"prediction_{k}") for j, k in enumerate(ks)]
    return joined.select(*pairs.columns, *preds)
