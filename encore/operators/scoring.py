"""Exact top-n over every user x track cell of a factor model, without scoring most cells.

Ranking "the best track of all" asks for the score of every cell, but a score
is at most |user| x |track|, the product of the factor vectors' lengths.  So
tracks are ordered by length and cut into blocks of about ``block_size``, which are scored in rounds from long to short.
A block is visited only by users for whom its longest track could still reach their n-th best score, and that score
rises with every round.  Once no user visits a block, none will visit a later one.  The answer is exact.

Visited blocks are scored the way a blocked matrix product is: each (user
block, track block) pair is one group, scored with one NumPy product, and only
the n best per user leave it.  No row per cell is ever materialised.

Order: adjusted score rounded to 9 places descending, then the track's
``position`` ascending (for example its first appearance in the data).
Rated cells are either penalised (score - penalty) or excluded.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.indexing import dense_index
from encore.session import release, write_and_read

DEFAULT_BLOCK_SIZE = 1024
# Each round covers all blocks up to this many times as many as the rounds before it.
ROUND_GROWTH = 8
# Scores are ranked at 9 places, so a block must beat the bound by more than their rounding.
_TIE_MARGIN = 2e-9

_BLOCK_INPUT = T.StructType([
    T.StructField("_ub", T.IntegerType()),
    T.StructField("_tb", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

_BLOCK_OUTPUT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("adjusted", T.DoubleType()),
])


def _block_top_n(n: int, penalty: float, exclude: bool):
    """The per-group function: score a user block against a track block."""

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        users = pdf[pdf["kind"] == "u"]
        tracks = pdf[pdf["kind"] == "t"].sort_values("position", kind="stable")
        if users.empty or tracks.empty:
            return pd.DataFrame({c: [] for c in _BLOCK_OUTPUT.fieldNames()})
        x = np.stack(users["features"].to_numpy())
        y = np.stack(tracks["features"].to_numpy())
        scores = x @ y.T
        adjusted = scores.copy()
        rated = pdf[pdf["kind"] == "r"]
        if not rated.empty:
            row_of = pd.Series(np.arange(len(users)), index=users["user_id"].to_numpy())
            col_of = pd.Series(np.arange(len(tracks)), index=tracks["track_id"].to_numpy())
            rows = row_of.reindex(rated["user_id"].to_numpy()).to_numpy()
            cols = col_of.reindex(rated["track_id"].to_numpy()).to_numpy()
            ok = ~(np.isnan(rows) | np.isnan(cols))
            rows, cols = rows[ok].astype(int), cols[ok].astype(int)
            adjusted[rows, cols] = -np.inf if exclude else scores[rows, cols] - penalty
        keep = min(n, y.shape[0])
        # Tracks are already in position order, so a stable sort on the
        # rounded score breaks ties by position.
        order = np.argsort(-np.round(adjusted, 9), axis=1, kind="stable")[:, :keep]
        user_idx = np.repeat(np.arange(x.shape[0]), keep)
        track_idx = order.reshape(-1)
        picked = adjusted[user_idx, track_idx]
        live = np.isfinite(picked)
        return pd.DataFrame({
            "user_id": users["user_id"].to_numpy()[user_idx][live],
            "track_id": tracks["track_id"].to_numpy()[track_idx][live],
            "position": tracks["position"].to_numpy()[track_idx][live],
            "score": scores[user_idx, track_idx][live],
            "adjusted": picked[live],
        })

    return score


def top_tracks_all_cells(user_factors: DataFrame, track_factors: DataFrame, rated: DataFrame,
                         n: int, n_users: int, penalty: float = 5.0,
                         exclude_rated: bool = False,
                         block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The n best tracks per user over every track, with rated cells penalised or excluded.

    ``user_factors``: user_id, features.  ``track_factors``: track_id,
    features, position.  ``rated``: user_id, track_id of rated cells.
    Output: user_id, rank, track_id, score (unadjusted), adjusted.
    """
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda total, x: total + x * x))
    # Long tracks first; equal lengths by id.
    order = dense_index(track_factors.select((-length("features")).alias("_short"), "track_id", "features", "position"),
                        ["_short", "track_id"], "_place", distinct=False, carry=("features", "position"))
    tracks = write_and_read(order.select("track_id", "features", "position", (-F.col("_short")).alias("_length"),
                                         F.floor(F.col("_place") / block_size).cast("int").alias("_tb")), "ordered-tracks")
    users = user_factors.select("user_id", "features", length("features").alias("_length"), F.pmod(
        F.xxhash64("user_id"), F.lit(max(1, math.ceil(n_users / block_size)))).cast("int").alias("_ub"))
    cells = rated.select("user_id", "track_id").join(tracks.select("track_id", "_tb"), "track_id")

    order = Window.partitionBy("user_id").orderBy(F.round("adjusted", 9).desc(), F.col("position").asc())
    n_blocks = (tracks.agg(F.max("_tb")).first()[0] or 0) + 1
    best, start, stop = None, 0, 1
    while start < n_blocks:
        visits = users.withColumn("_tb", F.lit(0))
        if best is not None:
            visits = _promising_visits(users, tracks.where(F.col("_tb").between(start, stop - 1)), best, n)
            if stop < n_blocks and visits.isEmpty():
                break
        found = _score_blocks(visits, tracks, cells, n, penalty, exclude_rated)
        ranked = (found if best is None else best.drop("rank").unionByName(found)).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= n)
        before = best
        # The last round is left to the caller's own action.
        best = write_and_read(ranked, "best-tracks") if stop < n_blocks else ranked
        if before is not None and stop < n_blocks:
            release(before)
        start, stop = stop, stop * ROUND_GROWTH
    return best.select("user_id", "rank", "track_id", "score", "adjusted")


def _promising_visits(users: DataFrame, tracks: DataFrame, best: DataFrame, n: int) -> DataFrame:
    """The visits of users to those blocks of ``tracks`` that may hold a better track than their n-th best so far."""
    # With fewer than n tracks so far, anything can still win.
    reached = best.groupBy("user_id").agg(F.when(F.count(F.lit(1)) >= n, F.min("adjusted")).alias("_least"))
    # One small entry per block_size tracks, compared with each user's bound.
    blocks = tracks.groupBy("_tb").agg(F.max("_length").alias("_longest"))
    blocks = blocks.agg(F.collect_list(F.struct("_tb", "_longest"))).scalar()
    bound = F.coalesce("_least", F.lit(float("-inf"))) - _TIE_MARGIN
    return (users.join(reached, "user_id", "left").withColumn("_blocks", blocks)
            .withColumn("_tb", F.explode(F.transform(
                F.filter("_blocks", lambda b: F.col("_length") * b["_longest"] >= bound), lambda b: b["_tb"])))
            .select(*users.columns, "_tb"))


def _score_blocks(visits: DataFrame, tracks: DataFrame, cells: DataFrame, n: int, penalty: float,
                  exclude_rated: bool) -> DataFrame:
    """The n best tracks of each visit (user factors, _ub, _tb), from that track block alone."""
    none_long = F.lit(None).cast("bigint")
    pairs = visits.select("_ub", "_tb").distinct()
    user_rows = visits.select("_ub", "_tb", F.lit("u").alias("kind"), "user_id", none_long.alias("track_id"),
                              none_long.alias("position"), "features")
    track_rows = tracks.join(pairs, "_tb").select(
        "_ub", "_tb", F.lit("t").alias("kind"), none_long.alias("user_id"), "track_id",
        F.col("position").cast("bigint").alias("position"), "features")
    rated_rows = cells.join(visits.select("user_id", "_ub", "_tb"), ["user_id", "_tb"]).select(
        "_ub", "_tb", F.lit("r").alias("kind"), "user_id", "track_id", none_long.alias("position"),
        F.lit(None).cast("array<double>").alias("features"))
    blocks = user_rows.unionByName(track_rows).unionByName(rated_rows)
    return blocks.groupBy("_ub", "_tb").applyInPandas(_block_top_n(n, penalty, exclude_rated), _BLOCK_OUTPUT)
