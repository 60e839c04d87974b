"""Sketches and sampling for inputs too large for exact answers.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches map-side, so no group is ever gathered whole.  Sampling keeps each
row by a seeded hash of its key, so it is reproducible and independent of
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import unit_interval_hash

# Relative standard deviation of the distinct-count sketches: about 1%, so
# results stay well inside a 5% error bound.
DISTINCT_RSD = 0.01
# 2^14 registers at most: a relative standard deviation of about 0.8%.
LISTENER_SKETCH_LOG2 = 14


def approx_distinct_counts(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and sketched distinct users and tracks."""
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.approx_count_distinct("user_id", rsd).alias("n_users"),
                    F.approx_count_distinct("track_id", rsd).alias("n_tracks"))


def approx_listeners(plays: DataFrame, log2_size: int = LISTENER_SKETCH_LOG2) -> DataFrame:
    """Per track: exact plays and sketched distinct listeners.

    These sketches start as a short list and grow only with their track's
    audience, so millions of rarely played tracks stay small.
    """
    sketch = F.hll_sketch_agg("user_key", log2_size)
    return plays.groupBy("track_key").agg(F.count(F.lit(1)).alias("plays"),
                                          F.hll_sketch_estimate(sketch).alias("listeners"))


def count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per user: rows, largest count and the 0.5, 0.9 and 0.99 quantiles of play_count.

    ``percentile_approx`` returns actual values whose rank error is at most
    1/accuracy of the user's rows.
    """
    q = F.percentile_approx("play_count", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("user_key")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("play_count").alias("max_count"), q.alias("_q"))
            .select("user_key", "n_rows", "max_count",
                    F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


def sample_by_key(rows: DataFrame, fraction: float, seed: int, keys: tuple[str, ...] = ("user_id", "track_id")) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by seed and key."""
    return rows.where(unit_interval_hash(F.lit(seed), *keys) < F.lit(float(fraction)))
