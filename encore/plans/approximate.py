"""Approximate statistics and reproducible samples of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import approximate, catalog, prepare
from encore.plans.preparation import cleaned_plays, scanned_ratings

SAMPLE_SEED = 42


def approx_dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows, with sketched distinct users and tracks."""
    return approximate.approx_distinct_counts(scanned_ratings(spark, tables_dir))


def approx_track_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track of the cleaned log: plays and sketched distinct listeners."""
    return approximate.approx_listeners(cleaned_plays(spark, tables_dir))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: sketched quantiles of play counts, to judge skew before binning."""
    return approximate.count_quantiles(prepare.play_counts(cleaned_plays(spark, tables_dir)))


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of the deduplicated ratings."""
    deduped = catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))
    return approximate.sample_by_key(deduped, fraction, seed).select("user_id", "track_id", "rating")
