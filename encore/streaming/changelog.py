"""A keyed table kept as per-batch change rows, for exactly-once streaming upserts.

Each micro-batch writes the new values of the keys it changed into its own
folder ``<table>/batch_id=<n>``, overwriting that folder.  A batch that is
replayed after a failure rewrites the same folder, so nothing is written
twice; the current table is the latest row per key across batches.  Only
changed keys are written per batch, so batch cost follows the batch, not
the table (compaction is a rewrite of the latest rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(changes: DataFrame, table_path: str, batch_id: int) -> None:
    """Store one batch's changed rows (idempotent for a replayed batch id)."""
    changes.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def current(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The latest row per key over all stored batches (without the batch id)."""
    changes = spark.read.parquet(table_path)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

