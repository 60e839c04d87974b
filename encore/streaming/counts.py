"""Play counts and per-user ratings kept current while plays stream in.

The stream is the typed log in arrival order, cleaned by the batch rule.

* ``start_play_counts``: a stateful aggregate keeps the running count of every
  (user_key, track_key, song) and emits the new totals of the keys that a
  micro-batch touched.  They are stored as change rows per batch (see
  ``changelog``), so a restart never counts twice.
* ``start_user_ratings``: each micro-batch is merged into the bucketed table of
  ``merge``, which re-rates the batch's users and leaves other buckets alone.

No watermark is used: every late or repeated play counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from encore.operators.prepare import clean_plays
from encore.streaming.changelog import current, write_changes
from encore.streaming.merge import merge_batch

COUNT_KEYS = ["user_key", "track_key", "song"]


def _plays(spark: SparkSession, landing_dir: str, schema: T.StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing_dir)


def _start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_play_counts(spark: SparkSession, landing_dir: str, schema: T.StructType, output_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 16,
                      available_now: bool = True) -> StreamingQuery:
    """Start the counting stream over typed-log files landing in ``landing_dir``."""
    plays = _plays(spark, landing_dir, schema, max_files_per_trigger)
    counts = clean_plays(plays, keep=()).groupBy(*COUNT_KEYS).count().withColumnRenamed("count", "play_count")
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda changed, batch_id: write_changes(changed, output_dir, batch_id))
    return _start(writer, checkpoint_dir, available_now)


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return current(spark, output_dir, COUNT_KEYS)


def start_user_ratings(spark: SparkSession, landing_dir: str, schema: T.StructType, store: str,
                       checkpoint_dir: str, max_files_per_trigger: int = 16,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the counts and ratings table in ``store`` current."""
    writer = _plays(spark, landing_dir, schema, max_files_per_trigger).writeStream.foreachBatch(
        lambda plays, batch_id: merge_batch(plays.sparkSession, store, f"stream-{batch_id}", plays) and None)
    return _start(writer, checkpoint_dir, available_now)
