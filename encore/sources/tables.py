"""Loading the input tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy and let Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_LOG = "play_log"
LOG_LINES = "log_lines"
RATING_EXPORT = "rating_export"
REC_REQUESTS = "rec_requests"
TRACK_TAGS = "track_tags"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
