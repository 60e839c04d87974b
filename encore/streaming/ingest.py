"""Continuous ingest of raw log dump files into records and a quarantine table.

Files of raw lines (``source_file``, ``line_no``, ``line``) land in a
folder; each micro-batch parses the lines of the new files with the batch
parser and writes both outputs through the change-table layout, keyed by
batch id, so a stop at any point and a restart from the checkpoint give
every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from encore.sources.listen_log import (
    LISTEN_RECORD_SCHEMA,
    LOG_LINE_SCHEMA,
    REJECT_SCHEMA,
    log_line_rejects,
    parse_log_lines,
)
from encore.streaming.changelog import write_changes


def start_log_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 8, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream: parsed records and rejected lines, per batch.

    With ``available_now`` the query processes every file present and stops.
    """
    lines = (spark.readStream.schema(LOG_LINE_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(landing_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_changes(parse_log_lines(batch), f"{output_dir}/records", batch_id)
        write_changes(log_line_rejects(batch), f"{output_dir}/rejects", batch_id)
        batch.unpersist()

    writer = (lines.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """All parsed records written so far."""
    cols = [f.name for f in LISTEN_RECORD_SCHEMA.fields]
    return spark.read.parquet(f"{output_dir}/records").select(*cols)


def ingested_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """All quarantined lines written so far."""
    cols = [f.name for f in REJECT_SCHEMA.fields]
    return spark.read.parquet(f"{output_dir}/rejects").select(*cols)
