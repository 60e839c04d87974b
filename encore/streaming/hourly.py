"""Plays per event-time hour from the live log, with a lateness allowance.

Hour windows of ``played_at``; the watermark trails the greatest event time
seen by two hours, so a late scrobble still counts while its hour is open.
In append mode each hour is emitted once, when the watermark passes its end,
and the Parquet file sink records its output exactly once per batch.
Rows further behind than the allowance (including device-clock resets years
off) are dropped by the watermark, as intended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException


def start_hourly_plays(spark: SparkSession, landing_dir: str, schema: T.StructType, output_dir: str,
                       checkpoint_dir: str, lateness: str = "2 hours", max_files_per_trigger: int = 16,
                       available_now: bool = True) -> StreamingQuery:
    plays = (spark.readStream.schema(schema)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(landing_dir))
    hourly = (plays.withWatermark("played_at", lateness)
              .groupBy(F.window("played_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("plays"))
              .select(F.col("window.start").alias("window_start"), "plays"))
    writer = (hourly.writeStream.outputMode("append").format("parquet")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def flush_open_hours(spark: SparkSession, landing_dir: str, schema: T.StructType,
                     output_dir: str) -> None:
    """At the end of a finite input, close the hours the watermark has not passed yet.

    Append mode only emits an hour once the watermark passes its end, so the
    last hours of a finished input stay open forever.  They are all the
    hours after the last emitted one; each is counted once from the landed
    files (a filter on ``played_at`` the Parquet scan pushes down) and
    written beside the stream's output, replacing any earlier flush.
    """
    emitted = spark.read.parquet(output_dir)
    last = emitted.agg(F.max("window_start").alias("m")).first()["m"]
    plays = spark.read.schema(schema).parquet(landing_dir)
    if last is not None:
        plays = plays.where(F.col("played_at") >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))
    open_hours = (plays.groupBy(F.window("played_at", "1 hour"))
                  .agg(F.count(F.lit(1)).alias("plays"))
                  .select(F.col("window.start").alias("window_start"), "plays"))
    open_hours.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}_open")


def closed_hours(spark: SparkSession, output_dir: str, include_flushed: bool = True) -> DataFrame:
    """Hours emitted by the stream, plus the end-of-input flush when present.

    A stream that goes on after a flush emits the flushed hours itself; its
    rows then take their place.
    """
    hours = spark.read.parquet(output_dir).select("window_start", "plays")
    if include_flushed:
        try:
            flushed = spark.read.parquet(f"{output_dir.rstrip('/')}_open").select("window_start", "plays")
            hours = hours.unionByName(flushed.join(hours, "window_start", "left_anti"))
        except AnalysisException:  # the input has not been finished yet
            pass
    return hours
