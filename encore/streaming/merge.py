"""Play counts and ratings kept in user buckets, merged batch by batch.

Users are dealt to a fixed number of buckets by a hash.  Merging a batch reads and
rewrites only the buckets of the batch's users; all others keep their files.
Each batch writes its buckets as a new version and is recorded after that,
so applying a batch twice changes nothing and an interrupted merge leaves the
table as it was.  Readers take the newest recorded version of every bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.times import utc_date, utc_midnight
from encore.operators.prepare import bin_ratings, clean_plays, play_counts
from encore.session import materialize

TABLE_SCHEMA = T.StructType([
    T.StructField("user_key", T.StringType()),
    T.StructField("track_key", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("play_count", T.LongType()),
    T.StructField("rating", T.IntegerType()),
])
KEYS = ("user_key", "track_key", "song")
# Days that one merge takes when several are waiting.
BACKLOG_DAYS = 14
# The batch of the plays without a time.
UNDATED = "undated"
# Fixed for the life of a store: it decides where a user's rows are.
BUCKETS = 64
APPLIED_SCHEMA = "batch string, version bigint, buckets array<int>"


def applied_batches(spark: SparkSession, store: str) -> dict[str, tuple[int, list[int]]]:
    """Version and rewritten buckets of each applied batch."""
    try:
        rows = spark.read.schema(APPLIED_SCHEMA).parquet(f"{store}/applied").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # No batch has been applied yet.
    return {r["batch"]: (r["version"], r["buckets"]) for r in rows}


def _read(spark: SparkSession, store: str, applied: dict, buckets: set[int] | None = None) -> DataFrame:
    """The current rows of all or some buckets."""
    newest: dict[int, int] = {}
    for version, rewritten in applied.values():
        for bucket in rewritten:
            newest[bucket] = max(version, newest.get(bucket, 0))
    paths = [f"{store}/table/version={v}/bucket={b}" for b, v in sorted(newest.items())
             if buckets is None or b in buckets]
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TABLE_SCHEMA)


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The table after all applied batches (empty before the first)."""
    return _read(spark, store, applied_batches(spark, store))


def merge_batch(spark: SparkSession, store: str, batch: str, plays: DataFrame) -> bool:
    """Merge one batch of typed-log plays; returns False if it was already applied."""
    applied = applied_batches(spark, store)
    if batch in applied:
        return False
    _merge(spark, store, [batch], plays, applied)
    return True


def _merge(spark: SparkSession, store: str, batches: list[str], plays: DataFrame, applied: dict) -> None:
    """Merge the plays of new batches at once and record each of them."""
    bucket = F.pmod(F.xxhash64("user_key"), F.lit(BUCKETS)).cast("int")
    new = materialize(play_counts(clean_plays(plays, keep=())))
    touched = sorted(r["bucket"] for r in new.select(bucket.alias("bucket")).distinct().collect())
    version = max((v for v, _ in applied.values()), default=0) + 1
    if touched:
        merged = (_read(spark, store, applied, set(touched)).select(*KEYS, "play_count").unionByName(new)
                  .groupBy(*KEYS).agg(F.sum("play_count").alias("play_count")))
        (bin_ratings(merged).select(*TABLE_SCHEMA.fieldNames(), bucket.alias("bucket"))
         .repartition(len(touched), "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{store}/table/version={version}"))
    rows = [(batch, version, touched) for batch in batches]
    spark.createDataFrame(rows, APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/applied")
    applied.update({batch: (version, touched) for batch in batches})


def merge_daily(spark: SparkSession, store: str, log: DataFrame, day_col: str = "received_at") -> list[str]:
    """Apply the log's UTC days (by ``day_col``) in date order; returns the days applied now.

    Only the list of days reaches the driver.  Days are a time range, which
    the Parquet scan uses to skip the rest of the log.  A backlog is merged
    ``BACKLOG_DAYS`` days at a time, so catching up rewrites buckets less often.
    Plays without a time are a batch of their own, ``UNDATED``, after the days.
    """
    found = [r["day"] for r in log.select(utc_date(day_col).alias("day")).distinct().orderBy("day").collect()]
    days = [day for day in found if day is not None]
    applied = applied_batches(spark, store)
    waiting = [day for day in days if str(day) not in applied]
    for k in range(0, len(waiting), BACKLOG_DAYS):
        some = waiting[k:k + BACKLOG_DAYS]
        plays = log.where((F.col(day_col) >= utc_midnight(some[0])) & (F.col(day_col) < utc_midnight(some[-1] + timedelta(days=1)))
                          & utc_date(day_col).isin(some))
        _merge(spark, store, [str(day) for day in some], plays, applied)
    undated = [UNDATED] if None in found and UNDATED not in applied else []
    if undated:
        _merge(spark, store, undated, log.where(F.col(day_col).isNull()), applied)
    return [str(day) for day in waiting] + undated
