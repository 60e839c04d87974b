"""Dense ids in key order that stay cheap to keep while new keys arrive.

Keys are stored in sorted ranges of bounded size, and a small table lists the ranges with their
number of keys.  The id of a key is its place inside its range plus the number of keys in all ranges
before.  New keys rewrite only the ranges they fall into; ids behind them move because the counts
before them grew, without any of their rows being touched.

A store holds ``keys/batch=N/part=M`` with the keys of one range, and ``ranges/version=N`` with the
list after batch N.  A list is written last, in one file, so an interrupted batch changes nothing.
Earlier versions stay readable; their files are left in place.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.indexing import dense_index
from encore.session import release, share_package, write_and_read

# Keys in a range; each is written by one task.
RANGE_KEYS = 1 << 20


def create_store(spark: SparkSession, store: str) -> None:
    """Begin an empty store in a new folder."""
    none = spark.createDataFrame([], "low string, n_keys long, batch int, part int")
    none.coalesce(1).write.mode("errorifexists").parquet(f"{store}/ranges/version=0")


def _newest(spark: SparkSession, store: str) -> int:
    # Listed from the folder names, because the first list has no rows.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/ranges")
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    done = [int(e.getPath().getName().split("=")[1]) for e in entries if "=" in e.getPath().getName()]
    return max(done)


def stored_ranges(spark: SparkSession, store: str) -> DataFrame:
    """(low, n_keys, batch, part): the current ranges, their smallest keys, and the batch that wrote them last."""
    return spark.read.parquet(f"{store}/ranges/version={_newest(spark, store)}")


def _read_keys(spark: SparkSession, store: str, ranges: list) -> DataFrame:
    schema = "key string, place long, batch int, part int"
    if not ranges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/keys").parquet(
        *(f"{store}/keys/batch={r['batch']}/part={r['part']}" for r in ranges))


def add_keys(spark: SparkSession, store: str, keys: DataFrame, range_keys: int = RANGE_KEYS) -> int:
    """Add the values of the only column of ``keys``; returns how many ranges were written.

    Null, repeated and known keys change nothing.  A range that outgrows ``range_keys`` is cut.
    """
    share_package(spark)
    version = _newest(spark, store)
    # One row per range, not per key.
    ranges = stored_ranges(spark, store).orderBy("low").collect()
    lows = [r["low"] for r in ranges]

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return values.map(lambda key: max(bisect_right(lows, key) - 1, 0)).astype("int32")

    given = keys.toDF("key").where("key is not null").distinct()
    given = write_and_read(given.withColumn("number", range_of("key")), "given-keys")
    near = [r["number"] for r in given.select("number").distinct().collect()]
    numbers = spark.createDataFrame([(ranges[i]["batch"], ranges[i]["part"], i) for i in near if ranges],
                                    "batch int, part int, number int")
    stored = _read_keys(spark, store, [ranges[i] for i in near if ranges]).join(
        numbers, ["batch", "part"]).select("key", "number")
    added = write_and_read(given.join(stored, "key", "left_anti").select("key", "number"), "added-keys")
    touched = added.select("number").distinct()
    rewritten = {r["number"] for r in touched.collect()}
    if not rewritten:
        release(given, added)
        return 0
    merged = stored.join(touched, "number", "left_semi").select("number", "key").unionByName(added)
    placed = dense_index(merged, ["number", "key"], "position")
    starts = placed.groupBy("number").agg(F.min("position").alias("start"))
    place = F.col("position") - F.col("start")
    pieces = write_and_read(placed.join(starts, "number").select(
        "number", "key", F.floor(place / range_keys).alias("piece"), (place % range_keys).alias("place")), "placed-keys")
    parts = dense_index(pieces, ["number", "piece"], "part").withColumn("part", F.col("part").cast("int"))
    parts = write_and_read(parts, "parts")
    batch = version + 1
    (pieces.join(parts, ["number", "piece"]).select("key", "place", "part").repartition("part")
     .write.mode("overwrite").partitionBy("part").parquet(f"{store}/keys/batch={batch}"))
    written = (pieces.join(parts, ["number", "piece"]).groupBy("part")
               .agg(F.min("key").alias("low"), F.count("*").alias("n_keys"))
               .select("low", "n_keys", F.lit(batch).alias("batch"), "part"))
    kept = spark.createDataFrame([tuple(r) for i, r in enumerate(ranges) if i not in rewritten],
                                 "low string, n_keys long, batch int, part int")
    kept.unionByName(written).coalesce(1).write.parquet(f"{store}/ranges/version={batch}")
    n_written = parts.count()
    release(given, added, pieces, parts)
    return n_written


def key_ids(spark: SparkSession, store: str) -> DataFrame:
    """(key, id): every key with its 0-based position in binary order."""
    ranges = stored_ranges(spark, store)
    # One row per range, so a single window task is enough.
    before = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("batch", "part", F.coalesce(F.sum("n_keys").over(before), F.lit(0)).alias("before"))
    return _read_keys(spark, store, ranges.collect()).join(offsets, ["batch", "part"]).select(
        "key", (F.col("before") + F.col("place")).alias("id"))
