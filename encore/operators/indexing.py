"""Dense 0-based numbering in sorted key order without a single-partition window.

``row_number()`` over a window with no partition moves every row to one
task.  Instead the distinct keys are range-partitioned and sorted within
each partition; each row's position is its offset inside its partition plus
the number of rows in all earlier partitions.  Only one count per partition
ever reaches a single task, so the numbering scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize


def dense_index(df: DataFrame, keys: list[str], out_col: str,
                num_partitions: int | None = None, distinct: bool = True,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct ``keys`` value with ``out_col`` = its 0-based rank.

    Without ``distinct`` every row is numbered and keeps its ``carry`` columns.

    Ranks follow ascending binary order of the keys (nulls first), run
    0..n-1 without gaps, and are identical however the input is partitioned.
    The numbered keys are checkpointed so the sampled range boundaries, and
    with them the numbering, stay fixed while the result is reused.
    """
    spark = df.sparkSession
    base = df.select(*keys, *carry)
    if distinct:
        base = base.distinct()
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(k).asc_nulls_first() for k in keys]
    numbered = (base.repartitionByRange(n, *ordered)
                .sortWithinPartitions(*ordered)
                .select(*keys, *carry,
                        F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid")))
    numbered = materialize(numbered)
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                             F.min("_mid").alias("_first"))
    # One row per partition: a global window here is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(*keys, *carry, (F.col("_mid") - F.col("_first") + F.col("_offset")).alias(out_col)))
