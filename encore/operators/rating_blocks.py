"""Ratings cut into blocks that stay where they are while factors are sent to them.

Alternating least squares reads all ratings in every half-step.  Here they are partitioned once by each side.  A block
holds the ratings of some users (or tracks) and lists the factor rows of the other side that it needs.
A half-step sends each block every one of those rows once, however many of its ratings use it.  Ratings never move again.

An id with very many ratings is shared out among several blocks.  Each sums its own part, and the parts are added.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import release, share_package, write_and_read

BLOCK_RATINGS = 1 << 19


def feature_matrix(features: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy().reshape(-1, rank)


def _pack(ratings: pa.Table) -> pa.Table:
    """One row for a block: its ids, the ids it needs, and each rating by its places in the two lists."""
    solve, row = np.unique(ratings["solve"].to_numpy(), return_inverse=True)
    needed, column = np.unique(ratings["fixed"].to_numpy(), return_inverse=True)
    columns = {"ids": solve, "needed": needed, "row": row.astype(np.int32), "column": column.astype(np.int32),
               "rating": ratings["rating"].to_numpy()}
    return pa.table({"block": ratings["block"].slice(0, 1)} | {name: [values] for name, values in columns.items()})


def _keep_partitioned(table: DataFrame, key: str, n: int) -> DataFrame:
    """``table`` cached in ``n`` partitions by ``key``, so that later joins on the key leave it in place.

    Spark relies on the partitions of a cached table only if it was planned without adaptive execution, which might change
    them, and if there are several.
    """
    conf, name = table.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return table.repartition(max(2, n), key).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(name, before)


@dataclass
class RatingBlocks:
    """``ratings`` has a row for each block and is kept in place; ``wanted`` lists the blocks that need each fixed id."""
    ratings: DataFrame
    wanted: DataFrame
    stored: DataFrame
    shared_out: bool

    @classmethod
    def cut(cls, ratings: DataFrame, solve_key: str, fixed_key: str, block_ratings: int = BLOCK_RATINGS) -> RatingBlocks:
        """Blocks of about ``block_ratings`` rows of ``ratings``, cut by ``solve_key``."""
        share_package(ratings.sparkSession)
        rows = ratings.select(F.col(solve_key).cast("long").alias("solve"), F.col(fixed_key).cast("long").alias("fixed"),
                              F.col("rating").cast("double"))
        sizes = rows.groupBy("solve").agg(F.ceil(F.count("*") / block_ratings).cast("int").alias("parts"))
        total, most = rows.count(), sizes.agg(F.max("parts")).first()[0] or 0
        n_blocks = max(1, math.ceil(total / block_ratings))
        part = F.lit(0)
        if most > 1:
            rows = rows.join(sizes.where("parts > 1"), "solve", "left")
            part = F.pmod(F.xxhash64("fixed"), F.coalesce("parts", F.lit(1)))
        blocked = rows.select(F.pmod(F.xxhash64("solve", part.cast("int")), F.lit(n_blocks)).cast("int").alias("block"), "solve", "fixed", "rating")
        stored = write_and_read(blocked.groupBy("block").applyInArrow(
            _pack, "block int, ids array<long>, needed array<long>, row array<int>, column array<int>, rating array<double>"), "rating-blocks")
        wanted = stored.select("block", F.explode("needed").alias("id")).groupBy("id").agg(F.collect_list("block").alias("blocks"))
        return cls(_keep_partitioned(stored, "block", n_blocks), wanted.persist(StorageLevel.MEMORY_AND_DISK), stored, most > 1)

    def weighted_sums(self, fixed: DataFrame, rank: int, matrix: np.ndarray) -> DataFrame:
        """(id, features): ``matrix`` times the sum of the id's ratings, each times the factors of what was rated."""

        def sums(block: pa.Table, sent: pa.Table) -> pa.Table:
            values = {name: block[name].combine_chunks().flatten().to_numpy() for name in ("ids", "needed", "row", "column", "rating")}
            factors = np.zeros((len(values["needed"]), rank))
            factors[np.searchsorted(values["needed"], sent["id"].to_numpy())] = feature_matrix(sent["features"], rank)
            total = np.stack([np.bincount(values["row"], values["rating"] * feature[values["column"]], len(values["ids"]))
                              for feature in factors.T], axis=1)
            solved = (total @ matrix.T).ravel()
            return pa.table({"id": values["ids"], "features": pa.ListArray.from_arrays(
                pa.array(np.arange(0, len(solved) + 1, rank), pa.int32()), pa.array(solved))})

        sent = fixed.join(self.wanted, "id").select(F.explode("blocks").alias("block"), "id", "features")
        solved = self.ratings.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(sums, "id long, features array<double>")
        if not self.shared_out:
            return solved
        return solved.groupBy("id").agg(F.array(*[F.sum(F.col("features")[j]) for j in range(rank)]).alias("features"))

    def release(self) -> None:
        """Free the blocks; nothing may use them any more."""
        self.ratings.unpersist()
        self.wanted.unpersist()
        release(self.stored)
