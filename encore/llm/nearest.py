"""Nearest vectors by largest inner product, as a join of matrix blocks.

Queries and candidates are dealt to blocks, and each pair of blocks is one tile of the product
matrix.  A tile is first multiplied in 8-bit integers, with an exact bound on the rounding error.
Only pairs that can still be among the nearest are computed from the
original vectors in double precision, and heaps keep each query's best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import share_package, write_and_read

NEIGHBOURS = 20
BLOCK_ROWS = 16_384
_TILE_ROWS = 2048
# Products of this many 8-bit pairs stay exact in single precision.
_EXACT_DIMENSIONS = 1024


def _quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the lengths of the rounded-off rest and of the rounded vector."""
    scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    rounded = small * scale[:, None]
    return small, scale, np.linalg.norm(vectors - rounded, axis=1), np.linalg.norm(rounded, axis=1)


def _tile_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The integer product of 8-bit rows, exact in parts that single precision holds."""
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _EXACT_DIMENSIONS):
        total += a[:, k:k + _EXACT_DIMENSIONS].astype(np.float32) @ b[:, k:k + _EXACT_DIMENSIONS].astype(np.float32).T
    return total


def block_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> list[tuple[int, int, float]]:
    """(query, candidate, score) of each query's ``k`` best candidates in one pair of blocks."""
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    same = pd.Series([v.tobytes() for v in vectors])
    copy = same.groupby(same).cumcount().to_numpy()
    ids, vectors = ids[copy <= k], vectors[copy <= k]
    small_q, scale_q, rest_q, _ = _quantise(queries)
    length_q = np.linalg.norm(queries, axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    least = np.full(len(query_ids), -np.inf)
    for begin in range(0, len(ids), _TILE_ROWS):
        own_ids, own = ids[begin:begin + _TILE_ROWS], vectors[begin:begin + _TILE_ROWS]
        small, scale, rest, rounded = _quantise(own)
        for top in range(0, len(query_ids), _TILE_ROWS):
            part = slice(top, top + _TILE_ROWS)
            near = _tile_product(small_q[part], small) * scale_q[part, None] * scale
            # |x.y - x'.y'| <= |x||y - y'| + |x - x'||y'|, and a little for double rounding.
            error = length_q[part, None] * rest + rest_q[part, None] * rounded + 1e-9 * length_q[part, None] * (rest + rounded)
            floor = least[part]
            if len(own_ids) > k + 1:
                # The k + 1 best lower bounds leave k besides the query itself.
                floor = np.maximum(floor, np.partition(near - error, -k - 1, axis=1)[:, -k - 1])
            rows, columns = np.nonzero(near + error >= floor[:, None])
            for some in np.array_split(np.arange(len(rows)), 1 + len(rows) * own.shape[1] // (1 << 22)):
                scores = (queries[top + rows[some]] * own[columns[some]]).sum(axis=1)
                for row, candidate, score in zip((top + rows[some]).tolist(), own_ids[columns[some]].tolist(), scores.tolist()):
                    if candidate == query_ids[row]:
                        continue
                    heap, entry = heaps[row], (score, -candidate)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
            least[part] = [heap[0][0] if len(heap) == k else -np.inf for heap in heaps[part]]
    return [(int(q), -minus, score) for q, heap in zip(query_ids, heaps) for score, minus in heap]


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) without null, zero and non-finite vectors.

    Rows that repeat an id count once, with the smallest of their vectors.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both tables hold (vec_id, vector) as ``usable_vectors`` returns them.  A query's
    own id is no candidate, ties go to the smaller id, and a query with fewer candidates gets
    them all.  Vectors are compared with those of equal length only.  The result is exact.

    Blocks hold about ``block_rows`` vectors, dealt by a hash of the id, so no
    group grows with the data or with copies of one vector.
    """
    share_package(queries.sparkSession)
    n_queries, n_vectors = (max(1, -(-table.count() // block_rows)) for table in (queries, vectors))
    deal = lambda table, own, n_own, other, n_other: (
        table.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))
    left = deal(queries, "row", n_queries, "column", n_vectors)
    right = deal(vectors, "column", n_vectors, "row", n_queries)

    def tile(some: pd.DataFrame, all_: pd.DataFrame) -> pd.DataFrame:
        found = block_nearest(some["vec_id"].to_numpy(), np.stack(some["vector"]), all_["vec_id"].to_numpy(),
                              np.stack(all_["vector"]), k) if len(some) and len(all_) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ("size", "row", "column")
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(tile, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(embeddings: DataFrame, every: int = 20) -> DataFrame:
    """The nearest vectors of every row whose id is divisible by ``every``, among all rows."""
    vectors = write_and_read(usable_vectors(embeddings), "vectors")
    return nearest_vectors(vectors.where(F.col("vec_id") % every == 0), vectors)
