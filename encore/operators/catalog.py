"""Operators over scanned rating rows: dedupe, track labels, first-seen order, counts.

"File order" is (file_name, line_no) ascending.  Every "first" or "last"
choice is a ``min_by``/``max_by`` aggregate keyed on that order, so it runs
as a partial aggregate with no sort of the whole table and no dependence on
how rows are partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.indexing import dense_index



def _file_order():
    return F.struct("file_name", "line_no")


def dedupe_ratings(rows: DataFrame) -> DataFrame:
    """One rating per (user_id, track_id): the last row in file order wins.

    Output: user_id, track_id, rating, song, row_id.
    """
    last = F.max_by(F.struct("rating", "song", "row_id"), _file_order()).alias("_last")
    return (rows.groupBy("user_id", "track_id").agg(last)
            .select("user_id", "track_id", "_last.rating", "_last.song", "_last.row_id"))


def track_catalog(rows: DataFrame, keep: str = "first") -> DataFrame:
    """One label per track_id: the first (or last) row's song in file order."""
    pick = F.min_by if keep == "first" else F.max_by
    return rows.groupBy("track_id").agg(pick("song", _file_order()).alias("song"))


def first_seen_index(rows: DataFrame, kinds: tuple[str, ...] = ("user", "track")) -> DataFrame:
    """Number users and tracks, or one of the two, by first appearance in file order.

    Output: kind ('user' or 'track'), id, position.  An id's position is the
    number of distinct ids of its kind whose first row comes earlier, so
    positions per kind run 0..n-1.
    """
    parts = []
    for kind in kinds:
        col = f"{kind}_id"
        first = rows.groupBy(col).agg(F.min(_file_order()).alias("_first"))
        flat = first.select(F.col(col).alias("id"),
                            F.col("_first.file_name").alias("_file"),
                            F.col("_first.line_no").alias("_line"))
        ranked = dense_index(flat, ["_file", "_line", "id"], "position", distinct=False)
        parts.append(ranked.select(F.lit(kind).alias("kind"), "id", "position"))
    return reduce(DataFrame.unionByName, parts)


def dataset_stats(rows: DataFrame) -> DataFrame:
    """Rating rows and exact distinct users and tracks."""
    return rows.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("track_id").alias("n_tracks"))
