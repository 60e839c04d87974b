"""Running jobs on log and ratings files instead of a folder of tables.

``log_tables`` and ``ratings_tables`` turn files into a table folder, so every job can run on
them; ``recommend_from_files`` is the whole way from raw logs to recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import prepare
from encore.plans import knn
from encore.session import workspace
from encore.sources.line_ranges import read_numbered_lines
from encore.sources.listen_log import parse_log_lines, read_listen_log_text
from encore.sources.ratings_csv import read_ratings_lines, write_ratings_csv
from encore.sources.tables import LOG_LINES, RATING_EXPORT


def _table_folder(lines: DataFrame, name: str) -> str:
    folder = workspace(lines.sparkSession, "tables")
    lines.write.parquet(f"{folder}/{name}.parquet")
    return folder


def log_tables(spark: SparkSession, log_path: str) -> str:
    """A table folder with the lines of tab-separated dump files and their true line numbers, so rejected lines can be found."""
    return _table_folder(read_numbered_lines(spark, log_path), LOG_LINES)


def ratings_tables(spark: SparkSession, ratings_path: str) -> str:
    """A table folder with the lines of a ratings CSV file or folder."""
    return _table_folder(read_ratings_lines(spark, ratings_path), RATING_EXPORT)


def save_ratings(spark: SparkSession, log_path: str, ratings_path: str) -> None:
    """Prepare ratings from dump files and save them as CSV, in ``row_id`` order."""
    ratings = prepare.ratings_table(parse_log_lines(read_listen_log_text(spark, log_path)))
    write_ratings_csv(ratings.repartitionByRange("row_id").sortWithinPartitions("row_id"), ratings_path)


def recommend_from_files(spark: SparkSession, ratings_path: str, log_path: str | None = None,
                         user_id: int | None = None) -> DataFrame:
    """The five best tracks per user from two neighbours, from files alone.

    With ``log_path``, ratings are first prepared from its dump files and saved at
    ``ratings_path``; otherwise the ratings there are used.  ``user_id`` asks for one
    user only; an unknown one gives no rows.
    """
    if log_path is not None:
        save_ratings(spark, log_path, ratings_path)
    users = None if user_id is None else spark.range(1).select(F.lit(user_id).cast("bigint").alias("user_id"))
    return knn.recommend_from_export(spark, ratings_tables(spark, ratings_path), users)
