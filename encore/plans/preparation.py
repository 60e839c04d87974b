"""Preparation jobs: raw log lines and the typed log into ratings; the ratings CSV.

Inputs (in ``tables_dir``): ``log_lines`` (raw dump lines), ``play_log``
(typed scrobbles) and ``rating_export`` (raw lines of ratings CSV files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog, prepare
from encore.session import workspace
from encore.sources import listen_log, ratings_csv
from encore.sources.tables import LOG_LINES, PLAY_LOG, RATING_EXPORT, read_table


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh workspace folder and read it back."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def scanned_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows of the ratings export (see ``scan_ratings_export``)."""
    return ratings_csv.scan_ratings(read_table(spark, tables_dir, RATING_EXPORT))


def cleaned_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.clean_plays(read_table(spark, tables_dir, PLAY_LOG))


# --- raw log lines -----------------------------------------------------------

def ingest_listen_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw log lines into six text fields; rejected lines go to a quarantine table.

    Both tables are written; the parsed records are returned.
    """
    lines = read_table(spark, tables_dir, LOG_LINES)
    folder = workspace(spark, "listen-log")
    listen_log.log_line_rejects(lines).write.parquet(f"{folder}/rejects")
    listen_log.parse_log_lines(lines).write.parquet(f"{folder}/records")
    return spark.read.schema(listen_log.LISTEN_RECORD_SCHEMA).parquet(f"{folder}/records")


def listen_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: raw lines the parser skips, with the reason."""
    lines = read_table(spark, tables_dir, LOG_LINES)
    return _write_and_read(listen_log.log_line_rejects(lines), "listen-log-rejects")


def prepare_ratings_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw dump lines to the ratings CSV file, returned as read back from the file."""
    records = listen_log.parse_log_lines(read_table(spark, tables_dir, LOG_LINES))
    ratings = prepare.ratings_table(records)
    path = workspace(spark, "ratings-csv")
    ratings_csv.write_ratings_csv(ratings, path)
    return ratings_csv.read_ratings_csv(spark, path)


# --- typed log ---------------------------------------------------------------

def prepare_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log to the per-user 1-5 ratings table, written as Parquet."""
    ratings = prepare.ratings_table(read_table(spark, tables_dir, PLAY_LOG))
    return _write_and_read(ratings, "ratings-table")


def clean_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned plays: user_key, track_key, song, played_at."""
    return cleaned_plays(spark, tables_dir)


def track_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track keys carrying more than one cleaned label."""
    return prepare.label_conflicts(cleaned_plays(spark, tables_dir))


def log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, cleaned plays, distinct users, tracks and labels."""
    return prepare.log_stats(read_table(spark, tables_dir, PLAY_LOG))


def play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per user, track and label in the cleaned log."""
    return prepare.play_counts(cleaned_plays(spark, tables_dir))


def encode_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense user ids in sorted key order."""
    return prepare.encode_keys(cleaned_plays(spark, tables_dir), "user_key", "user_id")


def encode_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense track ids in sorted key order."""
    return prepare.encode_keys(cleaned_plays(spark, tables_dir), "track_key", "track_id")


def bin_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play counts with their 1-5 rating within each user's count range."""
    counts = prepare.play_counts(cleaned_plays(spark, tables_dir))
    return prepare.bin_ratings(counts).select(
        "user_key", "track_key", "song", "play_count", "rating")


# --- the ratings export ------------------------------------------------------

def scan_ratings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows with their file and line."""
    return scanned_ratings(spark, tables_dir)


def scan_track_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track labels of every line whose track id is an integer."""
    return ratings_csv.scan_track_names(read_table(spark, tables_dir, RATING_EXPORT))


def ratings_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scanned ratings as CSV to a new folder and read them back."""
    rows = scanned_ratings(spark, tables_dir).select(*ratings_csv.RATING_COLUMNS)
    path = workspace(spark, "ratings-roundtrip")
    ratings_csv.write_ratings_csv(rows, path)
    return ratings_csv.read_ratings_csv(spark, path)


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: blank, header, kept and rejected line counts."""
    return ratings_csv.export_quality(read_table(spark, tables_dir, RATING_EXPORT))


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows, distinct users and distinct tracks of the export."""
    return catalog.dataset_stats(scanned_ratings(spark, tables_dir))


def dedupe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per user and track, the last line winning."""
    return catalog.dedupe_ratings(scanned_ratings(spark, tables_dir))


def track_catalog_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each track from its first valid rating line."""
    return catalog.track_catalog(scanned_ratings(spark, tables_dir), "first")


def track_catalog_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of each track from its last line with a valid track id."""
    names = ratings_csv.scan_track_names(read_table(spark, tables_dir, RATING_EXPORT))
    return catalog.track_catalog(names, "last")


def first_seen_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and tracks numbered by first appearance in file order."""
    return catalog.first_seen_index(scanned_ratings(spark, tables_dir))


def ratings_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of the typed log with their original keys (for the log-based models)."""
    return prepare.ratings_with_keys(read_table(spark, tables_dir, PLAY_LOG))



def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and rating value: rows and share of the file's rows.

    Equal-width bins over skewed play counts put most ratings in the lowest
    bin; this shows how skewed the explicit ratings are before any model.
    """
    rows = scanned_ratings(spark, tables_dir)
    per_value = rows.groupBy("file_name", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_total"))
    return (per_value.join(per_file, "file_name")
            .select("file_name", "rating", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


def track_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track of the cleaned log: plays, distinct listeners and mean 1-5 rating.

    A listener counts once per track; with two labels, the listener's
    ratings of both are averaged first.  It ranks a fallback list for users
    who have no neighbours.
    """
    ratings = bin_ratings(spark, tables_dir)
    per_listener = ratings.groupBy("track_key", "user_key").agg(
        F.sum("play_count").alias("_plays"), F.avg("rating").alias("_rating"))
    return per_listener.groupBy("track_key").agg(
        F.sum("_plays").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        F.avg("_rating").alias("mean_rating"))
