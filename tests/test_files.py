"""Ratings CSV files and runs from files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore import __main__ as command
from encore.plans import als, files, knn, preparation
from encore.sources.ratings_csv import RATING_COLUMNS, RATINGS_HEADER, read_ratings_csv, write_ratings_csv

RATINGS = "row_id long, song string, play_count long, user_id long, track_id long, rating int"


def test_written_header_and_empty_label(spark, tmp_path):
    rows = [(0, "a, \"b\" :by c ", 3, 1, 2, 5), (1, "", 1, 1, 3, 1)]
    write_ratings_csv(spark.createDataFrame(rows, RATINGS).coalesce(1), str(tmp_path / "csv"))
    part = next((tmp_path / "csv").glob("part-*"))
    assert part.read_text().splitlines()[0] == RATINGS_HEADER
    assert sorted(tuple(r) for r in read_ratings_csv(spark, str(tmp_path / "csv")).collect()) == rows


@pytest.fixture(scope="module")
def ratings_path(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("files") / "ratings")
    rows = preparation.scanned_ratings(spark, sf001).orderBy("file_name", "line_no").select(*RATING_COLUMNS)
    write_ratings_csv(rows.coalesce(1), path)
    return path


def test_models_run_from_a_csv_file_for_one_user(spark, sf001, ratings_path):
    full = sorted(tuple(r) for r in knn.knn_recommend_job(spark, sf001).where("user_id = 10").collect())
    assert full and sorted(tuple(r) for r in files.recommend_from_files(spark, ratings_path, user_id=10).collect()) == full
    assert files.recommend_from_files(spark, ratings_path, user_id=-1).count() == 0
    tables = files.ratings_tables(spark, ratings_path)
    best = {r.user_id: r for r in als.als_recommend_job(spark, sf001).collect()}[5]
    one = als.als_entry_for_user(spark, tables, user_id=5).first()
    assert (one.track_id, one.song) == (best.track_id, best.song) and abs(one.score - best.score) < 1e-6


def test_whole_run_from_log_files(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").select("line")
    lines.repartition(3).write.text(str(tmp_path / "logs"))
    got = files.recommend_from_files(spark, str(tmp_path / "ratings"), str(tmp_path / "logs")).collect()
    again = files.recommend_from_files(spark, str(tmp_path / "ratings")).collect()
    assert got and sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_command_line_takes_files_and_user(spark, ratings_path, tmp_path, sf0001):
    command.main(["knn_entry_for_user", "--ratings-csv", ratings_path, "--user-id", "10", "--out", str(tmp_path / "a")])
    assert [r.user_id for r in spark.read.parquet(str(tmp_path / "a")).collect()] == [10]
    spark.read.parquet(f"{sf0001}/log_lines.parquet").select("line").write.text(str(tmp_path / "logs"))
    command.main(["prepare_ratings_file", "--log-tsv", str(tmp_path / "logs"), "--out", str(tmp_path / "b")])
    expected = preparation.prepare_ratings_file(spark, sf0001).agg(F.count("*"), F.sum("rating")).first()
    assert spark.read.parquet(str(tmp_path / "b")).agg(F.count("*"), F.sum("rating")).first() == expected
    with pytest.raises(SystemExit):
        command.main(["dataset_stats", "x", "--user-id", "1"])
