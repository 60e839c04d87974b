"""Streams across stops, retries and new models."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from encore.sources.listen_log import log_line_rejects, parse_log_lines
from encore.sources.tables import read_table
from encore.streaming import hourly, ingest, merge


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_survives_a_stop_inside_a_batch(spark, sf0001, tmp_path, monkeypatch):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    lines = read_table(spark, sf0001, "log_lines")
    lines.repartition(3).write.parquet(landing)
    write, calls = ingest.write_changes, []

    def stops_once(changes, path, batch_id):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped between the two tables")
        write(changes, path, batch_id)

    monkeypatch.setattr(ingest, "write_changes", stops_once)
    with pytest.raises(Exception, match="stopped"):
        ingest.start_log_ingest(spark, landing, out, checkpoint).awaitTermination()
    ingest.start_log_ingest(spark, landing, out, checkpoint).awaitTermination()
    assert rows(ingest.ingested_records(spark, out)) == rows(parse_log_lines(lines))
    assert rows(ingest.ingested_rejects(spark, out)) == rows(log_line_rejects(lines))


def test_merge_rewrites_touched_buckets_only(spark, sf0001, tmp_path):
    store, log = str(tmp_path), read_table(spark, sf0001, "play_log")
    users = [r[0] for r in log.select("user_key").distinct().orderBy("user_key").limit(12).collect()]
    merge.merge_batch(spark, store, "all", log)
    files = lambda: {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{store}/table/*/*/*.parquet")}
    before = files()
    one = log.where(F.col("user_key") == users[0])
    assert merge.merge_batch(spark, store, "one", one) and not merge.merge_batch(spark, store, "one", one)
    after = files()
    assert before.items() <= after.items()
    assert {os.path.basename(os.path.dirname(p)) for p in after.keys() - before.keys()} in (
        {f"bucket={b}"} for b in range(merge.BUCKETS))
    total = merge.current_table(spark, store).agg(F.sum("play_count")).first()[0]
    assert total == sum(merge.play_counts(merge.clean_plays(x)).agg(F.sum("play_count")).first()[0] or 0 for x in (log, one))


def test_daily_merge_keeps_plays_with_and_without_a_time(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "play_log")
    # Made up for the test: two days, and a third of the plays without a time.
    times = [datetime(2026, 3, 1, 12), datetime(2026, 3, 2, 12), None]
    some = [r.asDict() | {"received_at": times[k % 3]} for k, r in enumerate(log.limit(90).collect())]
    plays = spark.createDataFrame([tuple(r[c] for c in log.columns) for r in some], log.schema)
    assert merge.merge_daily(spark, str(tmp_path), plays) == ["2026-03-01", "2026-03-02", merge.UNDATED]
    assert merge.merge_daily(spark, str(tmp_path), plays) == []
    expected = merge.play_counts(merge.clean_plays(plays, keep=()))
    assert rows(merge.current_table(spark, str(tmp_path)).select(expected.columns)) == rows(expected)


def test_hours_appear_once_when_a_stream_goes_on_after_a_flush(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    start = datetime(2026, 3, 1)

    def land(*hours):
        table = spark.createDataFrame([(start + timedelta(hours=h),) for h in hours], "played_at timestamp")
        table.coalesce(1).write.mode("append").parquet(landing)
        hourly.start_hourly_plays(spark, landing, table.schema, out, checkpoint).awaitTermination()
        return table.schema

    schema = land(0, 1, 2, 5)
    hourly.flush_open_hours(spark, landing, schema, out)
    land(6, 12, 13)
    got = [r.window_start for r in hourly.closed_hours(spark, out).collect()]
    assert len(got) == len(set(got)) >= 5
