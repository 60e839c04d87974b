"""Ratings of a typed log by number against the table with row numbers."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators import prepare
from encore.plans import knn


def test_numbered_ratings_keep_the_last_label(spark):
    # Plays made up for the test: tracks with two labels, names without ASCII letters, missing keys.
    plays = [(f"u{u}", f"t{t}", f"name {t}{'' if (u + t + k) % 3 else ' (live)'}", "band")
             for u in range(12) for t in range(u % 4, 15) for k in range((u * t) % 5 + 1)]
    plays += [(None, "t1", "name 1", "band"), ("u1", None, "name 1", "band"), ("u99", "t99", "é", "band")]
    log = spark.createDataFrame(plays, "user_key string, track_key string, track_name string, artist_name string")
    last = prepare.ratings_with_keys(log).groupBy("user_id", "track_id").agg(
        F.max_by(F.struct("rating", "song", "user_key", "track_key"), "row_id").alias("r")).select("user_id", "track_id", "r.*")
    rows = lambda table: sorted(map(tuple, table.collect()))
    assert rows(knn.log_ratings(log)) == rows(last)

    # Only numbers are stored for each rating.
    assert "string" not in {kind for _, kind in prepare.numbered_ratings(log).ratings.dtypes}
