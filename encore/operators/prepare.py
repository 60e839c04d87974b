"""From a typed listening log to per-user 1-5 ratings.

Steps, each a DataFrame-to-DataFrame function:

1. ``clean_plays``    complete rows, ASCII-only names, ``song`` label
2. ``play_counts``    plays per (user_key, track_key, song)
3. ``encode_keys``    dense integer ids in sorted key order
4. ``bin_ratings``    five equal-width bins over each user's own count range
5. ``ratings_table``  all of it, with ``row_id`` = position in key order

Skew: one account may hold a large share of all plays.  Counting is a
grouped aggregate with map-side partial counts, and each user's count range
is a second small aggregate joined back, so no task ever holds one user's
whole history (adaptive execution splits the join if one user's rows are
still too many).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.binning import equal_width_rating
from encore.functions.text import song_label, strip_non_ascii
from encore.operators.indexing import dense_index
from encore.session import materialize, release, write_and_read

REQUIRED_LOG_COLUMNS = ("user_key", "artist_name", "track_key", "track_name")


def clean_plays(log: DataFrame, keep: tuple[str, ...] = ("played_at",)) -> DataFrame:
    """Complete plays with ASCII-only names and the combined song label.

    Keeps rows whose user key, artist name, track key and track name are all
    present; deletes code points of 128 and above from both names (no trim,
    no case change); drops rows where a name is then empty.  Each kept row
    is one play, repeats included.  Output: user_key, track_key, song and
    the ``keep`` columns.
    """
    complete = log.dropna(how="any", subset=list(REQUIRED_LOG_COLUMNS))
    # The cleaned names come out of a generator, so the emptiness filter
    # reads them instead of re-running the regex replacement below it.
    names = F.struct(strip_non_ascii("track_name").alias("_track"),
                     strip_non_ascii("artist_name").alias("_artist"))
    cleaned = complete.select("user_key", "track_key", *keep, F.inline(F.array(names)))
    return (cleaned.where((F.col("_track") != "") & (F.col("_artist") != ""))
            .select("user_key", "track_key", song_label("_track", "_artist").alias("song"), *keep))


def play_counts(plays: DataFrame) -> DataFrame:
    """Plays per (user_key, track_key, song): the implicit feedback."""
    return (plays.groupBy("user_key", "track_key", "song")
            .agg(F.count(F.lit(1)).alias("play_count")))


def encode_keys(plays: DataFrame, key: str, out_col: str) -> DataFrame:
    """Dense ids from 0 for the distinct values of ``key``, in binary sort order."""
    return dense_index(plays.where(F.col(key).isNotNull()), [key], out_col)


def encode_user_and_track_keys(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense user ids and track ids from one numbering pass over both key sets.

    The distinct (kind, key) rows are numbered once in (kind, key) order; a
    kind's ids are its positions less the first position of that kind (a
    two-row table, broadcast).  Same result as two ``encode_keys`` calls,
    with one sampling and checkpoint pass instead of two.
    """
    keys = (counts.select(F.lit(0).alias("_kind"), F.col("user_key").alias("_key"))
            .unionByName(counts.select(F.lit(1).alias("_kind"), F.col("track_key").alias("_key"))))
    numbered = dense_index(keys.where(F.col("_key").isNotNull()), ["_kind", "_key"], "_pos")
    starts = numbered.groupBy("_kind").agg(F.min("_pos").alias("_start"))
    ids = numbered.join(F.broadcast(starts), "_kind").select(
        "_kind", "_key", (F.col("_pos") - F.col("_start")).alias("_id"))
    users = ids.where(F.col("_kind") == 0).select(F.col("_key").alias("user_key"), F.col("_id").alias("user_id"))
    tracks = ids.where(F.col("_kind") == 1).select(F.col("_key").alias("track_key"), F.col("_id").alias("track_id"))
    return users, tracks


def bin_ratings(counts: DataFrame, user_col: str = "user_key", bins: int = 5) -> DataFrame:
    """Add ``rating``: the 1..bins bin of play_count within the user's own range.

    The range (least and greatest count over all the user's rows) is a
    partial aggregate per user joined back, rather than a window, so a user
    with a huge history never lands whole in one task.
    """
    ranges = counts.groupBy(user_col).agg(F.min("play_count").alias("_lo"),
                                          F.max("play_count").alias("_hi"))
    return (counts.join(ranges, user_col)
            .withColumn("rating", equal_width_rating("play_count", "_lo", "_hi", bins))
            .drop("_lo", "_hi"))


def ratings_with_keys(log: DataFrame, bins: int = 5) -> DataFrame:
    """The ratings of a typed log, keeping the original user_key and track_key.

    Columns: row_id, user_key, track_key, song, play_count, user_id,
    track_id, rating.  One row per (user_key, track_key, song); a track with
    two labels gives two rows for one user and track.  ``row_id`` is the
    0-based position in (user_key, track_key, song) binary order.
    """
    # Counted once and checkpointed: the ids, the row numbering and the
    # bins all read it, and it is far smaller than the log.
    counts = materialize(play_counts(clean_plays(log, keep=())))
    user_ids, track_ids = encode_user_and_track_keys(counts)
    numbered = dense_index(bin_ratings(counts, bins=bins), ["user_key", "track_key", "song"], "row_id",
                           distinct=False, carry=("play_count", "rating"))
    return (numbered.join(user_ids, "user_key")
            .join(track_ids, "track_key")
            .select("row_id", "user_key", "track_key", "song", "play_count",
                    "user_id", "track_id", "rating"))


@dataclass
class NumberedRatings:
    """One rating per user and track of a typed log, and what its numbers stand for.

    ``ratings``: user_id, track_id, rating, label_id.  ``users``: user_id, user_key.  ``labels``: label_id, track_id,
    track_key, song; their numbers follow the binary order of (track_key, song).
    """
    ratings: DataFrame
    users: DataFrame
    labels: DataFrame


def numbered_ratings(log: DataFrame, bins: int = 5) -> NumberedRatings:
    """The ratings of ``ratings_with_keys`` by number; of a user's ratings of one track, that with the last label.

    Keys and labels are far longer than their numbers.  They are moved once to count plays and once to be
    numbered; everything after that moves numbers only.
    """
    counts = write_and_read(play_counts(clean_plays(log, keep=())), "play-counts")
    ranges = counts.groupBy("user_key").agg(F.min("play_count").alias("_lo"), F.max("play_count").alias("_hi"))
    users = write_and_read(encode_keys(counts, "user_key", "user_id").join(ranges, "user_key"), "users")
    labels = dense_index(counts, ["track_key", "song"], "label_id")
    labels = write_and_read(labels.join(encode_keys(labels, "track_key", "track_id"), "track_key"), "labels")
    rated = (counts.join(users, "user_key")
             .select("user_id", "track_key", "song", equal_width_rating("play_count", "_lo", "_hi", bins).alias("rating"))
             .join(labels, ["track_key", "song"]))
    ratings = write_and_read(rated.groupBy("user_id", "track_id").agg(
        F.max_by("rating", "label_id").alias("rating"), F.max("label_id").alias("label_id")), "ratings")
    release(counts)
    return NumberedRatings(ratings, users.drop("_lo", "_hi"), labels)


def ratings_table(log: DataFrame, bins: int = 5) -> DataFrame:
    """The ratings table: row_id, song, play_count, user_id, track_id, rating."""
    return ratings_with_keys(log, bins).select(
        "row_id", "song", "play_count", "user_id", "track_id", "rating")


def label_conflicts(plays: DataFrame) -> DataFrame:
    """Track keys that carry two or more distinct song labels.

    Columns: track_key, n_labels, labels (sorted, binary order), n_plays.
    The labels of one track are few (distinct labels, not plays), so the
    sorted set per track is bounded by the number of spellings.
    """
    per_label = plays.groupBy("track_key", "song").agg(F.count(F.lit(1)).alias("_plays"))
    return (per_label.groupBy("track_key")
            .agg(F.count(F.lit(1)).alias("n_labels"),
                 F.sort_array(F.collect_list("song")).alias("labels"),
                 F.sum("_plays").alias("n_plays"))
            .where(F.col("n_labels") >= 2))


def log_stats(log: DataFrame) -> DataFrame:
    """Raw rows, cleaned plays and exact distinct users, tracks and labels.

    One scan and one aggregate: the cleaning rule becomes a flag, and the
    distinct counts only see values of cleaned rows.
    """
    complete = F.lit(True)
    for name in REQUIRED_LOG_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    track = strip_non_ascii("track_name")
    artist = strip_non_ascii("artist_name")
    kept = complete & (track != "") & (artist != "")
    song = song_label(track, artist)
    return log.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count(F.when(kept, 1)).alias("n_plays"),
        F.count_distinct(F.when(kept, F.col("user_key"))).alias("n_users"),
        F.count_distinct(F.when(kept, F.col("track_key"))).alias("n_tracks"),
        F.count_distinct(F.when(kept, song)).alias("n_songs"))
