"""Incremental maintenance of user ids and of the counts and ratings table from daily arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.times import utc_date
from encore.operators.key_ranges import add_keys, create_store, key_ids
from encore.operators.prepare import clean_plays
from encore.session import workspace
from encore.sources.tables import PLAY_LOG, read_table
from encore.streaming.merge import current_table, merge_daily


def incremental_ratings_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the typed log day by day (UTC date received) into a stored table.

    Returns the table after every day is applied; rerunning against the same
    store applies nothing twice.
    """
    store = store or workspace(spark, "ratings-store")
    log = read_table(spark, tables_dir, PLAY_LOG)
    merge_daily(spark, store, log)
    return current_table(spark, store)


def incremental_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_key, user_id): ids of all users before the newest day (UTC date received), then brought up to date.

    The users of the newest day are added to the stored ranges; the ids equal a full renumbering.
    Plays without a time count as earlier ones.
    """
    plays = clean_plays(read_table(spark, tables_dir, PLAY_LOG), keep=("received_at",))
    newest = plays.agg(F.max(utc_date("received_at"))).first()[0]
    is_new = F.coalesce(utc_date("received_at") == F.lit(newest), F.lit(False))
    store = workspace(spark, "user-ids")
    create_store(spark, store)
    for arrived in (plays.where(~is_new), plays.where(is_new)):
        add_keys(spark, store, arrived.select("user_key"))
    return key_ids(spark, store).toDF("user_key", "user_id")
