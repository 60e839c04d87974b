"""Answering recommendation requests as they arrive.

Requests land as files.  Each micro-batch reads the newest published neighbour
model, scores only the users who ask, and stores one row per request with its
list of answers (see ``changelog``).  A retried request replaces its own
answer, so it is answered once however late the retry comes, and a new model is used from
the next batch on without a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.operators.neighbors import knn_scores
from encore.operators.recommend import attach_names, rank_by_score
from encore.streaming.changelog import current, write_changes

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("n_tracks", T.IntegerType()),
])

ANSWER_COLUMNS = ["request_id", "rank", "user_id", "track_id", "score", "song"]
# The tables of a published model; the last one is written last and marks the version as complete.
MODEL_TABLES = ("ratings", "names", "neighbors")


def publish_model(model_dir: str, version: int, ratings: DataFrame, names: DataFrame, neighbors: DataFrame) -> None:
    """Store a neighbour model: training ratings, track labels and neighbour lists."""
    for name, table in zip(MODEL_TABLES, (ratings, names, neighbors)):
        table.write.mode("overwrite").parquet(f"{model_dir}/{name}/version={version}")


def newest_model(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """The tables of the latest complete version."""
    version = spark.read.parquet(f"{model_dir}/{MODEL_TABLES[-1]}").agg(F.max("version")).first()[0]
    return {name: spark.read.parquet(f"{model_dir}/{name}/version={version}") for name in MODEL_TABLES}


def answer_requests(requests: DataFrame, model: dict[str, DataFrame], default_n: int = 5) -> DataFrame:
    """(request_id, answers) for each neighbour-model request that names a user.

    ``answers`` is the list of ranked tracks, empty for a user without neighbours.
    """
    wanted = (requests.where((F.lower(F.trim("model")) == "knn") & F.col("user_id").isNotNull())
              .dropDuplicates(["request_id"])
              .select("request_id", "user_id", F.coalesce("n_tracks", F.lit(default_n)).alias("n")))
    most = wanted.agg(F.max("n")).first()[0] or 1
    lists = model["neighbors"].join(wanted.select("user_id").distinct(), "user_id", "left_semi")
    ranked = attach_names(rank_by_score(knn_scores(lists, model["ratings"], best=max(most, 1)), max(most, 1)), model["names"])
    ranked = ranked.select("user_id", F.struct("rank", "user_id", "track_id", "score", "song").alias("answer"))
    own = F.when(F.col("answer.rank") <= F.col("n"), F.col("answer"))
    return (wanted.join(ranked, "user_id", "left").groupBy("request_id")
            .agg(F.array_sort(F.collect_list(own)).alias("answers")))


def start_request_serving(spark: SparkSession, landing_dir: str, model_dir: str, output_dir: str,
                          checkpoint_dir: str, default_n: int = 5, max_files_per_trigger: int = 8,
                          available_now: bool = True) -> StreamingQuery:
    """Start serving the requests that land in ``landing_dir`` from the models in ``model_dir``."""
    def answer(batch: DataFrame, batch_id: int) -> None:
        model = newest_model(batch.sparkSession, model_dir)
        write_changes(answer_requests(batch, model, default_n), output_dir, batch_id)

    writer = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir).writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answered(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per answered request and rank."""
    return current(spark, output_dir, ["request_id"]).select("request_id", F.inline("answers")).select(*ANSWER_COLUMNS)
