"""Sittings: a user's ratings that follow each other closely, kept current over the rating stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taste_engine.operators.profiles import tasks_for
from taste_engine.streaming.ratings_stream import for_each_batch
from taste_engine.streaming.sinks import BatchLog

GAP = 1800
# A row for each movie of a session, with the bounds of the whole session.
SESSIONS_SCHEMA = "user_id bigint, started bigint, ended bigint, movie_id bigint, n_ratings bigint"


def join_sessions(rows: DataFrame, gap: int = GAP) -> DataFrame:
    """Join sessions of a user that lie at most ``gap`` seconds apart, in whatever order they were found.

    A late rating is a session of its own at first; it then extends a
    neighbour, joins two, or stays alone.
    """
    # Sorting takes several times the memory of the rows, so each task gets a bounded number of them.
    rows = rows.repartition(tasks_for(rows), "user_id")
    by_start = Window.partitionBy("user_id").orderBy("started")
    ended = F.max("ended").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("opens", F.when(F.col("started") <= ended + gap, 0).otherwise(1))
    # A range takes in all rows of the same start, so these stay together in any order.
    numbered = opened.withColumn("session", F.sum("opens").over(by_start.rangeBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("user_id", "session")
    bounds = numbered.select("user_id", F.min("started").over(whole).alias("started"), F.max("ended").over(whole).alias("ended"), "movie_id", "n_ratings")
    return bounds.groupBy("user_id", "started", "ended", "movie_id").agg(F.sum("n_ratings").alias("n_ratings"))


def _sessions_log(out: str, gap: int) -> BatchLog:
    return BatchLog(out, SESSIONS_SCHEMA, partial(join_sessions, gap=gap))


def start_rating_sessions(events: DataFrame, out: str, checkpoint: str, gap: int = GAP, interval=None):
    """Each micro-batch stores the sessions among its own ratings; ratings without a time are left out."""
    log = _sessions_log(out, gap)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        at = F.col("rated_at")
        single = batch.where("rated_at is not null").select("user_id", at.alias("started"), at.alias("ended"), "movie_id", F.lit(1).cast("bigint").alias("n_ratings"))
        log.write(join_sessions(single, gap), batch_id)

    return for_each_batch(events, take_in, checkpoint, interval)


def current_rating_sessions(spark: SparkSession, out: str, gap: int = GAP) -> DataFrame:
    """All sessions so far: user_id, started_at, ended_at, n_ratings and n_movies (distinct, null left out)."""
    found = _sessions_log(out, gap).read(spark).groupBy("user_id", "started", "ended").agg(F.sum("n_ratings").alias("n_ratings"), F.count("movie_id").alias("n_movies"))
    return found.select("user_id", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"), "n_ratings", "n_movies")
