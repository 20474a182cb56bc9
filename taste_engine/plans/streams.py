"""Runnable streaming jobs over a folder of tables.

Each job streams the folder's ratings table to completion (everything
available now), then returns the table it keeps.  Checkpoint and output live
in a stable folder per input under the shared storage folder, so running a
job again continues from its checkpoint: rows already counted are not counted
again, and new files in the source are picked up.
"""

from pyspark.sql import DataFrame, SparkSession

from taste_engine.sources.tables import input_key, load_catalog, stable_location
from taste_engine.streaming import ratings_stream as rs
from taste_engine.streaming import sessions


def _folders(spark: SparkSession, name: str, base_dir: str):
    root = stable_location(spark, "streams", name, input_key(base_dir))
    return f"{root}/table", f"{root}/checkpoint"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    source, file_name = rs.ratings_source(spark, base_dir)
    return rs.rating_stream(spark, source, file_name)


def stream_movie_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-movie statistics kept current over the rating stream."""
    out, checkpoint = _folders(spark, "movie_stats", base_dir)
    rs.start_movie_totals(_events(spark, base_dir), out, checkpoint)
    return rs.current_movie_stats(spark, load_catalog(spark, base_dir), out)


def stream_user_genre_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user genre counts kept current over the rating stream."""
    out, checkpoint = _folders(spark, "user_genre_counts", base_dir)
    rs.start_user_genre_counts(_events(spark, base_dir), load_catalog(spark, base_dir), out, checkpoint)
    return rs.current_user_genre_counts(spark, out)


def stream_favorite_genres_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's top-five genre labels kept current; labels that drop out disappear."""
    out, checkpoint = _folders(spark, "favorite_genres", base_dir)
    rs.start_user_genre_counts(_events(spark, base_dir), load_catalog(spark, base_dir), out, checkpoint)
    return rs.current_favorite_genres(spark, out)


def stream_daily_rating_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per movie and UTC day of event time; rows of any lateness land in their day."""
    out, checkpoint = _folders(spark, "daily_rating_counts", base_dir)
    rs.start_daily_rating_counts(_events(spark, base_dir), out, checkpoint)
    return rs.current_daily_rating_counts(spark, out)


def stream_dedupe_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct rating event passed on once, across micro-batches and restarts."""
    out, checkpoint = _folders(spark, "dedupe_ratings", base_dir)
    rs.start_dedupe_ratings(_events(spark, base_dir), out, checkpoint)
    return rs.read_deduped(spark, out)


def stream_latest_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest rating per user and movie, upserted per micro-batch; older late rows never win."""
    out, checkpoint = _folders(spark, "latest_ratings", base_dir)
    rs.start_latest_ratings(_events(spark, base_dir), out, checkpoint)
    return rs.current_latest_ratings(spark, out)


def stream_rating_sessions_job(spark: SparkSession, base_dir: str, gap: int = sessions.GAP) -> DataFrame:
    """Each user's sittings, kept current; late ratings extend or join earlier ones.  ``gap`` is in seconds."""
    out, checkpoint = _folders(spark, f"rating_sessions_{gap}", base_dir)
    sessions.start_rating_sessions(_events(spark, base_dir), out, checkpoint, gap)
    return sessions.current_rating_sessions(spark, out, gap)
