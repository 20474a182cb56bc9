"""Structured Streaming jobs over rating events.

Every job reads the ratings as a file stream with an explicit schema and keeps
its progress in a checkpoint folder.  A stopped job that is started again with
the same folders goes on where it stopped.

No job keeps state in Spark's state store.  Each micro-batch is an ordinary
batch plan (so adaptive execution splits hot movies) that stores its own
partial result once, and the table merges these partial results with a function
that doesn't care about their order.  There is no watermark: rows of any
lateness count, and nothing has to stay in memory for them.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.functions.columns import mean_rating
from taste_engine.operators import profiles
from taste_engine.operators.catalog import TOTALS_SCHEMA, add_totals, rating_totals, stats_from_totals
from taste_engine.operators.ratings import RATING_COLUMNS, RATING_SCHEMA, daily_rating_counts, latest_ratings
from taste_engine.sources.schemas import RATINGS_RAW
from taste_engine.sources.tables import hadoop_path, path_exists, ratings_from_raw
from taste_engine.streaming.sinks import BatchLog, add_per_key

COUNTS_SCHEMA = "user_id bigint, genre string, watches bigint"
DAILY_SCHEMA = "day date, movie_id bigint, n_ratings bigint, rating_sum decimal(38,6), rating_n bigint"


def rating_stream(spark: SparkSession, source: str, file_name=None, max_files_per_trigger=None) -> DataFrame:
    """Typed rating events read as a stream of Parquet files.

    ``source`` is a folder watched for new files; ``file_name`` restricts the
    stream to files of that name (one table among others in the folder).  Files
    count however old they are: by default Spark skips those a week older than
    the newest.
    """
    reader = spark.readStream.schema(RATINGS_RAW).option("maxFileAge", "36500d")
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return ratings_from_raw(reader.parquet(source))


def ratings_source(spark: SparkSession, base_dir: str):
    """(folder, file name filter) to stream the ratings table of a folder of tables."""
    path = f"{base_dir.rstrip('/')}/ratings.parquet"
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return base_dir, "ratings.parquet"


def reject_replaced_files(spark: SparkSession, checkpoint: str) -> None:
    """Raise an error when a file that a stream has read was written again since.

    A file stream takes in every path once, so the new rows would be left out
    without a word.  The stream's checkpoint tells which files it has read and
    how old they were.
    """
    if not path_exists(spark, f"{checkpoint}/sources"):
        return
    # Paths on the local disk are written with one slash or three.
    name = F.regexp_replace("path", "^file:/+", "file:/")
    known = spark.read.schema("path string, timestamp long").json(f"{checkpoint}/sources", recursiveFileLookup=True).where("path is not null").select(name.alias("path"), "timestamp")
    folders = [unquote(r.folder) for r in known.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder")).distinct().collect()]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if folders:
        # Only names and times are read, not the files.
        files = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
        present = files.select(F.col("_metadata.file_path").alias("path"), F.unix_millis("modificationTime").alias("written"))
        replaced = present.withColumn("path", name).join(known, "path").where("written > timestamp").first()
        if replaced:
            raise ValueError(f"{replaced.path} was written again after the stream had read it; deliver new rows in new files or start with a new checkpoint")


def for_each_batch(events: DataFrame, take_in: Callable[[DataFrame, int], None], checkpoint: str, interval=None):
    """Hand every micro-batch to ``take_in``.

    Without ``interval``: process everything available, then stop (the
    checkpoint lets a later run continue) and return None.  With an interval
    such as ``"1 minute"``: keep running with that trigger and return the
    ``StreamingQuery``.  Files that were replaced since they were read are an error.
    """
    reject_replaced_files(events.sparkSession, checkpoint)
    writer = events.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def _start(events: DataFrame, log: BatchLog, partial: Callable[[DataFrame], DataFrame], checkpoint: str, interval):
    return for_each_batch(events, lambda batch, batch_id: log.write(partial(batch), batch_id), checkpoint, interval)


# --- per-movie statistics ----------------------------------------------------------------


def movie_totals_log(out: str) -> BatchLog:
    return BatchLog(out, TOTALS_SCHEMA, add_totals)


def start_movie_totals(events: DataFrame, out: str, checkpoint: str, interval=None):
    """Each micro-batch stores its own totals per movie."""
    return _start(events, movie_totals_log(out), rating_totals, checkpoint, interval)


def current_movie_stats(spark: SparkSession, catalog: DataFrame, out: str) -> DataFrame:
    return stats_from_totals(catalog, movie_totals_log(out).read(spark))


# --- per-user genre counts and favourites ------------------------------------------------------


def _genre_counts_log(out: str) -> BatchLog:
    add = add_per_key(["user_id", "genre"], ["watches"])
    return BatchLog(out, COUNTS_SCHEMA, lambda rows: add(rows.repartition(profiles.tasks_for(rows), "user_id")))


def start_user_genre_counts(events: DataFrame, catalog: DataFrame, out: str, checkpoint: str, interval=None):
    """Each micro-batch stores its own counts per user and genre label.

    A row counts under the labels that its movie has when the row comes in;
    counts stay under their labels when the catalogue changes later.
    """
    return _start(events, _genre_counts_log(out), lambda batch: profiles.user_genre_counts(catalog, batch), checkpoint, interval)


def current_user_genre_counts(spark: SparkSession, out: str) -> DataFrame:
    return _genre_counts_log(out).read(spark)


def current_favorite_genres(spark: SparkSession, out: str) -> DataFrame:
    """Each user's top five genre labels with ties, from the counts that ``start_user_genre_counts`` keeps."""
    return profiles.favorite_genres(current_user_genre_counts(spark, out))


# --- per-day counts, any lateness -------------------------------------------------------------------


def _daily_log(out: str) -> BatchLog:
    return BatchLog(out, DAILY_SCHEMA, add_per_key(["day", "movie_id"], ["n_ratings", "rating_sum", "rating_n"]))


def start_daily_rating_counts(events: DataFrame, out: str, checkpoint: str, interval=None):
    """Each micro-batch stores its own counts per day and movie; late rows land in their own day."""
    return _start(events, _daily_log(out), daily_rating_counts, checkpoint, interval)


def current_daily_rating_counts(spark: SparkSession, out: str) -> DataFrame:
    mean = mean_rating(F.col("rating_sum"), F.col("rating_n"))
    return _daily_log(out).read(spark).select("day", "movie_id", "n_ratings", mean.alias("avg_rating"))


# --- replay removal ----------------------------------------------------------------------------------


def _distinct_log(out: str) -> BatchLog:
    """Batches that have no row in common, so there is nothing to merge."""
    return BatchLog(out, RATING_SCHEMA, lambda rows: rows)


def start_dedupe_ratings(events: DataFrame, out: str, checkpoint: str, interval=None):
    """Each micro-batch stores those of its distinct events that the table doesn't hold yet.

    The table itself is the memory of seen events.  Only its rows from the
    micro-batch's own span of time are read, by Parquet's row-group statistics.
    """
    log = _distinct_log(out)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("rated_at"), F.max("rated_at")).first()
        seen = log.rows(batch.sparkSession).where(F.col("rated_at").isNull() | F.col("rated_at").between(low, high)).alias("seen")
        new = batch.distinct().alias("new")
        same = [F.col(f"new.{name}").eqNullSafe(F.col(f"seen.{name}")) for name in RATING_COLUMNS]
        log.write(new.join(seen, same, "left_anti"), batch_id)

    return for_each_batch(events, take_in, checkpoint, interval)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    return _distinct_log(out).read(spark)


# --- latest rating per user and movie -----------------------------------------------------------------


def latest_log(out: str) -> BatchLog:
    return BatchLog(out, RATING_SCHEMA, latest_ratings)


def start_latest_ratings(events: DataFrame, out: str, checkpoint: str, interval=None):
    """Each micro-batch stores its latest row per (user, movie); reads keep the latest across batches."""
    return _start(events, latest_log(out), latest_ratings, checkpoint, interval)


def current_latest_ratings(spark: SparkSession, out: str) -> DataFrame:
    """Upserted view: a late row with an older time never replaces a newer one."""
    return latest_log(out).read(spark)
