"""Batch-at-a-time maintenance of stored results.

Rating events arrive as files.  Those not yet taken in are staged in one pass,
split into one batch per UTC calendar year of event time plus one for rows
without a time.  A batch is known by the staging it came from and its year, so
late rows of an old year form a batch of their own.  Every batch is applied to
the stored table once; after a stop, the next run goes on with the first batch
that isn't applied yet.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.functions.columns import utc_year
from taste_engine.operators.catalog import TOTALS_SCHEMA, rating_totals, stats_from_totals
from taste_engine.operators.ratings import RATING_SCHEMA
from taste_engine.sources.tables import is_complete, list_dirs
from taste_engine.streaming.ratings_stream import for_each_batch, latest_log, movie_totals_log
from taste_engine.streaming.sinks import BatchLog

NO_TIME = "none"


def batch_year(rated_at: Column) -> Column:
    """Year of a row's batch: its UTC calendar year as text, or ``none`` without a time."""
    return F.coalesce(utc_year(rated_at).cast("string"), F.lit(NO_TIME))


def stage_new_events(events: DataFrame, folder: str, prepare: Callable[[DataFrame], DataFrame]) -> None:
    """Write the events that came in since the last call, split by the column ``batch`` that ``prepare`` adds.

    ``events`` is a file stream; its checkpoint in ``folder`` remembers which
    files are done.  A staging that was interrupted is written again under the
    same number and only counts when complete.
    """

    def stage(rows: DataFrame, number: int) -> None:
        spark, path = rows.sparkSession, f"{folder}/staged/run={number:08d}"
        if not any(is_complete(spark, f"{path}/{name}") for name in list_dirs(spark, path)):
            attempt = len(list_dirs(spark, path))
            prepare(rows).write.mode("errorifexists").partitionBy("batch").option("compression", "zstd").parquet(f"{path}/attempt={attempt}")

    for_each_batch(events, stage, f"{folder}/checkpoint")


def staged_batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """Key and path of every staged batch: by staging, then years ascending, rows without a time last."""
    found = {}
    for run in sorted(list_dirs(spark, f"{folder}/staged")):
        for attempt in list_dirs(spark, f"{folder}/staged/{run}"):
            path = f"{folder}/staged/{run}/{attempt}"
            if is_complete(spark, path):
                for name in sorted(n for n in list_dirs(spark, path) if n.startswith("batch=")):
                    found[f"{run.removeprefix('run=')}-{name.removeprefix('batch=')}"] = f"{path}/{name}"
                break
    return found


def _apply(spark: SparkSession, log: BatchLog, folder: str, schema: str, batches, stop_after) -> DataFrame:
    staged, done = staged_batches(spark, folder), log.keys(spark)
    waiting = [key for key in (staged if batches is None else batches) if key not in done]
    for key in waiting[:stop_after]:
        log.write(spark.read.schema(schema).parquet(staged[key]), key)
    return log.read(spark)


def merge_rating_batches(spark: SparkSession, events: DataFrame, target: str, batches=None, stop_after=None) -> DataFrame:
    """Upsert new rating events, batch by batch, into a current-ratings table keyed by (user, movie).

    A stored row is replaced when the incoming row is later (greater time, then
    greater rating, NULL lowest), so merging a batch twice or in another order
    leaves the same table.  ``events`` is a stream of rating files.
    ``batches`` lists the keys to merge, in that order; ``stop_after`` merges at
    most that many new batches.  Returns the current table.
    """

    def by_year(rows: DataFrame) -> DataFrame:
        # Ranges of (batch, user, movie) give few files per batch and spread a large year over many tasks.
        years = rows.where(F.col("movie_id").isNotNull()).withColumn("batch", batch_year(F.col("rated_at")))
        return years.repartitionByRange("batch", "user_id", "movie_id")

    stage_new_events(events, target, by_year)
    return _apply(spark, latest_log(f"{target}/table"), target, RATING_SCHEMA, batches, stop_after)


def update_movie_totals(spark: SparkSession, events: DataFrame, store: str, batches=None, stop_after=None) -> DataFrame:
    """Apply new rating events, batch by batch, to stored running totals per movie.

    Events are totalled per year and movie straight from the scan, so only
    totals are shuffled and staged.  See ``merge_rating_batches`` for the arguments.
    """
    stage_new_events(events, store, lambda rows: rating_totals(rows, batch_year(F.col("rated_at")).alias("batch")))
    return _apply(spark, movie_totals_log(f"{store}/table"), store, TOTALS_SCHEMA, batches, stop_after)


def incremental_movie_stats(spark: SparkSession, catalog: DataFrame, events: DataFrame, store: str, batches=None, stop_after=None) -> DataFrame:
    """Movie statistics from stored running totals, brought up to date batch by batch."""
    return stats_from_totals(catalog, update_movie_totals(spark, events, store, batches, stop_after))
