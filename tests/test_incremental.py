"""Batch-by-batch maintenance equals recomputation, takes in new files, resumes after a stop and ignores replays."""

import pytest
from pyspark.sql import functions as F

from taste_engine.operators import catalog, incremental
from taste_engine.sources.tables import load_catalog, ratings_from_raw
from taste_engine.streaming.ratings_stream import rating_stream

from conftest import data_dir, rows_of

RAW = "userId bigint, movieId bigint, rating double, timestamp bigint"


@pytest.fixture
def incoming(spark, tmp_path):
    """A folder of rating files, first without those of 2005, and a function that delivers these."""
    folder = str(tmp_path / "ratings")
    raw = spark.read.parquet(f"{data_dir('odd')}/ratings.parquet")
    late = F.coalesce(F.year(F.timestamp_seconds("timestamp")) == 2005, F.lit(False)) | (F.col("userId") % 7 == 0)
    raw.where(~late).coalesce(1).write.parquet(folder)
    return folder, lambda: raw.where(late).coalesce(2).write.mode("append").parquet(folder)


def current(spark, folder):
    return ratings_from_raw(spark.read.schema(RAW).parquet(folder))


def test_incremental_movie_stats_equal_recomputation(spark, incoming, tmp_path):
    folder, deliver = incoming
    movies, store = load_catalog(spark, data_dir("odd")), str(tmp_path / "store")

    def update(**options):
        return rows_of(incremental.incremental_movie_stats(spark, movies, rating_stream(spark, folder), store, **options))

    update(stop_after=5)
    assert update() == rows_of(catalog.movie_stats(movies, current(spark, folder)))
    deliver()
    assert update() == update() == rows_of(catalog.movie_stats(movies, current(spark, folder)))


@pytest.mark.parametrize("values", [[2.5, 4.2, 2.5, 4.2], [4.2, 4.2, 2.5, 2.5], [2.5, 2.5, 4.2, 4.2]])
def test_means_are_exact_in_every_order(spark, tmp_path, values):
    """3.35 rounds up to 3.4, whatever the order of the rows."""
    rows = [(1, 10, value, 10**8 * n) for n, value in enumerate(values)]
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(str(tmp_path / "ratings"))
    movies = spark.createDataFrame([(10, "A", ["x"], 0)], "movie_id bigint, title string, genres array<string>, year int")
    rated = current(spark, str(tmp_path / "ratings"))
    events = rating_stream(spark, str(tmp_path / "ratings"))
    assert catalog.movie_stats(movies, rated).first().avg_rating == 3.4
    assert incremental.incremental_movie_stats(spark, movies, events, str(tmp_path / "store")).first().avg_rating == 3.4


def test_batches_are_stored_tightly(spark, tmp_path):
    """Rows are written when staged, when applied and when folded, so their size counts several times."""
    source = f"{tmp_path}/source"
    spark.createDataFrame([(1, 2, 3.0, 1000)], RAW).write.parquet(source)
    current = incremental.merge_rating_batches(spark, rating_stream(spark, source), f"{tmp_path}/target")
    (staged,) = incremental.staged_batches(spark, f"{tmp_path}/target").values()
    assert all(".zstd." in name for name in current.inputFiles() + spark.read.parquet(staged).inputFiles())
