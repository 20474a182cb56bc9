"""Results stay exact when one key holds a third of the rows and joins cannot broadcast.

The tables are the odd tables with hot keys added by the test: one movie, one
user and one title each take about a third of their table.  Broadcast joins are
switched off and the skew thresholds lowered, so the sort-merge joins and the
adaptive skew splits run.
"""

import os

import pytest
from pyspark.sql import functions as F

from taste_engine.operators import profiles
from taste_engine.plans import analyses, jobs
from taste_engine.plans.sql_statements import STATEMENTS
from taste_engine.sources.tables import load_catalog, load_ratings
from taste_engine.streaming import ratings_stream, sessions

from conftest import data_dir, duck, rows_of, sql_rows

HOT_JOBS = [
    "movie_stats",
    "rating_facts",
    "user_genre_counts",
    "favorite_genres",
    "top_genres",
    "catalog_issues",
    "duplicate_titles",
    "top_movies_per_genre",
    "latest_ratings",
    "orphan_ratings",
    "user_activity",
    "compare_users",
    "recommend",
    "recommend_all_users",
    "taste_features",
]


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hot"))
    base = data_dir("odd")
    ratings = spark.read.parquet(f"{base}/ratings.parquet")
    movies = spark.read.parquet(f"{base}/movies.parquet")
    n = ratings.count()
    # Made up for the test: copies of rating rows moved onto movie 1 and onto user 1.
    hot_movie = ratings.withColumn("movieId", F.lit(1).cast("bigint"))
    hot_user = ratings.withColumn("userId", F.lit(1).cast("bigint"))
    ratings.unionByName(hot_movie).unionByName(hot_user).write.parquet(f"{root}/ratings.parquet")
    # A third of the catalogue shares one title.
    shared = F.when(F.col("movieId") % 3 == 0, F.lit("Same Old Story (2001)")).otherwise(F.col("title"))
    movies.withColumn("title", shared).write.parquet(f"{root}/movies.parquet")
    for name in ("links", "tags"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture
def no_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", HOT_JOBS)
def test_hot_keys_keep_results_exact(spark, hot_tables, no_broadcast, name):
    job = getattr(jobs, f"{name}_job")
    assert rows_of(job(spark, hot_tables)) == sql_rows(duck(hot_tables), STATEMENTS[name])


def test_hot_tables_are_hot(spark, hot_tables):
    ratings = spark.read.parquet(os.path.join(hot_tables, "ratings.parquet"))
    total = ratings.count()
    assert ratings.where("movieId = 1").count() >= total / 3
    assert ratings.where("userId = 1").count() >= total / 3


def test_report_multiplies_no_ratings_for_its_subtotals(spark):
    """Subtotals come from the small table by genre and month, so one step, the last, multiplies rows."""
    base = data_dir("sf0.001")
    plan = analyses.rating_report_job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand ") == 1 and plan.index("Expand ") < plan.index("Union")


def test_genres_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 50)
    movies = spark.createDataFrame([(1, ["Drama", "War"])], "movie_id bigint, genres array<string>")
    rated = spark.range(1000).selectExpr("id AS user_id", "1L AS movie_id")
    assert profiles.user_genre_counts(movies, rated).rdd.getNumPartitions() == 20


def test_stored_counts_are_merged_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 50)
    counts = spark.range(1000).selectExpr("id AS user_id", "'War' AS genre", "1L AS watches")
    assert ratings_stream._genre_counts_log("not read").reduce(counts).rdd.getNumPartitions() == 20


def test_sessions_are_joined_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 50)
    found = spark.range(1000).selectExpr("id AS user_id", "0L AS started", "0L AS ended", "1L AS movie_id", "1L AS n_ratings")
    assert sessions.join_sessions(found).rdd.getNumPartitions() == 20
