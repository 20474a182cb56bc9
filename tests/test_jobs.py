"""Jobs on tables with unusual content: one-sided ingests, CSV folders, users that come in later, odd titles."""

import pytest
from pyspark.sql import functions as F

from taste_engine.operators import catalog, segments
from taste_engine.plans import jobs
from taste_engine.sources.tables import catalog_from_raw

from conftest import data_dir, rows_of

RAW_RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"
RAW_MOVIES = "movieId bigint, title string, genres string"
VALID, INVALID = (1, 10, 3.5, 5), (1, 10, 7.0, 5)


@pytest.mark.parametrize("rows", [[VALID], [INVALID], [], [VALID, INVALID]], ids=["valid", "invalid", "empty", "both"])
def test_ingest_with_any_side_empty(spark, tmp_path, rows):
    base, out = str(tmp_path), str(tmp_path / "ingested")
    spark.createDataFrame(rows, RAW_RATINGS).write.parquet(f"{base}/ratings.parquet")
    clean = [tuple(r) for r in jobs.ingest_ratings_job(spark, base, out=out).collect()]
    assert clean == [row for row in rows if row == VALID]
    for ingested in (out, None):
        set_aside = [tuple(r) for r in jobs.rating_quarantine_job(spark, base, ingested=ingested).collect()]
        assert set_aside == [(*row, "bad_rating") for row in rows if row == INVALID]


def test_csv_exports_give_the_same_results(spark, tmp_path):
    base = data_dir("odd")
    for name in ("movies", "ratings"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        exact = {"escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        table.write.options(header=True, **exact).csv(f"{tmp_path}/{name}.csv")
    for job in (jobs.load_catalog_job, jobs.movie_stats_job):
        assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, base))


def test_only_spaces_may_follow_the_year(spark):
    titles = ["A (1995)", "B (1995)  ", "C (1995)\n", "D (1995) \r", "E (1995) "]
    movies = catalog_from_raw(spark.createDataFrame([(n, t, "x") for n, t in enumerate(titles)], RAW_MOVIES))
    assert [r.year for r in movies.orderBy("movie_id").collect()] == [1995, 1995, 0, 0, 0]
    assert {r.movie_id for r in catalog.catalog_issues(movies).collect() if r.issue == "no_year"} == {2, 3, 4}


def test_profiles_hold_users_that_came_in_later(spark, tmp_path):
    """Two clear tastes, so the means can be told by hand."""
    base = str(tmp_path)
    movies = [(1, "A", "Drama"), (2, "B", "Comedy")]
    spark.createDataFrame(movies, RAW_MOVIES).write.parquet(f"{base}/movies.parquet")
    for first, last in ((1, 9), (9, 14)):
        rated = [(user, 1 + user % 2, 4.0, user) for user in range(first, last)]
        spark.createDataFrame(rated, RAW_RATINGS).write.mode("append").parquet(f"{base}/ratings.parquet")
        profiles = jobs.segment_profiles_job(spark, base, k=2).collect()
        sizes = {r.segment: r.n_users for r in profiles}
        assert sum(sizes.values()) == last - 1 and len(sizes) == 2
        assert sorted(r.mean_value for r in profiles) == [1.0, 1.0, 6.0, 6.0]


def test_lookups_read_stored_tables(spark, tmp_path):
    base, stats, tags = data_dir("odd"), str(tmp_path / "stats"), str(tmp_path / "tags")
    jobs.movie_stats_job(spark, base, out=stats)
    jobs.ingest_tags_job(spark, base, out=tags)
    tag = spark.read.parquet(tags).where("tag_norm is not null").groupBy("tag_norm").count().orderBy(F.desc("count")).first().tag_norm
    stored = jobs.movies_by_tag_job(spark, base, tag.upper(), tags_table=tags)
    assert rows_of(stored) == rows_of(jobs.movies_by_tag_job(spark, base, tag)) != []
    assert "Python" not in stored._jdf.queryExecution().executedPlan().toString()
    assert rows_of(jobs.recommend_job(spark, base, stats_table=stats)) == rows_of(jobs.recommend_job(spark, base))


def test_profiles_send_no_users_to_all_executors(spark):
    tastes = spark.createDataFrame([(1, ["A"], [1]), (2, ["A"], [6])], "user_id long, labels array<string>, taste array<int>")
    members = spark.createDataFrame([(1, 0), (2, 0)], "user_id long, segment int")
    for found in (segments.segment_profiles(members, tastes), segments.without_segment(tastes, members)):
        assert "BroadcastHashJoin [user_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows_of(segments.segment_profiles(members, tastes)) == [(0, 2, "A", 3.5)]
