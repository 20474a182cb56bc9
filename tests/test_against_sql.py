"""Every exact job agrees row for row with its independent SQL statement run by DuckDB."""

import pytest

from taste_engine.plans import analyses, jobs, named, streams
from taste_engine.plans.sql_statements import STATEMENTS

from conftest import data_dir, duck, rows_of, sql_rows

JOBS = {
    "forget_users": analyses.forget_users_job,
    "stream_rating_sessions": streams.stream_rating_sessions_job,
    "weekly_charts": analyses.weekly_charts_job,
    "rating_report": analyses.rating_report_job,
    "tag_sentiment": analyses.tag_sentiment_job,
    "similar_movies": jobs.similar_movies_job,
    "movies_by_tag_and_genre": jobs.movies_by_tag_and_genre_job,
    "user_rating_bias": jobs.user_rating_bias_job,
    "sort_result": named.sort_result_job,
    "backtest_recommendations": jobs.backtest_recommendations_job,
    "load_catalog": jobs.load_catalog_job,
    "movie_stats": jobs.movie_stats_job,
    "movies_by_genre": jobs.movies_by_genre_job,
    "movies_by_year": jobs.movies_by_year_job,
    "find_movies": jobs.find_movies_job,
    "movies_with_all_genres": jobs.movies_with_all_genres_job,
    "movie_genres": jobs.movie_genres_job,
    "popularity_scores": jobs.popularity_scores_job,
    "top_movies_per_genre": jobs.top_movies_per_genre_job,
    "year_stats": jobs.year_stats_job,
    "genre_stats": jobs.genre_stats_job,
    "movies_per_genre": jobs.movies_per_genre_job,
    "movies_per_year": jobs.movies_per_year_job,
    "movie_links": jobs.movie_links_job,
    "catalog_issues": jobs.catalog_issues_job,
    "duplicate_titles": jobs.duplicate_titles_job,
    "rating_facts": jobs.rating_facts_job,
    "sorted_movie_stats": jobs.sorted_movie_stats_job,
    "movie_stats_page": jobs.movie_stats_page_job,
    "ingest_ratings": jobs.ingest_ratings_job,
    "rating_quarantine": jobs.rating_quarantine_job,
    "ingest_links": jobs.ingest_links_job,
    "ingest_tags": jobs.ingest_tags_job,
    "orphan_ratings": jobs.orphan_ratings_job,
    "latest_ratings": jobs.latest_ratings_job,
    "monthly_rating_volume": jobs.monthly_rating_volume_job,
    "movie_rating_histogram": jobs.movie_rating_histogram_job,
    "user_activity": jobs.user_activity_job,
    "tag_counts": jobs.tag_counts_job,
    "movies_by_tag": jobs.movies_by_tag_job,
    "top_tags_per_movie": jobs.top_tags_per_movie_job,
    "user_genre_counts": jobs.user_genre_counts_job,
    "favorite_genres": jobs.favorite_genres_job,
    "top_genres": jobs.top_genres_job,
    "group_favorite_genres": jobs.group_favorite_genres_job,
    "watch_history": jobs.watch_history_job,
    "watch_history_any_rating": jobs.watch_history_any_rating_job,
    "watch_summary": jobs.watch_summary_job,
    "common_movies": jobs.common_movies_job,
    "common_movies_any_rating": jobs.common_movies_any_rating_job,
    "common_favorite_genres": jobs.common_favorite_genres_job,
    "compare_users": jobs.compare_users_job,
    "compare_users_any_rating": jobs.compare_users_any_rating_job,
    "unseen_movies": jobs.unseen_movies_job,
    "recommend": jobs.recommend_job,
    "recommend_all_users": jobs.recommend_all_users_job,
    "taste_features": jobs.taste_features_job,
    "standardized_features": jobs.standardized_features_job,
    "merge_rating_batches": jobs.merge_rating_batches_job,
    "incremental_movie_stats": jobs.incremental_movie_stats_job,
    "stream_movie_stats": streams.stream_movie_stats_job,
    "stream_user_genre_counts": streams.stream_user_genre_counts_job,
    "stream_favorite_genres": streams.stream_favorite_genres_job,
    "stream_daily_rating_counts": streams.stream_daily_rating_counts_job,
    "stream_dedupe_ratings": streams.stream_dedupe_ratings_job,
    "stream_latest_ratings": streams.stream_latest_ratings_job,
}


def test_every_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    base = data_dir(folder)
    got = JOBS[name](spark, base)
    want = sql_rows(duck(base), STATEMENTS[name])
    assert rows_of(got) == want
