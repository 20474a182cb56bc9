"""Runnable analyses over a folder of tables: predictions, segment counts, charts, reports, rules and erasure.

They take the same arguments as those in ``plans.jobs``.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from taste_engine.operators import activity, catalog, erase, liked, nearby, predict, profiles, reach, results, segments, shifts, tags
from taste_engine.sources import tables
from taste_engine.sources.tables import new_location, write_table


def predict_ratings_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Learn how users rate, predict each user's last rating, which was hidden, and recommend unseen movies.

    The folder ``out`` (a new one by default) receives the model, the
    predictions, their error, and as ``recommendations`` the ten unseen movies
    with the highest predictions for every user.
    """
    movies, rated = tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir)
    out = out or new_location(spark, "predicted_ratings")
    current = write_table(predict.split_last(rated), f"{out}/current")
    model = predict.fit(current.where("not hidden"), f"{out}/model")
    predicted = write_table(predict.predict(model, current.where("hidden").drop("hidden")), f"{out}/predictions")
    write_table(predict.prediction_error(predicted, model.mean), f"{out}/error")
    write_table(predict.recommend_predicted(model, movies, rated, f"{out}/rounds"), f"{out}/recommendations")
    return predicted


def choose_segment_count_job(spark: SparkSession, base_dir: str, ks=(4, 8, 12, 16, 20)) -> DataFrame:
    """Segment all users by taste for several k and tell which k parts them best."""
    movies, rated = tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir)
    return segments.compare_segment_counts(profiles.user_genre_counts(movies, rated), ks)


def build_tables(spark: SparkSession, exports: str, out: str) -> dict[str, DataFrame]:
    """Read the delivered tables of a folder (CSV or Parquet) once and store in ``out`` every table that lookups read."""
    built = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        built[name] = write_table(rows, f"{out}/{name}")
        return built[name]

    movies, rated = store("movies", tables.load_catalog(spark, exports)), store("ratings", tables.load_ratings(spark, exports))
    store("links", tables.load_links(spark, exports))
    store("tags", tags.with_normalized_tags(tables.load_tags(spark, exports)))
    store("movie_stats", catalog.movie_stats(movies, rated))
    store("favorite_genres", profiles.favorite_genres(store("user_genre_counts", profiles.user_genre_counts(movies, rated))))
    return built


def build_tables_from_csv_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Export the four delivered tables as CSV, build all stored tables from these files and report what they hold.

    The folder ``out`` (a new one by default) receives the files and the tables.
    The report has a row for each table and column: rows, nulls and distinct values.
    """
    out = out or new_location(spark, "from_csv")
    for name in ("movies", "links", "ratings", "tags"):
        tables.write_csv(tables.read_raw(spark, base_dir, name), f"{out}/exports/{name}.csv")
    built = build_tables(spark, f"{out}/exports", f"{out}/tables")
    return reduce(DataFrame.union, (results.column_report(table, name) for name, table in built.items()))


def weekly_charts_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each week's most-rated movies with last week's position, best position and weeks on the chart."""
    return activity.weekly_charts(tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir), n)


def rating_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, users, movies and mean rating by genre, year and month, with all subtotals."""
    return activity.rating_report(tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir))


def tag_sentiment_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Which tags mark liked and which disliked movies, by what the taggers had rated them.

    ``out`` (a new folder by default) receives every tag with the rating in force.
    """
    rated = activity.rated_tags(tables.load_ratings(spark, base_dir), tables.load_tags(spark, base_dir))
    return activity.tag_sentiment(write_table(rated, out or new_location(spark, "rated_tags")))


def liked_together_job(spark: SparkSession, base_dir: str, min_share: float = 0.002, min_confidence: float = 0.1) -> DataFrame:
    """Rules that tell which movie users also like who like certain others."""
    return liked.liked_together(tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir), min_share, min_confidence)


# The winters whose reach is reported, 1 December to 31 January, and all years together.
WINTERS = [(date(year, 12, 1), date(year + 1, 1, 31)) for year in range(1996, 2024)]
ALL_YEARS = (date(1996, 1, 1), date(2024, 12, 31))


def genre_reach_job(spark: SparkSession, base_dir: str, spans=(*WINTERS, ALL_YEARS), out=None) -> DataFrame:
    """How many different users rated movies of each genre in each span of days, about.

    ``out`` (a new folder by default) receives the daily summaries, from which
    ``operators.reach.reach`` answers any other span without reading ratings again.
    """
    daily = reach.daily_raters(tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir))
    # In order of days within each file, so that a span reads few row groups.
    return reach.reach(write_table(daily.sortWithinPartitions("day"), out or new_location(spark, "daily_raters")), spans)


def rating_shifts_job(spark: SparkSession, base_dir: str, penalty: float = 3.0) -> DataFrame:
    """Periods of steady mean in each movie's rating history, to see when ratings rose or fell."""
    return shifts.rating_shifts(tables.load_ratings(spark, base_dir), penalty)


def movies_near_taste_job(spark: SparkSession, base_dir: str, users=(1, 2, 3, 4, 5), restart: float = 0.5) -> DataFrame:
    """Unseen movies for the listed users, by how often a random walk over who rated what comes by."""
    movies, rated = tables.load_catalog(spark, base_dir), tables.load_ratings(spark, base_dir)
    return nearby.movies_near_taste(movies, rated, users, new_location(spark, "near_taste"), restart)


def forget_users_job(spark: SparkSession, base_dir: str, users=(1, 2, 3), out=None) -> DataFrame:
    """Erase users from the stored tables and report the movies whose statistics changed.

    The tables are first built from the folder, which stays as it is.  ``out``
    (a new folder by default) receives them without the users; the first build,
    made by this run, is deleted, so that no stored file holds the erased rows.
    """
    first = new_location(spark, "before_erasure")
    before = build_tables(spark, base_dir, first)
    out = out or new_location(spark, "after_erasure")
    after = erase.erase_users(before, users, f"{out}/tables")
    for name in set(before) - set(erase.PER_USER) - {"movie_stats"}:
        write_table(before[name], f"{out}/tables/{name}")
    report = write_table(erase.changed_movies(before["movie_stats"], after["movie_stats"]), f"{out}/changed_movies")
    files, path = tables.hadoop_path(spark, first)
    files.delete(path, True)
    return report
