"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder holding ``movies``, ``ratings``,
``links`` and ``tags`` (one Parquet table each), runs the operators with the
documented default parameters and returns the result DataFrame.  Jobs whose
result is a stored table write it under the session's shared storage folder
(``spark.checkpoint.dir``) and return it read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.operators import approx, catalog, compare, incremental, profiles, ratings, recommend, results, search, segments, tags
from taste_engine.sources import tables
from taste_engine.sources.tables import input_key, new_location, stable_location, write_table
from taste_engine.streaming.ratings_stream import rating_stream, ratings_source

DEFAULT_COMPARE_USERS = range(1, 21)

STATS_SCHEMA = "movie_id bigint, title string, genres array<string>, year int, avg_rating double, watches bigint"


def _inputs(spark: SparkSession, base_dir: str, *names: str):
    loaders = {
        "movies": tables.load_catalog,
        "ratings": tables.load_ratings,
        "links": tables.load_links,
        "tags": tables.load_tags,
    }
    return [loaders[n](spark, base_dir) for n in names]


def _stats(spark: SparkSession, base_dir: str, stats_table=None) -> DataFrame:
    """Movie statistics: read from a table stored by ``movie_stats_job`` when given, else computed."""
    if stats_table:
        return spark.read.schema(STATS_SCHEMA).parquet(stats_table)
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return catalog.movie_stats(movies, rated)


def _counts(spark: SparkSession, base_dir: str, users=None) -> DataFrame:
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return profiles.user_genre_counts(movies, rated, users=users)


# --- catalogue and statistics ------------------------------------------------


def load_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed catalogue (movie_id, title, genres, year), stored as a table."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return write_table(movies, new_location(spark, "catalog"))


def movie_stats_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Per-movie statistics for the whole catalogue, stored as a table for the lookups.

    ``out`` names the folder to write (a new folder under the storage root by
    default); the lookup jobs read it back through their ``stats_table`` argument.
    """
    return write_table(_stats(spark, base_dir), out or new_location(spark, "movie_stats"))


def movies_by_genre_job(spark: SparkSession, base_dir: str, genres=("Sci-Fi", "Film-Noir"), stats_table=None) -> DataFrame:
    """Movies carrying any of the listed genre labels (exact labels), with their statistics."""
    return catalog.movies_by_genre(_stats(spark, base_dir, stats_table), genres)


def movies_by_year_job(spark: SparkSession, base_dir: str, years=(1995, 0), stats_table=None) -> DataFrame:
    """Movies released in any of the listed years (0: no parsable year), with their statistics."""
    return catalog.movies_by_year(_stats(spark, base_dir, stats_table), years)


def find_movies_job(spark: SparkSession, base_dir: str, ids=(1, 2), titles=None, stats_table=None) -> DataFrame:
    """Lookup by id or exact title; by default the title of the third-smallest movie id."""
    (movies,) = _inputs(spark, base_dir, "movies")
    if titles is None:
        third = movies.select("movie_id", "title").orderBy("movie_id").limit(3).collect()
        titles = [third[2].title] if len(third) >= 3 else []
    return catalog.find_movies(_stats(spark, base_dir, stats_table), ids=ids, titles=titles)


def movies_with_all_genres_job(spark: SparkSession, base_dir: str, genres=("Action", "Adventure", "Sci-Fi"), stats_table=None) -> DataFrame:
    """Movies carrying every listed label: the candidate set a genre recommendation starts from."""
    return catalog.movies_with_all_genres(_stats(spark, base_dir, stats_table), genres)


def movie_genres_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue exploded to one row per movie and genre label."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return catalog.movie_genres(movies)


def popularity_scores_job(spark: SparkSession, base_dir: str, stats_table=None) -> DataFrame:
    """The recommendation score of every movie: log10(rating rows) x rounded mean rating."""
    return catalog.popularity_scores(_stats(spark, base_dir, stats_table))


def top_movies_per_genre_job(spark: SparkSession, base_dir: str, n: int = 10, stats_table=None) -> DataFrame:
    """The n best-scoring movies of each genre label."""
    return catalog.top_movies_per_genre(_stats(spark, base_dir, stats_table), n)


def year_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year: movies, rated movies, rating rows and mean rating."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return catalog.year_stats(movies, rated)


def genre_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre label: movies, rating rows on them and their mean rating."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return catalog.genre_stats(movies, rated)


def movies_per_genre_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many catalogue movies carry each genre label."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return catalog.movies_per_genre(movies)


def movies_per_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many catalogue movies each release year has (0 for unknown)."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return catalog.movies_per_year(movies)


def movie_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue movies with their external ids."""
    movies, links = _inputs(spark, base_dir, "movies", "links")
    return catalog.movie_links(movies, links)


def catalog_issues_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue entries lookups treat specially: no year, no genres, shared title."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return catalog.catalog_issues(movies)


def duplicate_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles held by more than one movie, with the movie ids."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return catalog.duplicate_titles(movies)


def rating_facts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined catalogue-and-ratings table, stored."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return write_table(catalog.rating_facts(movies, rated), new_location(spark, "rating_facts"))


def sorted_movie_stats_job(spark: SparkSession, base_dir: str, column: str = "watches", descending: bool = True, stats_table=None) -> DataFrame:
    """The statistics re-sorted by one column with a stable global position."""
    return results.sort_by(_stats(spark, base_dir, stats_table), column, descending)


def movie_stats_page_job(spark: SparkSession, base_dir: str, start: int = 101, size: int = 50, stats_table=None) -> DataFrame:
    """One page of the statistics by mean rating, numbered by global position.

    Only ids and numbers are sorted; titles and genres join the page's few rows.
    """
    order = [F.col("avg_rating").desc(), F.col("movie_id").asc()]
    page = results.page(_stats(spark, base_dir, stats_table).select("movie_id", "avg_rating", "watches"), order, start, size)
    (movies,) = _inputs(spark, base_dir, "movies")
    first = [name for name in page.columns if name not in catalog.STATS_COLUMNS]
    return page.join(movies, "movie_id").select(*first, *catalog.STATS_COLUMNS)


# --- ingest and data quality ---------------------------------------------------


def _ingested(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """One side of an ingest; without rows of that kind there is no folder for it, and the result is empty."""
    return spark.read.schema(f"{ratings.RATING_SCHEMA}, reason string, kind string").parquet(folder).where(F.col("kind") == kind)


def ingest_ratings_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Clean ratings table; invalid rows are written next to it with their reason, in the same pass.

    ``out`` names the folder to write; ``rating_quarantine_job`` reads the invalid rows from it.
    """
    (rated,) = _inputs(spark, base_dir, "ratings")
    out = out or new_location(spark, "ratings_ingest")
    kind = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    ratings.classify_ratings(rated).withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(out)
    return _ingested(spark, out, "clean").select(*ratings.RATING_COLUMNS)


def rating_quarantine_job(spark: SparkSession, base_dir: str, ingested=None) -> DataFrame:
    """Rating rows that failed validation, each with its first failing reason.

    Read from the folder of an earlier ingest when ``ingested`` names it; else
    the ratings are validated and only the invalid rows are written.
    """
    if ingested:
        return _ingested(spark, ingested, "quarantine").select(*ratings.RATING_COLUMNS, "reason")
    (rated,) = _inputs(spark, base_dir, "ratings")
    return write_table(ratings.classify_ratings(rated).where(F.col("reason").isNotNull()), new_location(spark, "quarantine"))


def ingest_links_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """External ids read with an explicit schema (leading zeros kept), stored."""
    (links,) = _inputs(spark, base_dir, "links")
    return write_table(links, new_location(spark, "links"))


def ingest_tags_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Tag events with their normalised form, stored in ``out`` (a new folder by default) for the tag lookups."""
    return write_table(_normalized_tags(spark, base_dir), out or new_location(spark, "tags"))


def orphan_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie ids named by ratings but missing from the catalogue, with rows and users."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return ratings.orphan_ratings(movies, rated)


def latest_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rating per user and movie, stored clustered by user."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    current = ratings.latest_ratings(rated).sortWithinPartitions("user_id", "movie_id")
    return write_table(current, new_location(spark, "latest_ratings"))


def monthly_rating_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC month of event time: rating rows, distinct users, mean rating."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return ratings.monthly_rating_volume(rated)


def movie_rating_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows give each movie each rating value."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return ratings.movie_rating_histogram(rated)


def user_rating_bias_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: mean rating, the mean of the rated movies' own means, and the difference, which shows harsh raters."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return ratings.user_rating_bias(rated)


def user_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: rating rows, distinct movies, mean rating, first and last rating time."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return ratings.user_activity(rated)


# --- tags --------------------------------------------------------------------------


def tag_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie and normalised tag: tag rows and distinct users."""
    (tagged,) = _inputs(spark, base_dir, "tags")
    return tags.tag_counts(tags.with_normalized_tags(tagged))


def _normalized_tags(spark: SparkSession, base_dir: str, tags_table=None) -> DataFrame:
    """Tag events with their normalised form: read from a table stored by ``ingest_tags_job`` when given, else computed."""
    if tags_table:
        return spark.read.parquet(tags_table)
    (tagged,) = _inputs(spark, base_dir, "tags")
    return tags.with_normalized_tags(tagged)


def movies_by_tag_job(spark: SparkSession, base_dir: str, tag: str = " Twist  ENDING", tags_table=None) -> DataFrame:
    """Catalogue movies carrying a tag however it was spelled, with the users who gave it."""
    (movies,) = _inputs(spark, base_dir, "movies")
    return tags.movies_by_tag(movies, _normalized_tags(spark, base_dir, tags_table), tag)


def movies_by_tag_and_genre_job(
    spark: SparkSession, base_dir: str, tag: str = " Twist ENDING", genre: str = "Comedy", tags_table=None, stats_table=None
) -> DataFrame:
    """Movies carrying a tag however it was spelled and a genre, with their statistics and the users who gave the tag."""
    found = movies_by_tag_job(spark, base_dir, tag, tags_table).select("movie_id", "n_users")
    return catalog.movies_with_all_genres(_stats(spark, base_dir, stats_table), [genre]).join(found, "movie_id")


def search_index_job(spark: SparkSession, base_dir: str, out=None) -> DataFrame:
    """Index of all words of the movies' titles, genres and tags, stored in ``out`` (a new folder by default)."""
    movies, tagged = _inputs(spark, base_dir, "movies", "tags")
    return write_table(search.word_index(movies, tagged), out or new_location(spark, "search_index"))


def search_movies_job(
    spark: SparkSession, base_dir: str, queries=("Iron, THE", "cafe", "sci-fi time travel", "noir 1999"), index=None, stats_table=None
) -> DataFrame:
    """Movies that have every word of a query in title, genres or tags, best score first.

    ``index`` names the folder of an index that ``search_index_job`` stored; without it one is built first.
    """
    words = spark.read.schema("word string, movie_id bigint").parquet(index) if index else search_index_job(spark, base_dir)
    return search.search_movies(words, _stats(spark, base_dir, stats_table), queries)


def top_tags_per_movie_job(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each movie's tags given by most users, spelling variants merged."""
    (tagged,) = _inputs(spark, base_dir, "tags")
    return tags.top_tags_per_movie(tags.tag_counts(tags.with_normalized_tags(tagged)), n)


# --- approximate summaries -------------------------------------------------------


def approx_distinct_raters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raters per movie from a HyperLogLog sketch."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return approx.approx_distinct_raters(rated)


def approx_median_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median rating per movie from a quantile sketch."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return approx.approx_median_rating(rated)


def approx_top_movies_job(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The n most-rated movies with their rating-row counts."""
    (rated,) = _inputs(spark, base_dir, "ratings")
    return approx.approx_top_movies(rated, n)


# --- user profiles ------------------------------------------------------------------


def user_genre_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and genre label: the user's rating rows on catalogue movies carrying it."""
    return _counts(spark, base_dir)


def favorite_genres_job(spark: SparkSession, base_dir: str, users=None) -> DataFrame:
    """Each user's genre labels ranked by watches, ranks 1 to 5 with ties."""
    return profiles.favorite_genres(_counts(spark, base_dir), users=users)


def top_genres_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's exactly ordered top three labels (ties by name), which drive recommendations."""
    return profiles.top_genres(_counts(spark, base_dir), 3)


def group_favorite_genres_job(spark: SparkSession, base_dir: str, users=(1, 2, 3, 4, 5), k: int = 5) -> DataFrame:
    """Favourite labels of a group of users taken together, ranked with ties."""
    return profiles.group_favorite_genres(_counts(spark, base_dir, users=users), users, k)


def watch_history_job(spark: SparkSession, base_dir: str, users=(1, 2)) -> DataFrame:
    """Movies the users rated and who rated them, one row per movie and rating value."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return profiles.watch_history(movies, rated, users, by_rating=True)


def watch_history_any_rating_job(spark: SparkSession, base_dir: str, users=(1, 2)) -> DataFrame:
    """Movies the users rated and who rated them, one row per movie."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return profiles.watch_history(movies, rated, users, by_rating=False)


def watch_summary_job(spark: SparkSession, base_dir: str, users=(1, 2)) -> DataFrame:
    """Distinct movies and genre labels rated by the group as a whole."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return profiles.watch_summary(movies, rated, users)


# --- comparisons -------------------------------------------------------------------------


def _pairs(spark: SparkSession, pairs):
    """The requested pairs; by default every pair among users 1..20."""
    if pairs is None:
        return compare.all_pairs(DEFAULT_COMPARE_USERS)
    return pairs


def common_movies_job(spark: SparkSession, base_dir: str, pairs=None) -> DataFrame:
    """For pairs of users, the movies both rated with the same value."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return compare.common_movies(movies, rated, _pairs(spark, pairs), same_rating=True)


def common_movies_any_rating_job(spark: SparkSession, base_dir: str, pairs=None) -> DataFrame:
    """For pairs of users, every movie both rated, with each one's rating values."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return compare.common_movies(movies, rated, _pairs(spark, pairs), same_rating=False)


def common_favorite_genres_job(spark: SparkSession, base_dir: str, pairs=None) -> DataFrame:
    """For pairs of users, the labels both rank at most 3."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return compare.common_favorite_genres(movies, rated, _pairs(spark, pairs), k=3)


def compare_users_job(spark: SparkSession, base_dir: str, pairs=None) -> DataFrame:
    """Per pair: movies rated identically and shared top-three labels."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return compare.compare_users(movies, rated, _pairs(spark, pairs), same_rating=True)


def compare_users_any_rating_job(spark: SparkSession, base_dir: str, pairs=None) -> DataFrame:
    """Per pair: movies both rated whatever the values, and shared top-three labels."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return compare.compare_users(movies, rated, _pairs(spark, pairs), same_rating=False)


# --- recommendations ------------------------------------------------------------------------


def unseen_movies_job(spark: SparkSession, base_dir: str, users=(1, 2, 3)) -> DataFrame:
    """For each listed user with ratings, the catalogue movies the user never rated."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return recommend.unseen_movies(movies, rated, users)


def recommend_job(spark: SparkSession, base_dir: str, users=(1, 2, 3, 4, 5), top_n=None, stats_table=None) -> DataFrame:
    """Unseen movies carrying all three of each listed user's top labels, best score first."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    stats = _stats(spark, base_dir, stats_table)
    counts = profiles.user_genre_counts(movies, rated, users=users)
    return recommend.recommend(movies, rated, stats, counts, users, top_n=top_n)


def recommend_all_users_job(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """Every user's best recommendations, stored as a table."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    stats = catalog.movie_stats(movies, rated)
    counts = profiles.user_genre_counts(movies, rated)
    recs = recommend.recommend_all_users(movies, rated, stats, counts, top_n)
    return write_table(recs, new_location(spark, "recommendations"))


def similar_movies_job(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every movie, the n movies most alike in who rated them, stored as a table."""
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    return write_table(recommend.similar_movies(movies, rated, n), new_location(spark, "similar_movies"))


def backtest_recommendations_job(spark: SparkSession, base_dir: str, cutoff: int = 1514764800, top_n: int = 10) -> DataFrame:
    """Recommend from the ratings before a date and count which movies users really rated afterwards.

    ``cutoff`` is in epoch seconds (default: 2018-01-01 UTC).
    """
    movies, rated = _inputs(spark, base_dir, "movies", "ratings")
    earlier = rated.where(F.col("rated_at") < cutoff)
    stats, counts = catalog.movie_stats(movies, earlier), profiles.user_genre_counts(movies, earlier)
    recommended = recommend.recommend_all_users(movies, earlier, stats, counts, top_n)
    return recommend.backtest(movies, earlier, rated.where(F.col("rated_at") >= cutoff), recommended)


# --- segments --------------------------------------------------------------------------------


def taste_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's taste: rank of every vocabulary label, 6 outside the top five (long form)."""
    return segments.taste_features(_counts(spark, base_dir))


def standardized_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taste features divided per label by their sample standard deviation."""
    return segments.standardized_features(segments.taste_features(_counts(spark, base_dir)))


def _segments(spark: SparkSession, base_dir: str, k: int, standardize: bool, refresh: bool) -> DataFrame:
    counts = _counts(spark, base_dir)
    store = stable_location(
        spark, "segments", f"{'standardized' if standardize else 'raw'}-k{k}", input_key(base_dir)
    )

    def build():
        vectors = segments.feature_vectors(counts, standardize=standardize)
        model = segments.fit_segments(vectors, k=k)
        return segments.assign_segments(model, vectors)

    return segments.load_or_build_segments(spark, store, build, refresh=refresh)


def user_segments_job(spark: SparkSession, base_dir: str, k: int = 16, refresh: bool = False) -> DataFrame:
    """k-means audience segments on the taste features, stored and reused on later runs."""
    return _segments(spark, base_dir, k, standardize=False, refresh=refresh)


def user_segments_standardized_job(spark: SparkSession, base_dir: str, k: int = 16, refresh: bool = False) -> DataFrame:
    """k-means segments on the standardised taste features, stored and reused."""
    return _segments(spark, base_dir, k, standardize=True, refresh=refresh)


def segment_profiles_job(spark: SparkSession, base_dir: str, k: int = 16) -> DataFrame:
    """Size and mean taste value per genre of each audience segment.

    Stored segments are used while they hold every user; when users have come
    in since, all are segmented anew.
    """
    tastes = segments.taste_arrays(_counts(spark, base_dir))
    members = user_segments_job(spark, base_dir, k)
    if not segments.without_segment(tastes, members).isEmpty():
        members = user_segments_job(spark, base_dir, k, refresh=True)
    return segments.segment_profiles(members, tastes)


# --- incremental maintenance ---------------------------------------------------------


def merge_rating_batches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings kept by merging the yearly batches of new rating files; resumes from the first unmerged batch."""
    target = stable_location(spark, "current_ratings", input_key(base_dir))
    return incremental.merge_rating_batches(spark, rating_stream(spark, *ratings_source(spark, base_dir)), target)


def incremental_movie_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movie statistics maintained from running totals updated once per yearly batch of new rating files."""
    (movies,) = _inputs(spark, base_dir, "movies")
    store = stable_location(spark, "movie_totals", input_key(base_dir))
    return incremental.incremental_movie_stats(spark, movies, rating_stream(spark, *ratings_source(spark, base_dir)), store)
