"""Catalogue operators: per-movie statistics, lookups and catalogue summaries.

Statistics are always aggregated from ratings by ``movie_id`` first and only then
joined to the catalogue, so the join runs at movie grain: the heavily rated
movies (one movie can hold a tenth of all ratings) are folded by the partial
aggregation before any shuffle and never skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taste_engine.functions.columns import (
    NO_GENRES,
    exact,
    exact_sum,
    mean_rating,
    popularity_score,
    score_order,
    shown_rating,
)

STATS_COLUMNS = ["movie_id", "title", "genres", "year", "avg_rating", "watches"]
TOTALS_SCHEMA = "movie_id bigint, watches bigint, rating_sum decimal(38,6), rating_n bigint"


def movie_genres(catalog: DataFrame) -> DataFrame:
    """One row per element of each movie's genre list (a label written twice gives two rows)."""
    return catalog.select("movie_id", F.explode("genres").alias("genre"))


def movie_labels(catalog: DataFrame) -> DataFrame:
    """One row per movie and distinct genre label: a movie counts once in each of its labels."""
    return catalog.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))


def rating_totals(ratings: DataFrame, *keys: Column) -> DataFrame:
    """Per rated movie id (and further ``keys``): rating rows, exact sum and count of non-null ratings.

    Every row counts as a watch (repeats, null and out-of-scale ratings
    included); the mean uses the non-null values.  Partial aggregation folds
    each hot movie inside its map tasks.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", *keys)
        .agg(
            F.count(F.lit(1)).alias("watches"),
            exact_sum(F.col("rating")).alias("rating_sum"),
            F.count(exact(F.col("rating"))).alias("rating_n"),
        )
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge several totals per movie into one."""
    return totals.groupBy("movie_id").agg(
        F.sum("watches").alias("watches"),
        F.sum("rating_sum").cast("decimal(38,6)").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
    )


def fill_defaults(df: DataFrame, columns) -> DataFrame:
    """Numeric NULLs in the given columns become 0 (an unrated movie has 0 watches)."""
    return df.na.fill(0, subset=list(columns))


def stats_from_totals(catalog: DataFrame, totals: DataFrame) -> DataFrame:
    """Join per-movie totals to the catalogue; unrated movies get 0.0 and 0."""
    joined = fill_defaults(catalog.join(totals, "movie_id", "left"), ["watches", "rating_n"])
    return joined.select(
        "movie_id",
        "title",
        "genres",
        "year",
        shown_rating(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"),
        F.col("watches").cast("bigint").alias("watches"),
    )


def movie_stats(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue movie: title, genres, year, mean rating (one decimal) and rating rows."""
    return stats_from_totals(catalog, rating_totals(ratings))


def movies_by_genre(stats: DataFrame, genres) -> DataFrame:
    """Movies carrying at least one of the listed labels (exact match)."""
    wanted = sorted(set(genres))
    if not wanted:
        return stats.where(F.lit(False))
    return stats.where(F.arrays_overlap("genres", F.array(*[F.lit(g) for g in wanted])))


def movies_by_year(stats: DataFrame, years) -> DataFrame:
    """Movies released in one of the listed years; 0 selects movies without a parsable year."""
    wanted = sorted(set(int(y) for y in years))
    if not wanted:
        return stats.where(F.lit(False))
    return stats.where(F.col("year").isin(wanted))


def find_movies(stats: DataFrame, ids=(), titles=()) -> DataFrame:
    """Movies whose id is listed or whose title equals a listed string exactly."""
    ids = sorted(set(int(i) for i in ids))
    titles = sorted(set(titles))
    cond = F.lit(False)
    if ids:
        cond = cond | F.col("movie_id").isin(ids)
    if titles:
        cond = cond | F.col("title").isin(titles)
    return stats.where(cond)


def movies_with_all_genres(stats: DataFrame, genres) -> DataFrame:
    """Movies carrying every listed label; an empty list keeps every movie."""
    cond = F.lit(True)
    for g in sorted(set(genres)):
        cond = cond & F.array_contains("genres", g)
    return stats.where(cond)


def popularity_scores(stats: DataFrame) -> DataFrame:
    """The recommendation score of every movie: log10(watches) x rounded mean rating."""
    return stats.select(
        "movie_id",
        "avg_rating",
        "watches",
        popularity_score(F.col("watches"), F.col("avg_rating")).alias("score"),
    )


def top_movies_per_genre(stats: DataFrame, n: int = 10) -> DataFrame:
    """Best-scoring movies of each genre label, positions 1..n.

    The bound is a literal, so Spark plans a per-partition group limit ahead of
    the shuffle and a popular genre never ships all of its movies.
    """
    scored = stats.select(
        "movie_id",
        F.explode(F.array_distinct("genres")).alias("genre"),
        popularity_score(F.col("watches"), F.col("avg_rating")).alias("score"),
    )
    w = Window.partitionBy("genre").orderBy(score_order(F.col("score")), F.col("movie_id").asc())
    return (
        scored.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= int(n))
        .select("genre", F.col("position").cast("int").alias("position"), "movie_id", "score")
    )


def year_stats(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year: movies, rated movies, rating rows and the unrounded mean rating."""
    per_movie = catalog.select("movie_id", "year").join(rating_totals(ratings), "movie_id", "left")
    return per_movie.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count(F.when(F.col("watches") > 0, True)).alias("n_rated"),
        F.coalesce(F.sum("watches"), F.lit(0)).cast("bigint").alias("n_ratings"),
        mean_rating(F.sum("rating_sum"), F.coalesce(F.sum("rating_n"), F.lit(0))).alias("avg_rating"),
    )


def genre_stats(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre label: movies carrying it, rating rows on them and their unrounded mean rating."""
    per_movie = movie_labels(catalog).join(rating_totals(ratings), "movie_id", "left")
    return per_movie.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("watches"), F.lit(0)).cast("bigint").alias("n_ratings"),
        mean_rating(F.sum("rating_sum"), F.coalesce(F.sum("rating_n"), F.lit(0))).alias("avg_rating"),
    )


def movies_per_genre(catalog: DataFrame) -> DataFrame:
    """How many catalogue movies carry each genre label (the result size of a one-label lookup)."""
    return movie_labels(catalog).groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def movies_per_year(catalog: DataFrame) -> DataFrame:
    """How many catalogue movies each release year has, 0 for unknown."""
    return catalog.groupBy("year").agg(F.count(F.lit(1)).alias("n_movies"))


def movie_links(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Catalogue movies with their external ids (null when the movie has no links row)."""
    return catalog.select("movie_id", "title").join(
        links.select("movie_id", "imdb_id", "tmdb_id"), "movie_id", "left"
    )


def catalog_issues(catalog: DataFrame) -> DataFrame:
    """One row per movie and issue: no_year, no_genres, duplicate_title.

    Title multiplicity is a partially aggregated count joined back on the
    title, so a title shared by many movies is folded before the shuffle and a
    hot title only skews an inner join, which adaptive execution can split.
    """
    shared = catalog.groupBy("title").agg(F.count(F.lit(1)).alias("holders"))
    flagged = catalog.join(shared, "title").select(
        "movie_id",
        F.array_compact(
            F.array(
                F.when(~F.col("title").rlike(r"\([0-9]{4}\) *\z"), F.lit("no_year")),
                F.when(F.col("genres") == F.array(F.lit(NO_GENRES)), F.lit("no_genres")),
                F.when(F.col("holders") > 1, F.lit("duplicate_title")),
            )
        ).alias("issues"),
    )
    return flagged.select("movie_id", F.explode("issues").alias("issue"))


def duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Titles held by two or more movies, with their ids ascending."""
    return (
        catalog.groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") > 1)
    )


def rating_facts(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating of a known movie with the movie's attributes, plus one row per unrated movie.

    Written as an inner join plus an anti-join rather than an outer join: the
    inner join lets adaptive execution split the hot movies on the ratings side,
    which an outer join with the catalogue preserved cannot do.
    """
    movies = catalog.select("movie_id", "title", "genres", "year")
    rated = ratings.where(F.col("movie_id").isNotNull()).join(movies, "movie_id")
    rated_ids = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    unrated = movies.join(rated_ids, "movie_id", "left_anti").select(
        "movie_id",
        "title",
        "genres",
        "year",
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("bigint").alias("rated_at"),
    )
    return rated.select("movie_id", "title", "genres", "year", "user_id", "rating", "rated_at").unionByName(unrated)
