"""Reports on what was rated when: weekly charts, subtotals by genre and month, and how tagged movies were liked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taste_engine.functions.columns import exact, exact_sum, mean_rating, normalized_tag, utc_date


def weekly_charts(catalog: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Each week's n movies that most users rated, with their history on the charts so far.

    Weeks start on Monday, UTC.  Ties go by the smaller movie id.
    ``last_position`` is that of the week before, null if the movie was not on
    its chart; ``best_position`` and ``weeks_on_chart`` include this week.
    """
    week = F.trunc(utc_date(F.col("rated_at")), "week")
    raters = ratings.where("rated_at is not null and movie_id is not null").groupBy(week.alias("week"), "movie_id").agg(F.count_distinct("user_id").alias("n_users"))
    best = Window.partitionBy("week").orderBy(F.desc("n_users"), "movie_id")
    chart = raters.join(catalog.select("movie_id", "title"), "movie_id").withColumn("position", F.row_number().over(best)).where(F.col("position") <= int(n))
    # From here on there are n rows a week.
    history = Window.partitionBy("movie_id").orderBy("week")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    in_a_row = F.lag("week").over(history) == F.date_sub("week", 7)
    return chart.select(
        "week", "position", "movie_id", "title", "n_users",
        F.when(in_a_row, F.lag("position").over(history)).alias("last_position"),
        F.min("position").over(so_far).alias("best_position"),
        F.count("*").over(so_far).alias("weeks_on_chart"),
    )


def rating_report(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings, users, movies and mean rating by genre, year and month of rating, with all subtotals.

    A null genre means all genres together, a null month the whole year and a
    null year all time.  A rating of a movie with several genres counts in each
    of them, but once in the total.

    Each movie's and each user's months are looked at in order, once, and the
    first of a year and the first of all are marked.  So distinct movies and
    users of every subtotal are sums over a small table of genres and months.
    """
    day = utc_date(F.col("rated_at"))
    months = [F.year(day).alias("year"), F.month(day).alias("month")]
    rated = ratings.where("rated_at is not null and movie_id is not null").select("user_id", "movie_id", "rating", *months)
    # The null stands for all genres together.
    labels = catalog.select("movie_id", F.concat(F.array_distinct(F.coalesce("genres", F.array())), F.array(F.lit(None).cast("string"))).alias("labels"))
    keys = ["genre", "year", "month"]

    per_movie = rated.groupBy("movie_id", "year", "month").agg(
        F.count("*").alias("n_ratings"), exact_sum(F.col("rating")).alias("rating_sum"), F.count(exact(F.col("rating"))).alias("rating_n")
    )
    # Both tables are dealt by movie or user before labels multiply their rows, which then stay where they are.
    per_movie = per_movie.repartition("movie_id").join(labels, "movie_id").withColumn("genre", F.explode("labels"))
    sums = [F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").cast("decimal(38,6)").alias("rating_sum"), F.sum("rating_n").alias("rating_n")]
    movies = _count_new(per_movie, "movie_id", keys, "movies", *sums)
    per_user = rated.where("user_id is not null").join(labels, "movie_id").select("user_id", "labels", "year", "month").repartition("user_id")
    users = _count_new(per_user.select("user_id", F.explode("labels").alias("genre"), "year", "month").distinct(), "user_id", keys, "users")

    def distinct(name: str) -> Column:
        of_month, of_year, of_all = (F.coalesce(F.sum(f"{name}_{span}"), F.lit(0)) for span in ("month", "year", "all"))
        return F.when(F.grouping("month") == 0, of_month).when(F.grouping("year") == 0, of_year).otherwise(of_all).alias(f"n_{name}")

    report = movies.unionByName(users, allowMissingColumns=True).groupingSets([keys, keys[:2], keys[:1]], *keys).agg(*sums, distinct("users"), distinct("movies"))
    return report.select(*keys, "n_ratings", "n_users", "n_movies", mean_rating(F.col("rating_sum"), F.col("rating_n")).alias("avg_rating"))


def _count_new(rows: DataFrame, who: str, keys: list[str], name: str, *sums: Column) -> DataFrame:
    """Per genre, year and month: how many of ``who`` come up, come up first in that year, and come up first of all."""
    in_order = Window.partitionBy(who, "genre").orderBy("year", "month")
    rows = rows.withColumns({"last_year": F.lag("year").over(in_order), "last_month": F.lag("month").over(in_order)})
    other_year = F.col("last_year").isNull() | (F.col("last_year") != F.col("year"))
    new = {"month": other_year | (F.col("last_month") != F.col("month")), "year": other_year, "all": F.col("last_year").isNull()}
    return rows.groupBy(*keys).agg(*sums, *(F.count_if(first).alias(f"{name}_{span}") for span, first in new.items()))


def rated_tags(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Each row of ``tags`` with ``rating``: what the user's latest rating of the movie was when the tag was given.

    Of ratings at the same time the greatest counts.  Ratings and tags of a
    user and movie are read once, in order of time, however many there are.
    """
    none = F.lit(None)
    pairs = tags.select("user_id", "movie_id").distinct()
    given = ratings.where("rated_at is not null").join(pairs, ["user_id", "movie_id"], "left_semi").select(
        "user_id", "movie_id", F.col("rated_at").alias("at"), F.lit(0).alias("is_tag"), "rating", none.cast("string").alias("tag")
    )
    tagged = tags.select("user_id", "movie_id", F.col("tagged_at").alias("at"), F.lit(1).alias("is_tag"), none.cast("double").alias("rating"), "tag")
    order = Window.partitionBy("user_id", "movie_id").orderBy("at", "is_tag", F.asc_nulls_first("rating")).rowsBetween(Window.unboundedPreceding, 0)
    # A null rating is in force too, so it is wrapped to be told from no rating.
    in_force = F.last(F.when(F.col("is_tag") == 0, F.struct("rating")), ignorenulls=True).over(order)
    events = given.union(tagged).withColumn("in_force", in_force)
    return events.where("is_tag = 1").select("user_id", "movie_id", "tag", F.col("at").alias("tagged_at"), F.col("in_force.rating").alias("rating"))


def tag_sentiment(rated: DataFrame) -> DataFrame:
    """Per normalised tag of ``rated`` (from ``rated_tags``): its rows, those with a rating, and their mean rating."""
    rating = F.col("rating")
    return (
        rated.select(normalized_tag(F.col("tag")).alias("tag"), "rating")
        .where("tag is not null")
        .groupBy("tag")
        .agg(F.count("*").alias("n_tags"), F.count(rating).alias("n_rated"), mean_rating(exact_sum(rating), F.count(exact(rating))).alias("avg_rating"))
    )
