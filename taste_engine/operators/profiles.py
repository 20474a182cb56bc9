"""User profiles: genre counts, favourite genres, watch histories.

Users arrive either as a list of ids or as a DataFrame with a ``user_id``
column, so the same code answers for one user or for a whole population.  A
list becomes an ``IN`` predicate that Catalyst pushes into the ratings scan; a
DataFrame becomes a semi-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that a task takes in when whole users are brought together, about.
ROWS_PER_TASK = 500_000


def for_users(df: DataFrame, users, column: str = "user_id") -> DataFrame:
    """Keep the rows of the given users (list of ids or DataFrame of ``user_id``); None keeps all."""
    if users is None:
        return df
    if isinstance(users, DataFrame):
        ids = users.select(F.col("user_id").alias(column)).distinct()
        return df.join(ids, column, "left_semi")
    ids = sorted(set(int(u) for u in users))
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(ids))


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks that share ``rows`` in portions of bounded size.  Rows of a Parquet table are counted without reading them."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def user_genre_counts(catalog: DataFrame, ratings: DataFrame, users=None) -> DataFrame:
    """Per user and genre label: the user's rating rows on catalogue movies carrying the label.

    For all users, each user's rows are brought together before they are
    counted: few of them share a label within one file, so counting there first
    would take memory for nearly every row.
    """
    rows = for_users(ratings, users).where(F.col("movie_id").isNotNull()).select("user_id", "movie_id")
    labelled = rows.join(catalog.select("movie_id", F.array_distinct("genres").alias("genres")), "movie_id").select("user_id", "genres")
    if users is None:
        labelled = labelled.repartition(tasks_for(ratings), "user_id")
    return labelled.select("user_id", F.explode("genres").alias("genre")).groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("watches"))


def favorite_genres(counts: DataFrame, users=None, k: int = 5) -> DataFrame:
    """Each user's labels ranked by watches (ties share a rank, gaps follow), ranks 1..k kept."""
    w = Window.partitionBy("user_id").orderBy(F.col("watches").desc())
    return (
        for_users(counts, users)
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= int(k))
        .select("user_id", "genre", "watches", F.col("rank").cast("int").alias("rank"))
    )


def top_genres(counts: DataFrame, n: int = 3, users=None) -> DataFrame:
    """Exactly ordered top-n labels per user: watches descending, then label ascending."""
    w = Window.partitionBy("user_id").orderBy(F.col("watches").desc(), F.col("genre").asc())
    return (
        for_users(counts, users)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= int(n))
        .select("user_id", F.col("position").cast("int").alias("position"), "genre", "watches")
    )


def group_favorite_genres(counts: DataFrame, users, k: int = 5) -> DataFrame:
    """Favourite labels of a group taken together: summed watches, competition rank, ranks 1..k.

    The ranking window runs over one row per label, a table bounded by the
    genre vocabulary, never over ratings.
    """
    summed = (
        for_users(counts, users)
        .groupBy("genre")
        .agg(F.sum("watches").cast("bigint").alias("watches"))
        .where(F.col("watches") > 0)
    )
    w = Window.orderBy(F.col("watches").desc())
    return (
        summed.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= int(k))
        .select("genre", "watches", F.col("rank").cast("int").alias("rank"))
    )


def watch_history(catalog: DataFrame, ratings: DataFrame, users, by_rating: bool = True) -> DataFrame:
    """Movies the users rated and who rated them.

    ``by_rating=True`` gives one row per movie and rating value, listing the
    raters of each row (a repeat lists its user twice).  ``by_rating=False``
    gives one row per movie with the distinct raters.
    """
    rows = for_users(ratings, users).where(F.col("movie_id").isNotNull())
    if by_rating:
        grouped = rows.groupBy("movie_id", "rating").agg(
            F.sort_array(F.collect_list("user_id")).alias("watchers")
        )
    else:
        grouped = rows.groupBy("movie_id").agg(F.sort_array(F.collect_set("user_id")).alias("watchers"))
    return grouped.join(catalog.select("movie_id", "title", "genres"), "movie_id").select(
        "watchers", "movie_id", "title", "genres"
    )


def watch_summary(catalog: DataFrame, ratings: DataFrame, users) -> DataFrame:
    """Distinct catalogue movies and distinct genre labels rated by the group as a whole (one row)."""
    seen = (
        for_users(ratings, users)
        .where(F.col("movie_id").isNotNull())
        .select("movie_id")
        .distinct()
        .join(catalog.select("movie_id", "genres"), "movie_id")
    )
    return seen.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre")).agg(
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct("genre").alias("n_genres"),
    )
