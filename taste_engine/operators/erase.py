"""Erase users from stored tables and from what was computed from their rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.operators.catalog import movie_stats
from taste_engine.sources.tables import write_table

PER_USER = ("ratings", "tags", "user_genre_counts", "favorite_genres")


def erase_users(stored: dict[str, DataFrame], users: Iterable[int], out: str) -> dict[str, DataFrame]:
    """Write ``stored`` (as ``plans.analyses.build_tables`` makes it) to the new folder ``out`` without the listed users.

    Rows of one user are left out.  Statistics are computed again for the
    movies that a listed user rated, and kept for all others.  Unknown ids change
    nothing.  The old tables stay, so delete their folder to be rid of the rows.
    """
    users = sorted(set(users))
    kept = {name: write_table(stored[name].where(~F.col("user_id").isin(users)), f"{out}/{name}") for name in PER_USER}
    affected = write_table(_rated_by(stored["ratings"], users), f"{out}/affected_movies")
    stats = stored["movie_stats"]
    again = stats.join(affected, "movie_id", "left_semi").select("movie_id", "title", "genres", "year")
    corrected = movie_stats(again, kept["ratings"].join(affected, "movie_id", "left_semi"))
    kept["movie_stats"] = write_table(stats.join(affected, "movie_id", "left_anti").union(corrected.select(stats.columns)), f"{out}/movie_stats")
    return stored | kept


def _rated_by(ratings: DataFrame, users: list[int]) -> DataFrame:
    return ratings.where(F.col("user_id").isin(users) & F.col("movie_id").isNotNull()).select("movie_id").distinct()


def changed_movies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Movies whose number of ratings differs between two tables of statistics, with both states."""

    def state(stats: DataFrame, name: str) -> DataFrame:
        return stats.select("movie_id", F.col("watches").alias(f"watches_{name}"), F.col("avg_rating").alias(f"avg_{name}"))

    both = state(before, "before").join(state(after, "after"), "movie_id").where("watches_before != watches_after")
    return both.select("movie_id", "watches_before", "watches_after", "avg_before", "avg_after")
