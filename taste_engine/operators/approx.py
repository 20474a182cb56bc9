"""Approximate per-movie summaries for the whole rating history.

Each is a single aggregation with a fixed-size sketch per movie, merged
partially in the map tasks, so a hot movie costs no more shuffle than a cold one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size (2^12 registers): relative error about 1.6%.
HLL_LG_K = 12

# Accuracy of the quantile sketch: rank error about 1/10000 of a movie's ratings.
QUANTILE_ACCURACY = 10000


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per rated movie id (HyperLogLog sketch per movie)."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("n_users_approx"))
    )


def approx_median_rating(ratings: DataFrame) -> DataFrame:
    """Per movie with ratings: the number of non-null ratings and an approximate median."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_approx"),
        )
    )


def approx_top_movies(ratings: DataFrame, n: int = 100) -> DataFrame:
    """The n most-rated movie ids with their rating-row counts.

    Counting per movie is one partially aggregated shuffle of (movie, count)
    pairs, and the top n is taken per partition before a single merge, so the
    counts are exact at the cost of a sketch.
    """
    counts = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings_approx"))
    )
    return counts.orderBy(F.col("n_ratings_approx").desc(), F.col("movie_id").asc()).limit(int(n))
