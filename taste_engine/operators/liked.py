"""Rules about movies that the same users like."""

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.sources.tables import new_location, write_table

LIKED_FROM, LIKED_TO = 4.0, 5.0


def liked_together(catalog: DataFrame, ratings: DataFrame, min_share: float = 0.002, min_confidence: float = 0.1) -> DataFrame:
    """Rules of the form 'who likes all of these movies also likes that one'.

    A user likes a movie after a rating of 4 to 5.  Returns if_liked (ids
    ascending), then_liked, n_users (who like all of them), confidence (their
    share of those who like all of if_liked) and lift (confidence against the
    share of all users who like then_liked).  ``min_share`` of the users who
    like any movie must like all movies of a rule.

    Movies too rarely liked for any rule are left out before users' lists are
    made, which keeps the lists short.
    """
    spark = ratings.sparkSession
    liked = ratings.where(F.col("rating").between(LIKED_FROM, LIKED_TO)).select("user_id", "movie_id").distinct()
    liked = write_table(liked.join(catalog.select("movie_id"), "movie_id", "left_semi"), new_location(spark, "liked"))
    n = liked.agg(F.count_distinct("user_id")).first()[0]
    # Shares are meant as written: 0.1 is a tenth, not the nearest binary fraction.
    least, confidence = -(-Fraction(str(min_share)) * n // 1), Fraction(str(min_confidence))
    often = write_table(liked.groupBy("movie_id").agg(F.count("*").alias("n_then")).where(F.col("n_then") >= max(1, int(least))), new_location(spark, "often_liked"))
    lists = liked.join(often, "movie_id").groupBy("user_id").agg(F.collect_list("movie_id").alias("items")).where(F.size("items") > 1)
    lists = write_table(lists.select("items"), new_location(spark, "liked_lists"))
    n_lists = lists.count()
    schema = "if_liked array<bigint>, then_liked bigint, n_users bigint, confidence double, lift double"
    if not n_lists:
        return spark.createDataFrame([], schema)
    # Half a user less makes sure that rounding drops no set; counts are compared exactly below.
    model = FPGrowth(minSupport=min(1.0, max(int(least) - 0.5, 0.5) / n_lists), minConfidence=0.0).fit(lists)
    sets = write_table(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), new_location(spark, "liked_sets"))
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_users"), F.explode("items").alias("then_liked"))
    rules = rules.select(F.array_remove("items", F.col("then_liked")).alias("if_liked"), "then_liked", "n_users")
    # Users with a single liked movie have no list, so single movies are counted on their own.
    bases = sets.where(F.size("items") > 1).select(F.col("items").alias("if_liked"), F.col("freq").alias("n_if"))
    bases = bases.union(often.select(F.array("movie_id"), "n_then"))
    rules = rules.join(bases, "if_liked").join(often.withColumnRenamed("movie_id", "then_liked"), "then_liked")
    share = F.col("n_users") / F.col("n_if")
    kept = rules.where((F.col("n_users") >= int(least)) & (F.col("n_users") * confidence.denominator >= F.col("n_if") * confidence.numerator))
    return kept.select("if_liked", "then_liked", "n_users", share.alias("confidence"), (share * n / F.col("n_then")).alias("lift"))
