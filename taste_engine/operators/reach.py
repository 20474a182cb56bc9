"""How many different users rated movies of a genre in any span of days, from small daily summaries.

Users can't be added up over days, since one user may come back.  A sketch of
the users of each day and genre can: merging the sketches of a span counts
everybody once.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.functions.columns import utc_date
from taste_engine.operators.catalog import movie_labels

# 2^13 registers: merged sketches are off by about 1.2 % (one standard deviation) and take 8 KB at most.
REGISTERS_LOG2 = 13


def daily_raters(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per UTC day and genre label with ``raters``, a sketch of the users who rated such movies that day.

    Rows without a time or of unknown movies are left out; the rating itself doesn't matter.
    """
    rated = ratings.where("rated_at is not null").select("user_id", "movie_id", utc_date(F.col("rated_at")).alias("day"))
    return rated.join(movie_labels(catalog), "movie_id").groupBy("day", "genre").agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("raters"))


def reach(daily: DataFrame, spans: Iterable[tuple[date, date]]) -> DataFrame:
    """Estimated users per span and genre from the summaries of ``daily_raters``.

    Each span is a first and a last day, both included.  Repeated spans count
    once; spans without ratings, or that end before they start, give no rows.
    Each summary finds its spans by itself, so nothing is joined and only one
    partly merged sketch per task, span and genre is shuffled.
    """
    spans = sorted({(first, last) for first, last in spans if first <= last})
    if not spans:
        return daily.select(F.col("day").alias("from_day"), F.col("day").alias("to_day"), "genre", F.lit(0).cast("long").alias("n_users_approx")).limit(0)
    listed = F.array(*(F.struct(F.lit(first).alias("from_day"), F.lit(last).alias("to_day")) for first, last in spans))
    day = F.col("day")
    within = daily.where(day.between(spans[0][0], max(last for _, last in spans)))
    matched = within.select("genre", "raters", F.explode(F.filter(listed, lambda span: day.between(span.from_day, span.to_day))).alias("span"))
    merged = matched.groupBy("span.from_day", "span.to_day", "genre").agg(F.hll_union_agg("raters").alias("raters"))
    return merged.select("from_day", "to_day", "genre", F.hll_sketch_estimate("raters").alias("n_users_approx"))
