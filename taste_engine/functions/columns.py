"""Column expressions shared by the operators.

All but ``normalized_tag`` are built-in Spark expressions, so they stay inside
whole-stage code generation.  Unicode composition (NFC) has no SQL built-in;
``normalized_tag`` is a vectorised pandas UDF that does the whole normalisation
on Arrow batches.
"""

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Label a movie carries when it has no genre.
NO_GENRES = "(no genres listed)"

# The rating scale: 0.5 to 5.0 in half steps.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

SECONDS_PER_DAY = 86400


def genre_list(genres: Column) -> Column:
    """Split the pipe-joined genre string into a list, pieces kept exactly and in order."""
    return F.split(genres, "[|]")


def release_year(title: Column) -> Column:
    """Four digits in the parentheses ending a title (only spaces may follow), else 0."""
    digits = F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1)
    return F.when(digits != "", digits.cast("int")).otherwise(F.lit(0)).cast("int")


def round_half_up(value: Column, places: int = 1) -> Column:
    """Round half away from zero (3.25 gives 3.3), as Spark's ``round`` does."""
    return F.round(value, places)


def exact(rating: Column) -> Column:
    """A rating as a decimal; NULL for values that are no number or far beyond any scale."""
    return rating.try_cast("decimal(18,6)")


def exact_sum(rating: Column) -> Column:
    """Sum of ratings that doesn't depend on the order of rows, as a sum of doubles does.

    Half steps are added up as whole numbers, which is much cheaper than
    decimals; only other values need these.
    """
    steps = rating * 2
    on_scale = (F.abs(rating) <= 1000) & (steps == F.floor(steps))
    halves = F.sum(F.when(on_scale, steps.cast("long"))).cast("decimal(20,0)") * F.lit(Decimal("0.5"))
    others = F.sum(F.when(~on_scale, exact(rating)))
    return F.coalesce(halves + others, halves, others).cast("decimal(38,6)")


def mean_rating(rating_sum: Column, rating_n: Column) -> Column:
    """Mean of the non-null ratings from their exact sum and count; NULL when there are none."""
    return F.when(rating_n > 0, rating_sum.cast("double") / rating_n)


def shown_rating(rating_sum: Column, rating_n: Column) -> Column:
    """The displayed average: the exact mean rounded half up to one decimal, 0.0 without ratings."""
    mean = F.when(rating_n > 0, rating_sum.cast("decimal(30,6)") / rating_n.cast("decimal(20,0)"))
    return F.coalesce(round_half_up(mean, 1).cast("double"), F.lit(0.0))


def popularity_score(watches: Column, avg_rating: Column) -> Column:
    """log10(watches) x the rounded average rating; NULL without watches."""
    return F.when(watches > 0, F.log10(watches.cast("double")) * avg_rating)


def score_order(score: Column) -> Column:
    """Sort key for scores: compared rounded to six decimals, best first, NULL last."""
    return F.round(score, 6).desc_nulls_last()


def is_valid_rating(rating: Column) -> Column:
    """True when the rating is on the half-step scale 0.5 .. 5.0."""
    return rating.isin(VALID_RATINGS)


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """First day of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(utc_date(epoch_seconds), "month")


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds value."""
    return F.year(utc_date(epoch_seconds))


def _tag_normalizer():
    """Build the tag normaliser as a closure, so Spark ships it to Python workers by value."""
    import unicodedata

    def normalize(text):
        if text is None:
            return None
        folded = " ".join(unicodedata.normalize("NFC", text).split()).lower()
        return folded or None

    return normalize


# Normalise one tag: NFC, trim, collapse inner white space, full Unicode lower case.
# Returns None for None or for text that is empty after normalisation.
normalize_tag_text = _tag_normalizer()


def _tag_normalizer_udf():
    normalize = _tag_normalizer()

    def normalize_series(tags: pd.Series) -> pd.Series:
        return tags.map(normalize, na_action="ignore").astype(object).where(tags.notna(), None)

    return pandas_udf(normalize_series, T.StringType())


# Vectorised ``normalize_tag_text`` over a column of tags (Arrow batches).
normalized_tag = _tag_normalizer_udf()
