"""Explicit schemas for the stored tables and their typed forms.

Raw tables keep the layout they are delivered in: camelCase names, times as
epoch seconds and genres as one pipe-joined string.  The typed forms used by
every operator have snake_case names and a genre list.
"""

from pyspark.sql import types as T

MOVIES_RAW = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATINGS_RAW = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

LINKS_RAW = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.StringType()),
        T.StructField("tmdbId", T.LongType()),
    ]
)

TAGS_RAW = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

RAW_SCHEMAS = {
    "movies": MOVIES_RAW,
    "ratings": RATINGS_RAW,
    "links": LINKS_RAW,
    "tags": TAGS_RAW,
}
