"""Free-text search over the catalogue, answered from a stored index of words.

A movie's words are those of its title, its genres and all tags that users gave
it.  The index has one row per word and movie and is stored in the order of
words, so a search reads only the row groups that hold its words.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taste_engine.functions.columns import popularity_score, score_order
from taste_engine.operators.results import with_group_position


def _word_splitter():
    """Build the word splitter as a closure, so Spark ships it to Python workers by value."""
    import unicodedata

    def split(text):
        plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M"))
        return "".join(c if c.isalpha() or c.isdecimal() else " " for c in plain.lower()).split()

    return split


# Words of a text: accents dropped, full Unicode lower case, runs of letters and decimal digits.
split_words = _word_splitter()


def _distinct_words_udf():
    split = _word_splitter()

    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(set(split(text))))

    return F.pandas_udf(distinct_words, T.ArrayType(T.StringType()))


def word_index(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per word and movie: the words of ``movies`` (movie_id, title, genres list) and ``tags`` (movie_id, tag).

    Every text is split once per movie, however many users gave it as a tag.
    """
    texts = (
        movies.select("movie_id", F.col("title").alias("text"))
        .union(movies.select("movie_id", F.array_join("genres", "|")))
        .union(tags.where(F.col("tag").isNotNull()).select("movie_id", "tag").distinct())
    )
    words = texts.select(F.explode(_distinct_words_udf()("text")).alias("word"), "movie_id").distinct()
    return words.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id")


def search_movies(index: DataFrame, stats: DataFrame, queries) -> DataFrame:
    """Movies that have every word of a query, for each of the listed query strings.

    Best score first, unrated movies last, ties to the smaller movie_id.  A
    query without words finds nothing.  Case, accents, punctuation, order and
    repeated words don't matter.
    """
    wanted = {query: sorted(set(split_words(query))) for query in queries}
    rows = [(query, word, len(words)) for query, words in wanted.items() for word in words]
    terms = index.sparkSession.createDataFrame(rows, "query string, word string, n_words int")
    listed = sorted({word for _, word, _ in rows})
    found = (
        index.where(F.col("word").isin(listed) if listed else F.lit(False))
        .join(terms, "word")
        .groupBy("query", "movie_id", "n_words")
        .count()
        .where(F.col("count") == F.col("n_words"))
    )
    score = popularity_score(F.col("watches"), F.col("avg_rating")).alias("score")
    scored = found.join(stats, "movie_id").select("query", "movie_id", "title", score)
    numbered = with_group_position(scored, ["query"], [score_order(F.col("score")), F.col("movie_id").asc()], "position")
    return numbered.select("query", "position", "movie_id", "title", "score")
