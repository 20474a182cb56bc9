"""Column functions against plain-Python statements of the same rules, on generated inputs."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taste_engine.functions.columns import genre_list, normalize_tag_text, normalized_tag, release_year, utc_date

YEAR = re.compile(r"\(([0-9]{4})\) *$")

pieces = st.sampled_from(["Alpha", "Beta, The", " ", "  ", "(1995)", "(2006-2007)", "(12345)", "(199)", "(Le Gamma)",
                          "Déjà", "Déjà", "カナ", "(2001) ", "(2010)  ", "\t", '"Hi"', "(0000)"])
titles = st.lists(pieces, min_size=0, max_size=5).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(titles, min_size=1, max_size=40))
def test_release_year_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "title string")
    got = [r.y for r in df.select(release_year(F.col("title")).alias("y")).collect()]
    want = [int(m.group(1)) if (m := YEAR.search(v)) else 0 for v in values]
    assert got == want


tags = st.lists(st.sampled_from(["noir", "Noir", "NOIR", " ", "  ", "\t", "twist", "ending", "nöel", "nöel",
                                 "İstanbul", "ΣΑΣ", "straße", "", " "]), max_size=6).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), tags), min_size=1, max_size=40))
def test_tag_normalization_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "tag string")
    got = [r.n for r in df.select(normalized_tag(F.col("tag")).alias("n")).collect()]
    want = []
    for v in values:
        folded = None if v is None else " ".join(unicodedata.normalize("NFC", v).split()).lower()
        want.append(folded or None)
    assert got == want
    # Case, surrounding and repeated white space and composition do not matter.
    for v in values:
        if v is not None and v.upper().lower() == v.lower():
            assert normalize_tag_text(v) == normalize_tag_text("  " + unicodedata.normalize("NFD", v).upper() + " ")




def test_genre_list_and_dates(spark):
    df = spark.createDataFrame(
        [("Action|Comedy", 0), ("(no genres listed)", 86399), ("Drama|Drama", 86400), ("", -1)],
        "genres string, ts bigint",
    )
    rows = df.select(genre_list(F.col("genres")).alias("g"), utc_date(F.col("ts")).cast("string").alias("d")).collect()
    assert [r.g for r in rows] == [["Action", "Comedy"], ["(no genres listed)"], ["Drama", "Drama"], [""]]
    assert [r.d for r in rows] == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]
