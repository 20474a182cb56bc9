"""A nine-movie catalogue written by hand, read through the CSV readers.

The titles cover the awkward cases: a quoted comma, doubled quotes, two
parenthesised groups, a trailing space, no year and a year range.
"""

import math

import pytest

from taste_engine.operators import catalog, profiles, segments
from taste_engine.sources.tables import catalog_from_raw, read_csv, ratings_from_raw

MOVIES_CSV = '''movieId,title,genres
1,Alpha (1995),Action|Comedy|Drama
2,"Beta, The (1995)",Action|Comedy|Drama|Sci-Fi
3,Gamma (Le Gamma) (2001),Action|Comedy|Drama
4,"Say ""Hi"", Sam (2001)",Action|Comedy|Drama
5,"Epsilon (2010) ",Crime|Film-Noir
6,Zeta,(no genres listed)
7,Eta (2006-2007),Action|Comedy|Drama|Horror
8,Theta (1984),Action|Comedy
9,Iota (1999),Crime|Film-Noir|Thriller
'''

RATINGS_CSV = '''userId,movieId,rating,timestamp
1,1,4.0,1000000001
1,2,3.0,1000000002
1,5,5.0,1000000003
1,99,5.0,1000000004
2,1,4.0,1000000005
2,2,3.5,1000000006
2,3,5.0,1000000007
2,8,2.0,1000000008
3,3,4.0,1000000009
3,7,5.0,1000000010
4,6,1.0,1000000011
5,1,2.5,1000000012
5,3,3.0,1000000013
5,5,4.0,1000000014
5,9,3.5,1000000015
'''


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    (root / "movies.csv").write_text(MOVIES_CSV, encoding="utf-8")
    (root / "ratings.csv").write_text(RATINGS_CSV, encoding="utf-8")
    movies = catalog_from_raw(read_csv(spark, str(root / "movies.csv"), "movies"))
    rated = ratings_from_raw(read_csv(spark, str(root / "ratings.csv"), "ratings"))
    return movies, rated


def ids(df, column="movie_id"):
    return sorted(r[column] for r in df.collect())


def test_csv_titles_survive_whole(golden):
    movies, _ = golden
    titles = {r.movie_id: r.title for r in movies.collect()}
    assert titles[2] == "Beta, The (1995)"
    assert titles[4] == 'Say "Hi", Sam (2001)'
    assert titles[5] == "Epsilon (2010) "


def test_movie_stats(golden):
    movies, rated = golden
    got = {r.movie_id: (r.year, r.avg_rating, r.watches) for r in catalog.movie_stats(movies, rated).collect()}
    assert got == {
        1: (1995, 3.5, 3),
        2: (1995, 3.3, 2),
        3: (2001, 4.0, 3),
        4: (2001, 0.0, 0),
        5: (2010, 4.5, 2),
        6: (0, 1.0, 1),
        7: (0, 5.0, 1),
        8: (1984, 2.0, 1),
        9: (1999, 3.5, 1),
    }


def test_favorite_genres(golden):
    movies, rated = golden
    fav = profiles.favorite_genres(profiles.user_genre_counts(movies, rated), users=[1, 2, 5])
    got = {(r.user_id, r.genre): r.rank for r in fav.collect()}
    assert {g: k for (u, g), k in got.items() if u == 1} == {
        "Action": 1, "Comedy": 1, "Drama": 1, "Crime": 4, "Film-Noir": 4, "Sci-Fi": 4
    }
    assert {g: k for (u, g), k in got.items() if u == 2} == {"Action": 1, "Comedy": 1, "Drama": 3, "Sci-Fi": 4}
    assert {g: k for (u, g), k in got.items() if u == 5} == {
        "Action": 1, "Comedy": 1, "Crime": 1, "Drama": 1, "Film-Noir": 1
    }


def test_group_profiles(golden):
    movies, rated = golden
    counts = profiles.user_genre_counts(movies, rated)
    group = {r.genre: (r.watches, r.rank) for r in profiles.group_favorite_genres(counts, [1, 2]).collect()}
    assert group == {
        "Action": (6, 1), "Comedy": (6, 1), "Drama": (5, 3), "Sci-Fi": (2, 4), "Crime": (1, 5), "Film-Noir": (1, 5)
    }
    assert len(profiles.watch_history(movies, rated, [1, 2]).collect()) == 6
    assert len(profiles.watch_history(movies, rated, [1, 2], by_rating=False).collect()) == 5
    summary = profiles.watch_summary(movies, rated, [1, 2]).collect()
    assert [(r.n_movies, r.n_genres) for r in summary] == [(5, 6)]
    none = profiles.watch_summary(movies, rated, [404]).collect()
    assert [(r.n_movies, r.n_genres) for r in none] == [(0, 0)]


def test_taste_features(golden):
    movies, rated = golden
    features = segments.taste_features(profiles.user_genre_counts(movies, rated))
    user2 = {r.genre: r.value for r in features.where("user_id = 2").collect()}
    assert user2 == {
        "Action": 1, "Comedy": 1, "Drama": 3, "Sci-Fi": 4,
        "Crime": 6, "Film-Noir": 6, "Horror": 6, "(no genres listed)": 6,
    }


def test_lookups_read_stored_statistics(spark, tmp_path):
    from taste_engine.plans import jobs

    from conftest import data_dir, rows_of

    base = data_dir("sf0.001")
    stored = str(tmp_path / "stats")
    jobs.movie_stats_job(spark, base, out=stored)
    for job in (jobs.movies_by_genre_job, jobs.movies_by_year_job, jobs.find_movies_job, jobs.top_movies_per_genre_job):
        assert rows_of(job(spark, base, stats_table=stored)) == rows_of(job(spark, base))


def test_command_line_runner(spark, tmp_path):
    from taste_engine.plans import run

    from conftest import data_dir

    assert {"movie_stats", "recommend_all_users", "stream_latest_ratings"} <= set(run.available())
    out = str(tmp_path / "out")
    run.main(["movie_stats", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir('sf0.001')}/movies.parquet").count()
