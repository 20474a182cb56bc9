"""Reach by genre, rating shifts, random walks and erasure against plain computations."""

from datetime import date
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from taste_engine.operators import nearby, shifts
from taste_engine.operators.erase import erase_users
from taste_engine.plans import analyses
from taste_engine.plans.sql_statements import FORGET_USERS_SQL, GENRE_REACH_SQL
from taste_engine.sources import tables

from conftest import data_dir, duck, rows_of, sql_rows

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_distinct_users(spark, folder):
    found = {(r.from_day, r.to_day, r.genre): r.n_users_approx for r in analyses.genre_reach_job(spark, data_dir(folder)).collect()}
    expected = {tuple(row[:3]): row[3] for row in duck(data_dir(folder)).execute(GENRE_REACH_SQL).fetchall()}
    assert found.keys() == expected.keys()
    off = np.array([(abs(found[key] - n), n) for key, n in expected.items()])
    assert (off[:, 0] <= np.maximum(1, 0.15 * off[:, 1])).all()
    assert (off[:, 0] <= np.maximum(1, 0.05 * off[:, 1])).mean() >= 0.95


def test_reach_takes_any_spans(spark):
    day, base = date(2010, 5, 1), data_dir("sf0.001")
    once = rows_of(analyses.genre_reach_job(spark, base, [(day, date(2011, 5, 1))]))
    assert once and once == rows_of(analyses.genre_reach_job(spark, base, [(day, date(2011, 5, 1)), (day, date(2009, 1, 1)), (day, date(2011, 5, 1))]))
    assert analyses.genre_reach_job(spark, base, []).count() == 0


def cheapest_division(days: list[list[int]], penalty: float) -> list[int]:
    """Starts of the periods, found by trying all divisions."""
    ratings = [r for day in days for r in day]
    per_cut = penalty * np.var(ratings) * log(len(ratings))
    divisions = []
    for cuts in (c for size in range(len(days)) for c in combinations(range(1, len(days)), size)):
        periods = [[r for day in days[a:b] for r in day] for a, b in zip((0, *cuts), (*cuts, len(days)))]
        divisions.append((round(sum(np.var(p) * len(p) for p in periods) + per_cut * len(cuts), 8), len(cuts), cuts))
    return [0, *min(divisions)[2]]


@pytest.mark.parametrize("penalty", [0, 0.2, 1, 3])
def test_periods_equal_trying_all_divisions(penalty):
    chance = np.random.default_rng(5)
    for _ in range(60):
        level = chance.integers(1, 9, 3)
        days = [[int(level[at // 3] + step) for step in chance.integers(0, 3, chance.integers(1, 5))] for at in range(chance.integers(1, 10))]
        squares = float(sum(r * r for day in days for r in day))
        found = shifts.best_cuts(np.array([len(day) for day in days]), np.array([sum(day) for day in days]), squares, penalty)
        assert found == cheapest_division(days, penalty), days


def test_shifts_find_a_planted_change_and_leave_steady_movies_alone(spark):
    a_day = 86400
    rows = [(u, 1, 2.0 + u % 2 if at < 30 else 4.0 + u % 2, at * a_day) for at in range(60) for u in range(4)]
    rows += [(u, 2, 3.0 + u % 2, at * a_day) for at in range(60) for u in range(4)] + [(1, 3, 4.0, 5)]
    rows += [(1, 2, None, 1), (1, 2, 9.0, 1), (1, None, 3.0, 1), (1, 4, 3.0, None)]
    found = shifts.rating_shifts(spark.createDataFrame(rows, RATINGS)).orderBy("movie_id", "period").collect()
    first = date(1970, 1, 1)
    assert [tuple(r) for r in found] == [
        (1, 1, first, date(1970, 1, 30), 120, 2.5, None), (1, 2, date(1970, 1, 31), date(1970, 3, 1), 120, 4.5, 2.0),
        (2, 1, first, date(1970, 3, 1), 240, 3.5, None), (3, 1, first, first, 1, 4.0, None),
    ]
    assert shifts.rating_shifts(spark.createDataFrame([], RATINGS)).count() == 0


def test_walks_equal_the_solved_equations(spark, tmp_path, monkeypatch, restart=0.8):
    """A chain of users and movies makes some movies hard to reach; user 90 and movie 90 are apart from all others."""
    linked = {(u, m) for u in range(25) for m in range(20) if (u * m + u) % 7 == 0} | {(u, 20 + u) for u in range(5)} | {(30, 20), (30, 40), (31, 40), (31, 41), (90, 90)}
    rows = [(u, m, None if u % 3 else 4.0, 1) for u, m in sorted(linked)] * 2 + [(1, 999, 3.0, 1), (1, None, 3.0, 1), (77, 999, 3.0, 1)]
    catalog = spark.range(100).withColumnRenamed("id", "movie_id")
    users = [1, 31, 90, 77, 12345]
    found = nearby.movies_near_taste(catalog, spark.createDataFrame(rows, RATINGS), [*users, 1], str(tmp_path / "all"), restart, unseen=False)
    scores = {(r.user_id, r.movie_id): r.score for r in found.collect()}
    nodes = sorted({("u", u) for u, _ in linked} | {("m", m) for _, m in linked})
    place = {node: at for at, node in enumerate(nodes)}
    steps = np.zeros((len(nodes), len(nodes)))
    for u, m in linked:
        steps[place["u", u], place["m", m]] = steps[place["m", m], place["u", u]] = 1
    steps /= steps.sum(axis=1, keepdims=True)
    expected = {}
    for user in (1, 31, 90):
        start = np.eye(len(nodes))[place["u", user]]
        share = np.linalg.solve((np.eye(len(nodes)) - (1 - restart) * steps).T, restart * start)
        expected |= {(user, m): share[place["m", m]] for kind, m in nodes if kind == "m" and share[place["m", m]] > 1e-15}
        assert sum(score for (u, _), score in scores.items() if u == user) == pytest.approx((1 - restart) / (2 - restart), rel=1e-3)
    assert scores.keys() == expected.keys()
    assert all(scores[key] == pytest.approx(value, rel=1e-3) for key, value in expected.items())
    # Which movies are reached is settled before their scores are.
    monkeypatch.setattr(nearby, "TOLERANCE", 1e9)
    unseen = nearby.movies_near_taste(catalog, spark.createDataFrame(rows, RATINGS), users, str(tmp_path / "unseen"), restart)
    assert {(r.user_id, r.movie_id) for r in unseen.collect()} == expected.keys() - linked


def test_links_of_a_walk_are_packed(spark, tmp_path, monkeypatch):
    """Rounds that passed on a row for each link would shuffle all ratings again and again."""
    rows = [(u, m, 4.0, 1) for u in range(200) for m in range(u % 5, 30, 1 + u % 3)]
    catalog, rated = spark.range(30).withColumnRenamed("id", "movie_id"), spark.createDataFrame(rows, RATINGS)
    few = nearby.movies_near_taste(catalog, rated, [1, 2], str(tmp_path / "few"))
    assert spark.read.parquet(str(tmp_path / "few" / "links")).count() <= spark.sparkContext.defaultParallelism
    monkeypatch.setattr(nearby, "LINKS_PER_PART", 100)
    many = nearby.movies_near_taste(catalog, rated, [1, 2], str(tmp_path / "many"))
    assert rows_of(many) == rows_of(few) != []


def test_erased_users_leave_tables_as_if_never_there(spark, tmp_path):
    base, out, users = data_dir("odd"), str(tmp_path / "erased"), [1, 2, 3, 10**12]
    report = analyses.forget_users_job(spark, base, users, out=out)
    assert rows_of(report) == sql_rows(duck(base), FORGET_USERS_SQL)
    others = str(tmp_path / "others")
    for name in ("movies", "links", "ratings", "tags"):
        rows = tables.read_raw(spark, base, name)
        (rows.where(~F.col("userId").isin(users)) if "userId" in rows.columns else rows).write.parquet(tables.table_path(others, name))
    expected = analyses.build_tables(spark, others, str(tmp_path / "built"))
    erased = {name: spark.read.parquet(f"{out}/tables/{name}") for name in expected}
    assert {name: rows_of(rows) for name, rows in erased.items()} == {name: rows_of(rows) for name, rows in expected.items()}
    one_by_one = erase_users(erase_users(analyses.build_tables(spark, base, str(tmp_path / "all")), [2], str(tmp_path / "one")), [1, 3, 2], str(tmp_path / "two"))
    assert {name: rows_of(rows) for name, rows in one_by_one.items()} == {name: rows_of(rows) for name, rows in expected.items()}


def test_no_file_keeps_erased_rows(spark):
    before = set(tables.list_dirs(spark, f"{tables.storage_root(spark)}/taste_engine/before_erasure"))
    analyses.forget_users_job(spark, data_dir("sf0.001"))
    assert set(tables.list_dirs(spark, f"{tables.storage_root(spark)}/taste_engine/before_erasure")) == before


def test_many_histories_are_cut_in_one_call(spark):
    """A call for each movie costs more than cutting a short history."""
    rated = spark.createDataFrame([(1, movie, 4.0, 86400 * day) for movie in (1, 2) for day in (1, 2)], "user_id long, movie_id long, rating double, rated_at long")
    found = shifts.rating_shifts(rated)
    assert "MapInArrow" in found._jdf.queryExecution().executedPlan().toString()
    assert rows_of(found) == [(movie, 1, "1970-01-02", "1970-01-03", 2, 4.0, None) for movie in (1, 2)]
