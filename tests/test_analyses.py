"""Predictions, segment counts, tables from CSV, rules and sorted results against plain computations."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taste_engine.operators import liked, segments
from taste_engine.plans import analyses
from taste_engine.plans.sql_statements import LIKED_PAIRS_SQL

from conftest import data_dir, duck, rows_of, sql_rows


def test_predictions_beat_the_mean_and_recommend_unseen_movies(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "predicted")
    predicted = analyses.predict_ratings_job(spark, base, out=out).toPandas()
    expected = duck(base).execute("""
        WITH now AS (
          SELECT userId AS u, movieId AS m, max({'t': timestamp, 'r': rating}) AS w FROM ratings
          WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) GROUP BY 1, 2
        )
        SELECT u, m, w.r, w.t FROM now QUALIFY row_number() OVER (PARTITION BY u ORDER BY w.t DESC, m DESC) = 1 AND count(*) OVER (PARTITION BY u) > 1
    """).fetchall()
    assert sorted(predicted[["user_id", "movie_id", "rating", "rated_at"]].itertuples(index=False, name=None)) == sorted(expected)
    assert predicted.prediction.between(0.5, 5).all()
    error = spark.read.parquet(f"{out}/error").first()
    assert error.error <= 0.97 * error.error_of_mean and error.n_ratings == len(expected)
    lists = spark.read.parquet(f"{out}/recommendations").toPandas()
    assert lists.user_id.nunique() == duck(base).execute("SELECT count(DISTINCT userId) FROM ratings").fetchone()[0]
    seen = set(duck(base).execute("SELECT DISTINCT userId, movieId FROM ratings").fetchall())
    assert not seen & set(zip(lists.user_id, lists.movie_id, strict=True))
    assert lists.groupby("user_id").size().max() == 10


def test_silhouette_and_cost_equal_all_distances(spark):
    genres = ["a", "b", "c", "d"]
    counts = [(user, genre, (user * 7 + place * user) % 5 + 1) for user in range(40) for place, genre in enumerate(genres) if (user + place) % 3]
    counts = spark.createDataFrame(counts, "user_id long, genre string, watches long")
    tastes = segments.taste_arrays(counts).selectExpr("taste", "1D as users", "user_id % 3 as prediction").withColumn("taste", F.expr("transform(taste, v -> double(v))"))
    cost, silhouette = segments._cost_and_silhouette(tastes)
    rows = tastes.collect()
    points, own = np.array([r.taste for r in rows]), np.array([r.prediction for r in rows])
    squares = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    values = []
    for at, row in enumerate(squares):
        a = row[own == own[at]].sum() / (np.sum(own == own[at]) - 1)
        b = min(row[own == other].mean() for other in set(own) - {own[at]})
        values.append((b - a) / max(a, b))
    assert silhouette == pytest.approx(np.mean(values))
    assert cost == pytest.approx(sum(((points[own == s] - points[own == s].mean(axis=0)) ** 2).sum() for s in set(own)))


def test_segment_counts_mark_one_best(spark):
    found = analyses.choose_segment_count_job(spark, data_dir("sf0.001"), ks=(3, 1, 3, 5)).collect()
    assert [r.k for r in found] == [1, 3, 5] and found[0].silhouette == 0
    assert [r.k for r in found if r.is_best] == [max(found, key=lambda r: (r.silhouette, -r.k)).k]
    assert found[0].cost > found[1].cost > found[2].cost


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_between_two_movies_match_sql(spark, folder):
    found = analyses.liked_together_job(spark, data_dir(folder)).where("size(if_liked) = 1")
    assert rows_of(found) == sql_rows(duck(data_dir(folder)), LIKED_PAIRS_SQL)


def test_rules_equal_counting_all_sets(spark):
    lists = {user: {m for m in range(6) if (user * (m + 3)) % (m + 2) < 2} for user in range(60)}
    rated = spark.createDataFrame([(u, m, 4.5, 1) for u, movies in lists.items() for m in movies], "user_id long, movie_id long, rating double, rated_at long")
    found = liked.liked_together(spark.range(5).withColumnRenamed("id", "movie_id"), rated, min_share=0.1, min_confidence=0.3)
    lists = {user: movies & set(range(5)) for user, movies in lists.items() if movies & set(range(5))}

    def n(movies):
        return sum(set(movies) <= liked_by for liked_by in lists.values())

    expected = {
        (tuple(m for m in whole if m != then), then): n(whole)
        for size in range(2, 6) for whole in combinations(range(5), size) for then in whole
        if 10 * n(whole) >= len(lists) and 10 * n(whole) >= 3 * n([m for m in whole if m != then])
    }
    assert {(tuple(r.if_liked), r.then_liked): r.n_users for r in found.collect()} == expected
