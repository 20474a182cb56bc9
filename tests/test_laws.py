"""Tolerances, laws and plan shapes for results without a single exact answer."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from taste_engine.operators import approx, catalog, profiles, segments
from taste_engine.sources.tables import load_catalog, load_ratings

from conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    base = data_dir("odd")
    return load_catalog(spark, base), load_ratings(spark, base)


def test_approx_distinct_raters_within_tolerance(odd):
    _, rated = odd
    exact = {
        r.movie_id: r.n
        for r in rated.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    est = {r.movie_id: r.n_users_approx for r in approx.approx_distinct_raters(rated).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_median_position(odd):
    _, rated = odd
    values = {}
    for r in rated.where("movie_id IS NOT NULL AND rating IS NOT NULL").select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for r in approx.approx_median_rating(rated).collect():
        ordered = sorted(values[r.movie_id])
        n = len(ordered)
        assert r.n == n
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        positions = [i + 1 for i, v in enumerate(ordered) if v == r.median_approx]
        assert any(abs(p - target) <= slack for p in positions)
    assert approx.approx_median_rating(rated).count() == len(values)


def test_approx_top_movies(odd):
    _, rated = odd
    counts = sorted(
        ((r.movie_id, r.c) for r in rated.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.count("*").alias("c")).collect()),
        key=lambda x: -x[1],
    )
    total = sum(c for _, c in counts)
    top = approx.approx_top_movies(rated, 100).collect()
    assert len(top) == min(100, len(counts)) == len({r.movie_id for r in top})
    exact = dict(counts)
    nth = counts[min(100, len(counts)) - 1][1]
    for r in top:
        assert abs(r.n_ratings_approx - exact[r.movie_id]) <= 0.001 * total
    listed = {r.movie_id for r in top}
    assert all(m in listed for m, c in counts if c > nth + 0.002 * total)


def test_segments_laws_and_store(spark, odd, tmp_path):
    movies, rated = odd
    counts = profiles.user_genre_counts(movies, rated)
    vectors = segments.feature_vectors(counts)
    model = segments.fit_segments(vectors, k=4)
    assigned = segments.assign_segments(model, vectors)
    users = counts.select("user_id").distinct().count()
    rows = assigned.collect()
    assert len(rows) == users == len({r.user_id for r in rows})
    assert {r.segment for r in rows} <= set(range(4))
    points = {r.user_id: np.array(r.features.toArray()) for r in vectors.collect()}
    centres = np.array([c for c in model.clusterCenters()])
    for r in rows:
        d = np.linalg.norm(centres - points[r.user_id], axis=1)
        assert d[r.segment] <= d.min() * (1 + 1e-6) + 1e-9
    store = str(tmp_path / "segments")
    built = []

    def build():
        built.append(1)
        return assigned

    first = segments.load_or_build_segments(spark, store, build)
    again = segments.load_or_build_segments(spark, store, build)
    assert len(built) == 1
    assert sorted(first.collect()) == sorted(again.collect()) == sorted(assigned.collect())
    segments.load_or_build_segments(spark, store, build, refresh=True)
    assert len(built) == 2


def test_standardized_vectors_match_long_form(odd):
    movies, rated = odd
    counts = profiles.user_genre_counts(movies, rated)
    long = {(r.user_id, r.genre): r.value for r in segments.standardized_features(segments.taste_features(counts)).collect()}
    vocabulary = segments.taste_arrays(counts).first().labels
    for r in segments.feature_vectors(counts, standardize=True).limit(50).collect():
        for g, v in zip(vocabulary, r.features.toArray()):
            assert math.isclose(v, long[(r.user_id, g)], rel_tol=1e-9, abs_tol=1e-12)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(odd):
    movies, rated = odd
    watched = profiles.watch_summary(movies, rated, [1, 2])
    plan = _plan(watched)
    assert "PushedFilters: [In(userId" in plan or "PushedFilters: [IsNotNull(userId), In(userId" in plan
    assert "ReadSchema: struct<userId:bigint,movieId:bigint>" in plan


def test_watches_sum_to_known_rating_rows(odd):
    movies, rated = odd
    total = catalog.movie_stats(movies, rated).agg(F.sum("watches")).first()[0]
    known = rated.join(movies.select("movie_id"), "movie_id").count()
    assert total == known
    assert catalog.movie_stats(movies, rated).where("watches = 0 AND avg_rating != 0.0").count() == 0


def test_users_of_one_taste_are_one_point(spark):
    vectors = spark.range(300).select(F.col("id").alias("user_id"), array_to_vector(F.array((F.col("id") % 3).cast("double"))).alias("features"))
    model = segments.fit_segments(vectors, k=2)
    assert model.summary.predictions.count() == 3
    assert segments.assign_segments(model, vectors).groupBy("segment").count().agg(F.sum("count")).first()[0] == 300


def test_deviations_of_whole_numbers(spark):
    arrays = spark.createDataFrame([(1, ["A", "B"], [1, 6]), (2, ["A", "B"], [4, 6]), (3, ["A", "B"], [4, 6])], "user_id long, labels array<string>, taste array<int>")
    assert dict(segments._shared_deviations(arrays).collect()) == {"A": pytest.approx(3**0.5), "B": 0.0}
    assert segments._shared_deviations(arrays.limit(1)).where("sd is not null").isEmpty()
