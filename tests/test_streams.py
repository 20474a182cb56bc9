"""Streaming jobs end equal to the batch results, however the stream is split and restarted."""

import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from taste_engine.operators import catalog, profiles
from taste_engine.plans.sql_statements import RATING_SESSIONS_SQL
from taste_engine.sources.tables import load_catalog, load_ratings
from taste_engine.streaming import ratings_stream as rs
from taste_engine.streaming import sessions, sinks

from conftest import data_dir, duck, rows_of, sql_rows


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory):
    """The odd ratings table cut into three files by row position, plus the folder to stream from."""
    root = tmp_path_factory.mktemp("stream-source")
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "ratings.parquet"))
    staged = str(root / "staged")
    raw.withColumn("part", (F.monotonically_increasing_id() % 3).cast("int")).write.partitionBy("part").parquet(staged)
    return staged, str(root / "incoming")


@pytest.fixture(autouse=True, params=[8, 2], ids=["log", "folded"])
def fan(request, monkeypatch):
    """Run every stream both with a plain batch log and with one that folds its batches at once."""
    monkeypatch.setattr(sinks.BatchLog.__init__, "__defaults__", (request.param,))
    return request.param


def _deliver(spark, staged, incoming, part):
    spark.read.parquet(f"{staged}/part={part}").coalesce(1).write.mode("append").parquet(incoming)


def _stream(spark, incoming):
    return rs.rating_stream(spark, incoming, max_files_per_trigger=1)


def _run_in_two_goes(spark, split_source, tmp_path, start):
    staged, _ = split_source
    incoming = str(tmp_path / "incoming")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _deliver(spark, staged, incoming, 0)
    _deliver(spark, staged, incoming, 1)
    start(_stream(spark, incoming), out, checkpoint)
    # Stop, then more events arrive (late rows included); the restart continues from the checkpoint.
    _deliver(spark, staged, incoming, 2)
    start(_stream(spark, incoming), out, checkpoint)
    # A run with nothing new changes nothing.
    start(_stream(spark, incoming), out, checkpoint)
    return out


@pytest.fixture
def odd(spark):
    base = data_dir("odd")
    return load_catalog(spark, base), load_ratings(spark, base)


def test_movie_stats(spark, split_source, tmp_path, odd, fan):
    movies, rated = odd
    out = _run_in_two_goes(spark, split_source, tmp_path, rs.start_movie_totals)
    assert any(name.endswith("folded") for name in os.listdir(out)) == (fan == 2)
    assert rows_of(rs.current_movie_stats(spark, movies, out)) == rows_of(catalog.movie_stats(movies, rated))


def test_user_genre_counts(spark, split_source, tmp_path, odd):
    movies, rated = odd
    out = _run_in_two_goes(spark, split_source, tmp_path, lambda e, o, c: rs.start_user_genre_counts(e, movies, o, c))
    assert rows_of(rs.current_user_genre_counts(spark, out)) == rows_of(profiles.user_genre_counts(movies, rated))


def test_favorite_genres(spark, split_source, tmp_path, odd):
    movies, rated = odd
    out = _run_in_two_goes(spark, split_source, tmp_path, lambda e, o, c: rs.start_user_genre_counts(e, movies, o, c))
    want = profiles.favorite_genres(profiles.user_genre_counts(movies, rated))
    assert rows_of(rs.current_favorite_genres(spark, out)) == rows_of(want)


def test_counts_stay_under_their_labels_when_the_catalogue_changes(spark, tmp_path):
    """A label is replaced, and more labels than before come in, between two runs."""
    incoming, out, checkpoint = (str(tmp_path / name) for name in ("incoming", "out", "checkpoint"))
    before = spark.createDataFrame([(1, ["Drama"]), (2, ["Comedy"])], "movie_id bigint, genres array<string>")
    after = spark.createDataFrame([(1, ["Western"]), (2, [f"label {n}" for n in range(1001)])], before.schema)
    raw = "userId bigint, movieId bigint, rating double, timestamp bigint"
    for movies in (before, after):
        spark.createDataFrame([(7, 1, 3.0, 1), (7, 2, 3.0, 1)], raw).write.mode("append").parquet(incoming)
        rs.start_user_genre_counts(_stream(spark, incoming), movies, out, checkpoint)
    counts = {r.genre: r.watches for r in rs.current_user_genre_counts(spark, out).collect()}
    assert counts == {"Drama": 1, "Comedy": 1, "Western": 1} | {f"label {n}": 1 for n in range(1001)}


def test_old_files_count(spark, tmp_path):
    """A file dated a month before the newest one is read as well."""
    incoming = tmp_path / "incoming"
    raw = "userId bigint, movieId bigint, rating double, timestamp bigint"
    for user in (1, 2):
        spark.createDataFrame([(user, 1, 3.0, 1)], raw).coalesce(1).write.mode("append").parquet(str(incoming))
        for file in incoming.glob("*.parquet") if user == 1 else []:
            os.utime(file, (time.time() - 30 * 86400,) * 2)
    rs.start_latest_ratings(rs.rating_stream(spark, str(incoming)), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert rs.current_latest_ratings(spark, str(tmp_path / "out")).count() == 2


def test_daily_rating_counts(spark, split_source, tmp_path, odd):
    _, rated = odd
    out = _run_in_two_goes(spark, split_source, tmp_path, rs.start_daily_rating_counts)
    days = {}
    for r in rated.where("rated_at is not null and movie_id is not null").collect():
        days.setdefault((datetime.fromtimestamp(r.rated_at, timezone.utc).date(), r.movie_id), []).append(r.rating)
    found = {(r.day, r.movie_id): (r.n_ratings, r.avg_rating) for r in rs.current_daily_rating_counts(spark, out).collect()}
    assert found.keys() == days.keys()
    for key, values in days.items():
        known = [v for v in values if v is not None]
        assert found[key] == (len(values), pytest.approx(sum(known) / len(known)) if known else None)


def test_dedupe_ratings(spark, split_source, tmp_path, odd):
    _, rated = odd
    out = _run_in_two_goes(spark, split_source, tmp_path, rs.start_dedupe_ratings)
    assert rows_of(rs.read_deduped(spark, out)) == rows_of(rated.distinct())


def test_replayed_batch_is_written_once(spark, tmp_path):
    log = sinks.BatchLog(str(tmp_path / "log"), "k bigint, v string", lambda rows: rows)
    batch = spark.createDataFrame([(1, "a")], "k bigint, v string")
    for key in (0, 0, 1, 1):
        log.write(batch, key)
    assert log.read(spark).count() == 2 and log.keys(spark) == ["0", "1"]


def test_rows_are_rewritten_once_for_each_tier(spark, tmp_path, fan):
    log = sinks.BatchLog(str(tmp_path / "log"), "k bigint, n bigint", sinks.add_per_key(["k"], ["n"]), fan=2)
    for key in range(9):
        log.write(spark.createDataFrame([(1, 1)], "k bigint, n bigint"), key)
    assert log.read(spark).first().n == 9
    assert [(p.first, p.last, p.tier) for p in log.live(spark)] == [(1, 8, 3), (9, 9, 0)]
    assert sum(name.startswith("part=00000001-") for name in os.listdir(log.path)) == 4


def test_storage_calls_do_not_grow_with_the_batches(spark, tmp_path, monkeypatch):
    log = sinks.BatchLog(str(tmp_path / "log"), "k bigint, n bigint", sinks.add_per_key(["k"], ["n"]))
    calls = []
    for name in ("list_files", "read_text", "write_text"):
        monkeypatch.setattr(sinks, name, lambda *args, name=name, call=getattr(sinks, name): calls.append(name) or call(*args))
    one = spark.createDataFrame([(1, 1)], "k bigint, n bigint").coalesce(1)
    for key in range(20):
        calls.clear()
        log.write(one, key)
        assert calls == ["list_files", *["read_text"] * (key > 0), "write_text"]
    assert log.read(spark).first().n == 20


def test_an_unfinished_batch_is_never_read(spark, tmp_path, monkeypatch):
    log = sinks.BatchLog(str(tmp_path / "log"), "k bigint, n bigint", sinks.add_per_key(["k"], ["n"]))
    one = spark.createDataFrame([(1, 1)], "k bigint, n bigint")
    log.write(one, "a")
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "write_text", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.write(one, "b")
    assert log.read(spark).first().n == 1 and log.keys(spark) == ["a"]
    log.write(one, "b")
    assert log.read(spark).first().n == 2 and log.keys(spark) == ["a", "b"]


def test_a_replaced_file_is_an_error(spark, tmp_path):
    incoming, out, checkpoint = (str(tmp_path / name) for name in ("in coming", "out", "checkpoint"))
    raw = "userId bigint, movieId bigint, rating double, timestamp bigint"
    spark.createDataFrame([(1, 1, 3.0, 1)], raw).coalesce(1).write.parquet(incoming)
    for _ in range(2):
        rs.start_latest_ratings(_stream(spark, incoming), out, checkpoint)
    spark.createDataFrame([(2, 1, 3.0, 1)], raw).coalesce(1).write.mode("append").parquet(incoming)
    rs.start_latest_ratings(_stream(spark, incoming), out, checkpoint)
    [file, _] = [entry.path for entry in os.scandir(incoming) if entry.name.endswith(".parquet")]
    later = os.stat(file).st_mtime + 60
    os.utime(file, (later, later))
    with pytest.raises(ValueError, match="written again"):
        rs.start_latest_ratings(_stream(spark, incoming), out, checkpoint)


def test_late_ratings_join_and_extend_sessions(spark, split_source, tmp_path):
    out = _run_in_two_goes(spark, split_source, tmp_path, sessions.start_rating_sessions)
    assert rows_of(sessions.current_rating_sessions(spark, out)) == sql_rows(duck(data_dir("odd")), RATING_SESSIONS_SQL)


def test_a_late_rating_joins_two_sessions(spark):
    # Made-up times: the rating at 1500 comes last and lies within reach of both others.
    rows = spark.createDataFrame([(1, 0, 10, 5, 2), (1, 3000, 3000, 6, 1), (1, 1500, 1500, 5, 1), (2, 4801, 4801, None, 1)], sessions.SESSIONS_SCHEMA)
    joined = sessions.join_sessions(rows, gap=1800)
    assert rows_of(joined) == [(1, 0, 3000, 5, 3), (1, 0, 3000, 6, 1), (2, 4801, 4801, None, 1)]
