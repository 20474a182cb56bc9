"""Free-text search against a scan of every movie's words."""

import math

from taste_engine.operators.search import split_words
from taste_engine.plans import jobs

from conftest import data_dir


def test_words():
    assert split_words("Café, THE (1999) — Ĳssel_x²!") == ["cafe", "the", "1999", "ĳssel", "x"]
    assert split_words("Café") == ["cafe"] and split_words(None) == split_words(" ?! ") == []


def test_search_equals_a_scan(spark, tmp_path):
    base, index = data_dir("odd"), str(tmp_path / "index")
    queries = ["the", "THE the!", "drama 1995", "", "no such words", "noir"]
    jobs.search_index_job(spark, base, out=index)
    stats = {r.movie_id: r for r in jobs.movie_stats_job(spark, base).collect()}
    words = {n: set(split_words(r.title)) | set(split_words("|".join(r.genres))) for n, r in stats.items()}
    for row in spark.read.parquet(f"{base}/tags.parquet").collect():
        words.get(row.movieId, set()).update(split_words(row.tag))
    expected = []
    for query in queries:
        wanted = set(split_words(query))
        found = [n for n in words if wanted and wanted <= words[n]]
        score = {n: math.log10(stats[n].watches) * stats[n].avg_rating if stats[n].watches else None for n in found}
        found.sort(key=lambda n: (score[n] is None, -round(score[n] or 0, 6), n))
        expected += [(query, at, n, stats[n].title) for at, n in enumerate(found, 1)]
    assert len(expected) > 20
    rows = jobs.search_movies_job(spark, base, queries, index=index).collect()
    assert sorted((r.query, r.position, r.movie_id, r.title) for r in rows) == sorted(expected)
