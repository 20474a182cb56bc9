"""CSV exports read back through the explicit-schema readers equal the stored tables."""

import duckdb
import pytest

from taste_engine.sources.tables import read_csv, read_raw

from conftest import data_dir, rows_of


@pytest.mark.parametrize("name", ["movies", "ratings", "links", "tags"])
def test_csv_export_round_trip(spark, tmp_path, name):
    source = f"{data_dir('odd')}/{name}.parquet"
    exported = str(tmp_path / f"{name}.csv")
    # A standard header CSV export: quotes doubled, NULL as an empty field.
    duckdb.execute(f"COPY (SELECT * FROM read_parquet('{source}')) TO '{exported}' (HEADER, DELIMITER ',', QUOTE '\"')")
    assert rows_of(read_csv(spark, exported, name)) == rows_of(read_raw(spark, data_dir("odd"), name))


def test_leading_zeros_survive(spark, tmp_path):
    path = tmp_path / "links.csv"
    # Made-up ids for the test.
    path.write_text("movieId,imdbId,tmdbId\n1,0114709,862\n2,00113497,\n", encoding="utf-8")
    rows = sorted(read_csv(spark, str(path), "links").collect())
    assert [(r.movieId, r.imdbId, r.tmdbId) for r in rows] == [(1, "0114709", 862), (2, "00113497", None)]
