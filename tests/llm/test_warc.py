"""WARC archives: exact round trip through the capture index."""

import base64
import gzip
import hashlib
import tempfile

from pyspark.sql import functions as F

from taste_engine.llm import warc

PAGES = [
    (1, "http://b.example.com/x?y=1", "<p>same</p>"),
    (2, "http://a.example.com/", "<p>same</p>"),
    (3, "http://a.example.com/", "é\r\n\r\nWARC/1.1\r\n"),
    (4, None, None),
    (5, "no scheme\r\nInjected: x", ""),
    (6, "http://a.example.com/", "<p>same</p>"),
    (7, "http://a.example.com/", "x" * 300_000),
]


def round_trip(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    with tempfile.TemporaryDirectory() as folder:
        captures = warc.write_archives(pages.repartition(3), folder, **options)
        index = warc.build_index(captures, f"{folder}/index", block_captures=2)
        found = warc.read_records(warc.locate(index, pages)).collect()
        files = {r.file for r in captures.collect()}
        members = b"".join(gzip.decompress(open(file.removeprefix("file:"), "rb").read()) for file in files)
    return {r.page_id: r for r in found}, len(found), members


def test_every_page_comes_back(spark):
    found, number, members = round_trip(spark, PAGES)
    assert number == len(PAGES) == members.count(b"WARC-Record-ID")
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = found[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
    assert {n: r.refers_to for n, r in found.items() if r.record_type == "revisit"} == {1: 6, 2: 6, 4: 5}


def test_short_payloads_are_never_revisits(spark):
    found, _, _ = round_trip(spark, PAGES, min_revisit_bytes=1)
    assert {n for n, r in found.items() if r.record_type == "revisit"} == {1, 2}


def test_repeated_rows_and_an_empty_table(spark):
    found, number, _ = round_trip(spark, [PAGES[2], PAGES[2], (None, None, "a")])
    assert number == 3 and found[3].record_type == "response" and found[None].url is None
    assert round_trip(spark, [])[1] == 0


def test_unknown_pages_are_not_found(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    with tempfile.TemporaryDirectory() as folder:
        index = warc.build_index(warc.write_archives(pages, folder), folder)
        assert warc.locate(index, pages.withColumn("page_id", F.col("page_id") + 100)).count() == 0


def test_paths_mean_what_they_mean_to_spark(spark):
    assert warc.full_uri(spark, "/data/a b") == "file:///data/a%20b"
    assert warc._file_system("file:///data/a%20b")[1] == "/data/a b"
    assert warc.arrow_uri("s3a://pages/archive") == "s3://pages/archive"


def test_lookups_and_reads_use_many_tasks(spark):
    rows = [(n, f"http://host{n % 7}.example.com/{n}", f"page {n}") for n in range(2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    with tempfile.TemporaryDirectory() as folder:
        index = warc.build_index(warc.write_archives(pages, folder), folder)
        found = warc.locate(index, pages)
        assert found.select(F.spark_partition_id()).distinct().count() > 4
        assert warc.read_records(found).select("page_id", F.spark_partition_id().alias("task")).agg(F.count_distinct("page_id"), F.count_distinct("task") > 4).first() == (2000, True)
