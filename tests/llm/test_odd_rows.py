"""Null and repeated ids, empty tables and very long texts, in the operators that change texts and in the whole pipeline."""

import time

import corpus_pipeline
from pyspark.sql import functions as F

from taste_engine.llm import decontaminate, jaccard_join, repeated_windows, secret_scan, suffix_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, spans string, kept string"
# Made up for the test, like all texts here.
SECRET = "password=abcdefgh1234"
PASSAGE = " ".join(f"item{n}" for n in range(30))


def _docs(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", "web", len(text or ""), "x", "y") for doc_id, text in rows], SCHEMA)


def _texts(docs):
    return sorted(((r.doc_id, r.text, r.spans, r.kept) for r in docs.collect()), key=repr)


def test_redaction_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(1, f"a {SECRET} b"), (1, f"a {SECRET} b"), (None, f"é😀 {SECRET}"), (None, None), (2, ""), (3, "clean")]
    clean = [(1, "a [secret] b"), (1, "a [secret] b"), (None, "é😀 [secret]"), (None, None), (2, ""), (3, "clean")]
    assert _texts(secret_scan.redact(_docs(spark, rows))) == sorted(((*row, "x", "y") for row in clean), key=repr)


def test_overlapping_secrets_share_a_mark(spark):
    text = f"token={'0123456789abcdef' * 2} {'0123456789abcdef' * 2} end"
    assert [r.text for r in secret_scan.redact(_docs(spark, [(1, text)])).collect()] == ["[secret] [secret] end"]


def test_many_secrets_in_one_text_take_seconds(spark):
    text = " ".join(f"{n:032x}" for n in range(30_000))
    start = time.monotonic()
    found = secret_scan.scan(_docs(spark, [(1, text)])).first()
    assert [(s.start, s.end) for s in found.base] == [(33 * n, 33 * n + 32) for n in range(30_000)]
    assert secret_scan.redact(_docs(spark, [(1, text)])).first().text == " ".join(["[secret]"] * 30_000)
    assert time.monotonic() - start < 90


def test_leak_removal_keeps_rows_with_null_and_repeated_ids(spark):
    items = spark.createDataFrame([("t1", PASSAGE)], "item_id string, text string")
    own = " ".join(f"own{n}" for n in range(60))
    rows = [(1, f"{own} {PASSAGE}."), (1, f"{own} {PASSAGE}."), (None, f"{PASSAGE} {own}"), (None, None), (2, PASSAGE), (3, own)]
    clean = [(1, f"{own} ."), (1, f"{own} ."), (None, f" {own}"), (None, None), (3, own)]
    assert _texts(decontaminate.remove_leaks(_docs(spark, rows), items)) == sorted(((*row, "x", "y") for row in clean), key=repr)
    assert decontaminate.remove_leaks(_docs(spark, []), items).collect() == []


def test_removal_of_repeats_takes_null_and_repeated_ids(spark):
    rows = [(None, PASSAGE * 3), (5, PASSAGE * 3), (5, PASSAGE * 3), (7, PASSAGE * 3), (None, None)]
    passages = repeated_windows.drop_repeated_passages(_docs(spark, rows), window=12).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in passages) == [(0, False), (0, False), (5, False), (5, False), (7, True)]
    strings = suffix_dedup.drop_repeated_bytes(_docs(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in strings) == [(0, False), (0, False), (5, False), (5, False), (7, True)]
    groups = jaccard_join.similar_documents(_docs(spark, [*rows, (9, PASSAGE * 3 + " more")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5), (9, 5)]


def test_pipeline_keeps_columns_and_odd_rows(spark, tmp_path):
    words = "the of and to in that is was for with his they this have from not by but some what there out all your when".split()
    texts = [" ".join(words[(n * k + k) % len(words)] for k in range(1, 80)) for n in range(8)]
    rows = [(n, text) for n, text in enumerate(texts)] + [(2, texts[2]), (None, f"{texts[5][::-1]} {SECRET}"), (None, None), (99, "")]
    _docs(spark, rows).drop("spans", "kept").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("t1", PASSAGE)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "decoded"]
    assert found.where(F.col("decoded")).count() == found.count()
    assert {r.doc_id for r in found.collect()} >= {None, 0, 2}
