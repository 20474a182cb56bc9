"""Jobs that apply the operators to the stored tables of a folder and return their results in short form."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.llm import (
    decontaminate,
    jaccard_join,
    language_mixture,
    minhash_groups,
    repeated_windows,
    secret_scan,
    subword,
    suffix_dedup,
    topk_search,
    url_filter,
    warc,
)
from taste_engine.sources import tables

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the rule that fits its URL best, else by a learned filter."""
    return url_filter.judge(_table(spark, base_dir, "pages"), URL_RULES)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records, then find each through the capture index and read it back."""
    pages = _table(spark, base_dir, "pages")
    folder = tables.new_location(spark, "warc", "archive")
    index = warc.build_index(warc.write_archives(pages, f"{folder}/records"), f"{folder}/index")
    records = warc.read_records(warc.locate(index, pages), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, per document, the words that also stand in benchmark items, and name those items by a digest."""
    leaks = decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return leaks.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def tokenize_documents(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document into SentencePiece tokens and say whether they decode to the same text.

    ``model_path`` defaults to the public model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword.encode(_table(spark, base_dir, "documents"), model_path)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector."""
    vectors = _table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), topk_search.whole_numbers(F.col("embedding")).alias("vector"))
    found = topk_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language by what three quarters of the labelled documents teach.

    The other quarter, chosen by a checksum of doc_id, is marked as held out
    and shows how accurate the prediction is.
    """
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_mixture.identify(docs, language_mixture.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the credentials in every document and list where they and other random strings stand."""
    found = secret_scan.scan(_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(secret_scan.describe(F.col("base")), 256)
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), digest.alias("base_sha256"), secret_scan.describe(F.col("spans")).alias("spans"))


def group_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose three-word shingles agree to nine tenths, directly or through others."""
    return jaccard_join.similar_documents(_table(spark, base_dir, "documents"), size=3, percent=90)


def drop_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has too, and digest what is left of each document."""
    kept = repeated_windows.drop_repeated_passages(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def drop_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document has too, and digest what is left of each document."""
    kept = suffix_dedup.drop_repeated_bytes(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose three-word shingles agree to 85 hundredths and keep the first of each group."""
    return minhash_groups.near_duplicates(_table(spark, base_dir, "documents"), size=3, percent=85)
