"""From raw documents to training tokens: identify, deduplicate, decontaminate, redact, encode.

Every stage takes the documents that the one before it kept.  Ids may be null
or repeated: each row is labelled, cut, redacted and encoded on its own.  Run it with

    spark-submit corpus_pipeline.py FOLDER OUTPUT

where FOLDER holds ``documents.parquet`` and ``benchmark.parquet``.
"""

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.llm import decontaminate, jaccard_join, language_mixture, secret_scan, subword
from taste_engine.sources import tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with the language its text is mostly in; texts without any language go."""
    return language_mixture.label_languages(docs, language_mixture.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group whose five-word shingles agree to four fifths.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    groups = jaccard_join.similar_documents(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that benchmark items hold too; documents made mostly of them go."""
    return _counted(decontaminate.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of credentials and other random strings; all documents stay."""
    return _counted(secret_scan.redact(docs))


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the public SentencePiece model in the folder that TOKENIZER_DIR names.

    token_ids and decoded take the place of text; all other columns stay.
    """
    others = F.struct(*(docs[name] for name in docs.columns if name != "text"))
    encoded = subword.encode(docs.select(others.alias("doc_id"), "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id.*", "token_ids", "decoded")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("remove benchmark items", remove_benchmark_items),
    ("redact secrets", redact_secrets),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.write_table(stage(spark, docs, sf_dir), tables.new_location(spark, "corpus", name.replace(" ", "_")))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
