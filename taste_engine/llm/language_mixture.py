"""Language identification that treats a text as a mixture of languages.

Every language is a distribution over hashed byte trigrams, learned from
labelled documents.  For a text, expectation-maximisation estimates the share
of each language of a set; languages join the set, best first, while the gain
in likelihood exceeds a penalty that grows with the length of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.llm.workers import releasing

BUCKETS = 1 << 14
UNDETERMINED = "und"
# Likelihood that another language must gain, in units of half the logarithm of the text's length.
PENALTY = 4.0
ITERATIONS = 20

# Bytes of UTF-8 text with A-Z lower-cased and everything but letters as a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Languages:
    """Learned languages: their names and, in a row each, the probabilities of all trigram buckets."""

    names: tuple
    probabilities: np.ndarray


def _has_letter(text: bytes) -> bool:
    letters = text.translate(_LETTERS, b" ")
    if letters.isascii():
        return bool(letters.strip())
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def trigrams(text: bytes) -> np.ndarray:
    """Hash buckets of the byte trigrams of a text, each run of other characters read as one space."""
    codes = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    joined = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    return (joined * np.uint32(2654435761)) >> 18


def learn(labelled: DataFrame) -> Languages:
    """Learn a language for each value of ``lang`` from all rows of ``labelled`` (text, lang) that have both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*batch.columns, strict=True):
                found = np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
                name = lang.as_py()
                totals[name] = totals.get(name, 0) + found
        for name, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(buckets), "bucket": buckets.astype(np.int32), "n": total[buckets]})

    rows = labelled.select(F.col("text").cast("binary"), "lang").dropna()
    counted = rows.mapInArrow(releasing(count), "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # One row for each language and bucket at most, whatever the number of documents.
    table = counted.toPandas()
    names = sorted(table["lang"].unique())
    totals = np.full((len(names), BUCKETS), 0.5)
    np.add.at(totals, (np.searchsorted(names, table["lang"]), table["bucket"]), table["n"])
    return Languages(tuple(names), totals / totals.sum(axis=1, keepdims=True))


def _shares(counts: np.ndarray, likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and the log-likelihood they reach."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(ITERATIONS):
        weighted = shares[:, None] * likelihoods
        shares = weighted @ (counts / weighted.sum(axis=0))
        shares /= shares.sum()
    return shares, float(counts @ np.log(shares @ likelihoods))


def mixture(text: bytes, languages: Languages) -> list[tuple[str, float]]:
    """The languages of a text and their shares, largest first; empty where no letter or no language is known."""
    if not languages.names or not _has_letter(text):
        return []
    buckets, counts = np.unique(trigrams(text), return_counts=True)
    likelihoods, total = languages.probabilities[:, buckets], counts.sum()
    alone = np.log(likelihoods) @ counts
    chosen, shares, reached = [int(alone.argmax())], np.ones(1), float(alone.max())
    while len(chosen) < len(languages.names):
        # Where this slope isn't positive, no share of the language raises the likelihood.
        slopes = likelihoods @ (counts / (shares @ likelihoods[chosen])) - total
        slopes[chosen] = -np.inf
        new = int(slopes.argmax())
        if slopes[new] <= 0:
            break
        new_shares, new_reached = _shares(counts, likelihoods[[*chosen, new]])
        if new_reached - reached <= PENALTY * np.log(total) / 2:
            break
        chosen, shares, reached = [*chosen, new], new_shares, new_reached
    return sorted(((languages.names[n], float(s)) for n, s in zip(chosen, shares, strict=True)), key=lambda x: (-x[1], x[0]))


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """Identify the languages of ``docs`` (doc_id, text).

    Returns doc_id, lang (the one with the largest share), score (that share)
    and languages (all of them with their shares, largest first).  Texts that
    are null or have no letter get ``und``, score 0 and no languages, as do all
    texts when nothing was learned.  Other columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mixture(text.as_py() or b"", shared.value) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang": [one[0][0] if one else UNDETERMINED for one in found],
                    "score": [one[0][1] if one else 0.0 for one in found],
                    "languages": pa.array(
                        [[{"lang": name, "share": share} for name, share in one] for one in found],
                        pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])),
                    ),
                }
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {doc_type}, lang string, score double, languages array<struct<lang:string,share:double>>"
    )


def label_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """Put the identified language into the ``lang`` column of ``docs`` and drop texts that have none.

    Dropped are texts that are null or have no letter.  All other rows and
    columns stay; where nothing was learned, ``lang`` stays too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    place = docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or "").encode("utf-8") for text in batch.column("text")]
            if shared.value.names:
                found = [mixture(text, shared.value) for text in texts]
                langs = pa.array([one[0][0] if one else None for one in found], batch.schema.field("lang").type)
                batch = batch.set_column(place, batch.schema.field("lang"), langs)
            yield batch.filter(pa.array(list(map(_has_letter, texts)), pa.bool_()))

    return docs.mapInArrow(releasing(run), docs.schema)
