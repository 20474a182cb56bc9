"""Removal of passages that stand in an earlier document too, found by level-wise doubling.

Windows of a quarter of the wanted length come first.  Only those that occur in
more than one document are extended to twice that length, and of these again
only the repeated ones, until the wanted length is reached or none is left.
At the first level one window stands for its surroundings: in every stretch of
the wanted length, the content picks the same short window wherever the
stretch occurs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.llm import hashing, replies
from taste_engine.llm.repeats import GATHERED, RepeatFilter, find_repeated
from taste_engine.sources import tables

WINDOW = 50


def _levels(window: int) -> list[int]:
    """Window lengths, each about half of the next: 13, 25, 50 for a window of 50."""
    return [-(-window // 4), -(-window // 2), window]


class _Text:
    """Words of a text and the windows that survive the levels passed so far."""

    def __init__(self, text: bytes | None, window: int):
        self.text, self.window = text or b"", window
        self.starts, self.ends = hashing.word_places(self.text)
        self.hashes = hashing.word_hashes(self.text, self.starts, self.ends)

    def level_hashes(self, level: int, passed: list[RepeatFilter]) -> np.ndarray:
        """Hashes of the windows of one of the first two levels, of those that lie in surviving stretches."""
        size = _levels(self.window)[level]
        hashes = hashing.windows(self.hashes, size)
        if level == 0:
            return hashes[hashing.anchors(hashes, self.window - size + 1)]
        # Both halves of a stretch count.
        alive = self.survivors(passed)
        return hashes[np.union1d(alive, alive + self.window - size)]

    def stretches(self, passed: list[RepeatFilter]) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes, 128 bits together, of every surviving stretch of the wanted length."""
        alive = self.survivors(passed)
        others = hashing.mix(self.hashes + np.uint64(1))
        return hashing.windows(self.hashes, self.window)[alive], hashing.windows(others, self.window)[alive]

    def survivors(self, passed: list[RepeatFilter]) -> np.ndarray:
        """Starts of the stretches of the wanted length that all levels so far let pass."""
        if len(self.hashes) < self.window:
            return np.empty(0, np.int64)
        short, half, _ = _levels(self.window)
        hashes = hashing.windows(self.hashes, short)
        chosen = hashing.selected(hashes, self.window - short + 1)
        places, owner = np.unique(chosen, return_inverse=True)
        alive = np.flatnonzero(passed[0].holds(hashes[places])[owner])
        if len(passed) > 1 and len(alive):
            hashes = hashing.windows(self.hashes, half)
            alive = alive[passed[1].holds(hashes[alive]) & passed[1].holds(hashes[alive + self.window - half])]
        return alive


def _covered(starts: np.ndarray, window: int, number: int) -> np.ndarray:
    """Which of ``number`` places lie in a window that starts at one of ``starts``."""
    change = np.zeros(number + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + window, 1)
    return np.cumsum(change[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word of ``docs`` (doc_id, text) in a stretch of ``window`` words that starts in a smaller doc_id too.

    Words are runs of anything but white space, compared unchanged; stretches
    are judged on the input.  Returns doc_id, n_words, n_removed and text (the
    kept words joined by a space).  Null and wordless texts give no words and
    an empty text.  Without a doc_id a row has no place in the order: it keeps
    all its words and others aren't compared with it.  Rows that share a doc_id
    count as one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    passed: list = []
    for level in range(2):

        def hashes_of(batch: pa.RecordBatch, level=level, passed=tuple(passed)) -> Iterator[np.ndarray]:
            for text in batch.column("text"):
                yield _Text(text.as_py(), window).level_hashes(level, [p.value for p in passed])

        passed.append(spark.sparkContext.broadcast(find_repeated(texts.select("text"), hashes_of)))

    first = _first_documents(texts, window, passed)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [p.value for p in passed]
        for batch in batches:
            words, removed, kept = [], [], []
            for doc_id, text, own in zip(batch.column("doc_id"), batch.column("text"), batch.column("own"), strict=True):
                found = _Text(text.as_py(), window)
                alive = found.survivors(filters) if doc_id.is_valid else np.empty(0, np.int64)
                if len(alive):
                    hashes = hashing.windows(found.hashes, window)[alive]
                    firsts = np.frombuffer(own.as_py() or b"", np.uint64)
                    alive = alive[~np.isin(hashes, firsts)]
                gone = _covered(alive, window, len(found.hashes))
                words.append(len(gone))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([found.text[a:b] for a, b in zip(found.starts[~gone].tolist(), found.ends[~gone].tolist(), strict=True)]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"), "n_words": pa.array(words, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return texts.join(first, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def _first_documents(texts: DataFrame, window: int, passed: list) -> DataFrame:
    """For each document, the packed hashes of surviving stretches that no smaller doc_id has.

    Documents are matched by 128 bits for each stretch.  Half of them is enough
    to tell the stretches of one document apart, so only these go back.  Tasks first reduce their own stretches to one document each, so that a
    frequent stretch reaches its bucket once from each task.
    """
    spark = texts.sparkSession
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        hashes, checks, ids = _smallest(hashes, checks, ids)
        buckets = (hashes % np.uint64(number)).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        edges = np.searchsorted(buckets[order], np.arange(number + 1))
        parts = [order[a:b] for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_pydict(
            {
                "bucket": np.arange(number, dtype=np.int32),
                "hashes": pa.array([hashes[part].tobytes() for part in parts], pa.binary()),
                "checks": pa.array([checks[part].tobytes() for part in parts], pa.binary()),
                "ids": pa.array([ids[part].tobytes() for part in parts], pa.binary()),
            }
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [p.value for p in passed]
        gathered, size = [], 0
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                hashes, checks = _Text(text.as_py(), window).stretches(filters)
                gathered.append((hashes, checks, np.full(len(hashes), doc_id)))
                size += len(hashes)
                if size >= GATHERED:
                    yield pack(*map(np.concatenate, zip(*gathered, strict=True)))
                    gathered, size = [], 0
        if size:
            yield pack(*map(np.concatenate, zip(*gathered, strict=True)))

    def first(group: pa.Table) -> pa.Table:
        hashes, checks = (np.frombuffer(b"".join(group.column(name).to_pylist()), np.uint64) for name in ("hashes", "checks"))
        ids = np.frombuffer(b"".join(group.column("ids").to_pylist()), np.int64)
        hashes, _, ids = _smallest(hashes, checks, ids)
        return replies.pack(ids, hashes, number)

    parts = texts.mapInArrow(gather, "bucket int, hashes binary, checks binary, ids binary")
    found = parts.groupBy("bucket").applyInArrow(first, replies.SCHEMA)
    return tables.write_table(replies.by_document(found), tables.new_location(spark, "passages"))


def _smallest(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of hashes once, with its smallest id."""
    order = np.lexsort((ids, checks, hashes))
    hashes, checks, ids = hashes[order], checks[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])
    return hashes[new], checks[new], ids[new]
