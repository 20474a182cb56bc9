"""Filters of bounded size that tell which hashes occur in several documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taste_engine.llm.workers import releasing

# Bits of a whole filter: 16 MB.  A fuller filter lets more single hashes through but never loses a repeated one.
FILTER_BITS = 1 << 27
# Hashes that a task gathers before it passes them on; sorting and packing them takes seven times their size.
GATHERED = 1_000_000


@dataclass(frozen=True)
class RepeatFilter:
    """One row of bits for each bucket of hashes."""

    rows: np.ndarray
    shift: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash that occurs in enough documents, and for few others."""
        if not len(hashes):
            return np.zeros(0, bool)
        place = (hashes & np.uint64(0xFFFFFFFF)) >> np.uint64(self.shift)
        bits = self.rows[_bucket(hashes, len(self.rows)), (place >> np.uint64(3)).astype(np.int64)]
        return (bits >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bucket(hashes: np.ndarray, number: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(number)).astype(np.int64)


def find_repeated(docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = FILTER_BITS) -> RepeatFilter:
    """Filter of the hashes that ``hashes_of`` gives for more than one row of ``docs``; see ``find_frequent``."""
    return find_frequent(docs, hashes_of, (2,), bits)[0]


def find_frequent(
    docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], least: tuple[int, ...], bits: int = FILTER_BITS
) -> list[RepeatFilter]:
    """For each number in ``least``, a filter of the hashes that at least so many rows of ``docs`` have.

    ``hashes_of`` turns an Arrow batch into one array of hashes for each row.
    Every task first counts its own hashes, so that a frequent hash reaches its
    bucket once from each, packed with its neighbours in a few bytes.
    """
    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = min(32, max(3, int(np.log2(bits // number))))
    shift = 32 - width

    def pack(gathered: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(gathered), return_counts=True)
        buckets = _bucket(hashes, number)
        order = np.argsort(buckets, kind="stable")
        hashes, counts = hashes[order].astype(np.uint32), counts[order].astype(np.uint32)
        edges = np.searchsorted(buckets[order], np.arange(number + 1))
        parts = [(hashes[a:b], counts[a:b]) for a, b in zip(edges, edges[1:])]
        columns = {
            "once": [part[count == 1] for part, count in parts],
            "often": [part[count > 1] for part, count in parts],
            "counts": [count[count > 1] for _, count in parts],
        }
        packed = {name: pa.array([part.tobytes() for part in column], pa.binary()) for name, column in columns.items()}
        return pa.RecordBatch.from_pydict({"bucket": np.arange(number, dtype=np.int32)} | packed)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                gathered.append(np.unique(hashes))
                size += len(gathered[-1])
                if size >= GATHERED:
                    yield pack(gathered)
                    gathered, size = [], 0
        if size:
            yield pack(gathered)

    def mark(group: pa.Table) -> pa.Table:
        once, often, counts = (np.frombuffer(b"".join(group.column(name).to_pylist()), np.uint32) for name in ("once", "often", "counts"))
        values = np.concatenate([once, often])
        order = np.argsort(values)
        values, counts = values[order], np.concatenate([np.ones(len(once), np.int64), counts])[order]
        starts = np.flatnonzero(np.diff(values, prepend=values[:1] + np.uint32(1)) != 0)
        totals = np.add.reduceat(counts, starts) if len(starts) else counts
        packed = []
        for limit in least:
            row = np.zeros(1 << width, np.uint8)
            row[values[starts][totals >= limit] >> np.uint32(shift)] = 1
            packed.append(np.packbits(row, bitorder="little").tobytes())
        return pa.table({"bucket": group.column("bucket")[:1], "bits": pa.array([packed], pa.list_(pa.binary()))})

    parts = docs.mapInArrow(releasing(gather), "bucket int, once binary, often binary, counts binary")
    rows = np.zeros((len(least), number, (1 << width) // 8), np.uint8)
    for bucket, packed in parts.groupBy("bucket").applyInArrow(mark, "bucket int, bits array<binary>").toLocalIterator():
        for at, row in enumerate(packed):
            rows[at, bucket] = np.frombuffer(row, np.uint8)
    return [RepeatFilter(row, shift) for row in rows]
