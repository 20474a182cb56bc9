"""Removal of bytes that an earlier document has too, found with suffix arrays.

A string of the wanted length is looked for where its content says: a short
piece inside it, picked by its hash, tells which task sorts it.  Each task
builds suffix arrays in two stages.  Only suffixes that are smaller than their
successors are sorted directly; the order of the others follows from scanning
the buckets of first bytes in turn.  Common prefixes of neighbours then show
which strings are equal, and the document where each occurs first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.llm import hashing, replies
from taste_engine.llm.repeats import RepeatFilter, find_repeated
from taste_engine.sources import tables

LENGTH = 50
# Length of the short pieces.  Longer ones repeat less often by chance, shorter ones are fewer.
PIECE = 20
# Bytes of text that a task searches for repetitions of its own before it passes stretches on.
GATHERED_BYTES = 32 << 20
# Bytes in one suffix array.
SORTED_BYTES = 1 << 19


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` positions of ``text`` (uint8) in the order of the ``depth`` bytes from there on.

    ``wanted`` is a mask.  At least ``depth`` bytes must follow each wanted position.
    """
    # Beyond the end stands something larger than any byte.
    following = np.append(text[1:], 0).astype(np.int16)
    following[-1] = 256
    direct = text <= following
    # A suffix that isn't smaller than its successor needs the successor's place, so these are sorted along.
    needed = wanted.copy()
    edge = np.flatnonzero(needed & ~direct) + 1
    while len(edge := edge[~needed[edge]]):
        needed[edge] = True
        edge = edge[~direct[edge]] + 1
    induced = needed & ~direct

    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    positions = np.flatnonzero(needed & direct)
    keys = [words[positions + at].copy().view(">u8")[:, 0].astype(np.uint64) for at in range(0, depth, 8)]
    positions = positions[np.lexsort(keys[::-1])]

    edges = np.searchsorted(text[positions], np.arange(257))
    arrived: list[list[np.ndarray]] = [[] for _ in range(256)]
    ordered = []
    for byte in range(256):
        # Suffixes whose second byte is smaller than the first come before all others of the bucket.
        bucket = np.concatenate([*arrived[byte], positions[edges[byte] : edges[byte + 1]]])
        if not len(bucket):
            continue
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before]]
        if len(before):
            firsts = text[before]
            order = np.argsort(firsts, kind="stable")
            values, starts = np.unique(firsts[order], return_index=True)
            for value, part in zip(values.tolist(), np.split(before[order], starts[1:]), strict=True):
                arrived[value].append(part)
    order = np.concatenate(ordered) if ordered else positions
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, of the common prefix of each suffix in ``order`` and the one before it (0 at first)."""
    strings = np.lib.stride_tricks.sliding_window_view(text, depth)[order]
    same = strings[1:] == strings[:-1]
    return np.append(np.zeros(min(1, len(order)), np.int64), np.where(same.all(axis=1), depth, same.argmin(axis=1)))


def first_owners(text: np.ndarray, wanted: np.ndarray, owners: np.ndarray, depth: int) -> np.ndarray:
    """For each wanted position, whether no smaller owner has the same ``depth`` bytes.  ``owners``: of each byte."""
    order = suffix_order(text, wanted, depth)
    result = np.zeros(len(text), bool)
    if len(order):
        starts = np.flatnonzero(common_prefixes(text, order, depth) < depth)
        smallest = np.minimum.reduceat(owners[order], starts)
        result[order] = owners[order] == np.repeat(smallest, np.diff(np.append(starts, len(order))))
    return result


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after the other."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _stretches(text: bytes, length: int, seen: RepeatFilter | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share a piece: the piece's hash, first start, and the end of the starts.

    With ``seen``, only those whose piece occurs in several documents.
    """
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = hashing.windows(hashing.byte_values(text), PIECE)
    chosen = hashing.selected(hashes, length - PIECE + 1)
    starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    ends, keys = np.append(starts[1:], len(chosen)), hashes[chosen[starts]]
    if seen is None:
        return keys, starts, ends
    alive = seen.holds(keys)
    return keys[alive], starts[alive], ends[alive]


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) in a string of ``length`` bytes that starts in a smaller doc_id too.

    Texts count as UTF-8; strings never cross documents and are judged on the
    input.  Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and
    kept (the remaining bytes, which may cut characters).  A null text is
    empty.  A row without doc_id has no place in the order: it keeps all its
    bytes and others aren't compared with it.  Rows that share a doc_id and a
    text keep or lose the same bytes.  Other columns are ignored.  ``length`` is more than the length of the short pieces.
    """
    spark = docs.sparkSession
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    def pieces(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column("text"):
            yield _stretches(text.as_py(), length, None)[0]

    seen = spark.sparkContext.broadcast(find_repeated(texts.select("text"), pieces))

    def pack(gathered: list[tuple]) -> pa.RecordBatch:
        """Stretches of text by bucket.  Of equal ones only those of the smallest doc_id go on."""
        text = np.frombuffer(b"".join(part[0] for part in gathered), np.uint8)
        keys, contents, ids, starts, counts, places = (np.concatenate([part[n] for part in gathered]) for n in range(1, 7))
        order = np.lexsort((ids, contents))
        contents, ids = contents[order], ids[order]
        new = np.append(True, contents[1:] != contents[:-1])[: len(order)]
        smallest = ids[new][np.cumsum(new) - 1]
        order, ids = order[ids == smallest], ids[ids == smallest]
        buckets = (keys[order] % np.uint64(number)).astype(np.int64)
        again = np.argsort(buckets, kind="stable")
        order, ids, edges = order[again], ids[again], np.searchsorted(buckets[again], np.arange(number + 1))
        columns = {"keys": keys[order], "ids": ids, "starts": starts[order], "counts": counts[order]}
        packed = {name: pa.array([column[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for name, column in columns.items()}
        parts = [text[_expand(places[order[a:b]], counts[order[a:b]] + length - 1)].tobytes() for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_pydict({"bucket": np.arange(number, dtype=np.int32)} | packed | {"text": pa.array(parts, pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                keys, starts, ends = _stretches(text, length, seen.value)
                if len(keys):
                    contents = hashing.spans(hashing.byte_values(text), starts, ends + length - 1)
                    gathered.append((text, keys, contents, np.full(len(keys), doc_id), starts, ends - starts, starts + size))
                    size += len(text)
                if size >= GATHERED_BYTES:
                    yield pack(gathered)
                    gathered, size = [], 0
        if gathered:
            yield pack(gathered)

    def sort(group: pa.Table) -> pa.Table:
        """Which string starts of each stretch are the first of their kind, as spans by document."""
        keys, ids, starts, counts = (
            np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
            for name, kind in (("keys", np.uint64), ("ids", np.int64), ("starts", np.int64), ("counts", np.int64))
        )
        text = np.frombuffer(b"".join(group.column("text").to_pylist()), np.uint8)
        sizes = counts + length - 1
        places = np.cumsum(sizes) - sizes
        order = np.argsort(keys, kind="stable")
        # Stretches with the same piece stay together.
        ends = np.flatnonzero(np.append(np.diff(keys[order]) != 0, True)) + 1 if len(order) else order
        filled, found, begin = np.cumsum(sizes[order]), [], 0
        while begin < len(order):
            limit = (filled[begin - 1] if begin else 0) + SORTED_BYTES
            end = ends[max(np.searchsorted(ends, begin, "right"), np.searchsorted(filled[ends - 1], limit, "right") - 1)]
            part = order[begin:end]
            begin = end
            here = np.cumsum(sizes[part]) - sizes[part]
            wanted = np.zeros(sizes[part].sum(), bool)
            inside = _expand(here, counts[part])
            wanted[inside] = True
            first = first_owners(text[_expand(places[part], sizes[part])], wanted, np.repeat(ids[part], sizes[part]), length)
            change = np.diff(first.astype(np.int8), prepend=0, append=0)
            opens, closes = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            owner = np.searchsorted(here, opens, "right") - 1
            shift = starts[part][owner] - here[owner]
            found.append(np.stack([ids[part][owner], opens + shift, closes + shift]))
        spans = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
        return replies.pack(spans[0], np.ascontiguousarray(spans[1:].T.astype(np.int32)).view(np.int64)[:, 0], number)

    stretches = texts.mapInArrow(gather, "bucket int, keys binary, ids binary, starts binary, counts binary, text binary")
    first = replies.by_document(stretches.groupBy("bucket").applyInArrow(sort, replies.SCHEMA))
    first = tables.write_table(first, tables.new_location(spark, "suffixes"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch.column("doc_id"), batch.column("text"), batch.column("own"), strict=True):
                text = text.as_py()
                _, starts, ends = _stretches(text if doc_id.is_valid else b"", length, seen.value)
                change = np.zeros(len(text) + 1, np.int64)
                change[starts] += 1
                np.subtract.at(change, ends, 1)
                firsts = np.frombuffer(own.as_py() or b"", np.int32).reshape(-1, 2)
                np.subtract.at(change, firsts[:, 0], 1)
                np.add.at(change, firsts[:, 1], 1)
                repeated = np.diff(np.cumsum(change) > 0, prepend=False, append=False).nonzero()[0].reshape(-1, 2)
                cover = np.zeros(len(text) + 1, np.int64)
                np.add.at(cover, repeated[:, 0], 1)
                np.subtract.at(cover, repeated[:, 1] + length - 1, 1)
                gone = np.cumsum(cover[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")}
                | {name: pa.array(column, pa.int64()) for name, column in zip(("n_bytes", "n_removed", "n_spans"), columns, strict=False)}
                | {"kept": pa.array(columns[3], pa.binary())}
            )

    return texts.join(first, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
