"""Exact similarity join of documents on their sets of word shingles.

The join is size-aware.  The rarest shingles of two similar sets must overlap,
so each set is looked up by a few of them.  Small sets are looked up by all
pairs of their rarest shingles, which hardly ever agree by chance; for large
sets there would be too many pairs, and the lists of single shingles are
scanned instead.  The boundary is where the total cost is least.

Sets that share a look-up key are candidates.  Candidates that hang together
are then compared in full, in blocks of bounded size, and each block passes on
only as many links as it takes to connect what belongs together.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taste_engine.llm import hashing
from taste_engine.llm.components import connected_components
from taste_engine.llm.repeats import find_frequent, find_repeated
from taste_engine.llm.workers import releasing
from taste_engine.sources import tables

# Scanning an entry of a shingle's list costs as much as this many keys of shingle pairs.
SCAN_COST = 3
# Shingles in so many documents come last when a set's rarest ones are chosen.
FREQUENT = 32
# Sets in one block of a comparison.
BLOCK = 256
# Rows of (doc_id, group) that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_LOWER = bytes(range(256)).lower()


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    text = (text or b"").translate(_LOWER)
    starts, ends = hashing.word_places(text)
    return np.unique(hashing.windows(hashing.word_hashes(text, starts, ends), min(size, len(starts)))) if len(starts) else np.empty(0, np.uint64)


def _least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares at least with any similar set."""
    return -(-size * percent // 100)


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest size of sets that are looked up by pairs of shingles, by the cost over all sets (size: number)."""
    cost_of_pairs = {n: math.comb(n - _least_overlap(n, percent) + 2, 2) * count for n, count in sizes.items()}
    cost_of_lists = {n: (n - _least_overlap(n, percent) + 1) * SCAN_COST * count for n, count in sizes.items()}
    best, boundary, cost = 0, 0, 0
    for n in sorted(sizes):
        # What is saved when sets of this size move from lists to pairs.
        cost += cost_of_pairs[n] - cost_of_lists[n]
        if cost < best:
            best, boundary = cost, n
    return boundary


def _keys(rare: np.ndarray, size: int, boundary: int, percent: int) -> np.ndarray:
    """Look-up keys of a set from its rarest shingles."""
    prefix = size - _least_overlap(size, percent)
    keys = []
    if size <= boundary:
        first, second = np.triu_indices(min(prefix + 2, len(rare)), 1)
        keys.append(hashing.mix(rare[first] + hashing.mix(rare[second])))
    # Sets just below the boundary also have to meet those above it, and different sets may link by a single shingle.
    if size * 100 >= (boundary + 1) * percent or (percent <= 50 and _least_overlap(size, percent) == 1):
        keys.append(rare[: prefix + 1])
    return np.concatenate(keys) if keys else rare[:0]


def _compare(sets: list[np.ndarray], copies: np.ndarray, blocks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, a connected set (itself for one of each group) and the number of documents linked to it.

    Sets of two blocks are only compared across, as each block is compared
    with itself elsewhere.
    """
    number, sizes = len(sets), np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(number), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    columns = (np.cumsum(counts > 1) - 1)[columns[shared]]
    owners = owners[shared]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((number, number), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((number, min(4096, int(columns[b - 1]) + 1 - start)), np.float32)
        part[owners[a:b], columns[a:b] - start] = 1
        common += part @ part.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(linked, False)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks
    roots = np.full(number, -1)
    for root in range(number):
        reached = np.zeros(number, bool)
        reached[root] = roots[root] < 0
        while reached.any():
            roots[reached] = root
            reached = linked[reached].any(axis=0) & (roots < 0)
    return roots, linked @ copies


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between documents of similar shingle sets.

    Two documents link when their sets of ``size``-word shingles have at least
    ``percent`` hundredths of their union in common.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links) and
    n_links (documents linked directly).  Texts that are null or have no words
    have no shingles and link with nothing.  A row without doc_id links only
    with equal sets; rows that share a doc_id count as one document in the
    components.  Other columns are ignored.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return tables.write_table(rows, tables.new_location(spark, "jaccard", name))

    def all_shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column("text"):
            yield shingles(text.as_py(), size)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    different = _without_copies(texts, stored(texts.where("doc_id is not null").select("doc_id", F.md5("text").alias("digest")), "digests"))
    common = spark.sparkContext.broadcast(find_frequent(different.select("text"), all_shingles, (2, FREQUENT)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, rare = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                # Shingles of one document first, frequent ones last; any order that all sets share gives right results.
                repeated, frequent = (seen.holds(found) for seen in common.value)
                order = np.lexsort((found, frequent, repeated))[: len(found) - _least_overlap(len(found), percent) + 2]
                counts.append(len(found))
                ids.append(hashing.windows(found, len(found))[:1].view(np.int64)[0] if len(found) else None)
                rare.append(found[order].view(np.int64))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                    "set_id": pa.array(ids, pa.int64()), "rare": pa.array(rare, pa.list_(pa.int64())),
                }
            )

    described = stored(texts.mapInArrow(releasing(describe), "doc_id long, n_shingles long, set_id long, rare array<long>"), "sets")
    sizes = {row.n_shingles: row.n for row in described.where("n_shingles > 0").groupBy("n_shingles").agg(F.count("*").alias("n")).collect()}
    boundary = choose_boundary(sizes, percent)

    classes = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    # Of documents with the same set, only the first is looked up: copies would make all their keys repeated ones.
    firsts = stored(described.join(classes.select("set_id", F.col("first").alias("doc_id")), ["set_id", "doc_id"], "left_semi"), "firsts")

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        rare = batch.column("rare")
        values, edges = rare.values.to_numpy().view(np.uint64), rare.offsets.to_numpy()
        for count, a, b in zip(batch.column("n_shingles").to_pylist(), edges, edges[1:], strict=False):
            yield _keys(values[a:b], count, boundary, percent)

    repeated = spark.sparkContext.broadcast(find_repeated(firsts.select("n_shingles", "rare"), keys_of))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [keys[repeated.value.holds(keys)] for keys in keys_of(batch)]
            lengths = [len(k) for k in keys]
            columns = {name: np.repeat(batch.column(name).to_numpy(zero_copy_only=False), lengths) for name in ("doc_id", "n_shingles")}
            yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64)} | columns)

    # Keys are shuffled once; what else is done with them stays in place, and only candidates are stored.
    keyed = firsts.mapInArrow(releasing(look_up), "key long, doc_id long, n_shingles long").repartition("key")
    # Similar sets lie in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n_shingles") / math.log(100 / (percent - 1))).cast("int")
    keyed = keyed.select("key", F.col("doc_id").alias("a"), F.explode(F.array(band, band + 1)).alias("band"))
    edges = keyed.select("a", F.min("a").over(Window.partitionBy("key", "band")).alias("b"))
    groups = connected_components(stored(edges.where("a != b").distinct(), "edges"))

    links = stored(_links(texts, groups, classes, size, percent), "links")
    n_links = links.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("n_links"))
    linked = connected_components(links.where("a != b")).withColumnRenamed("node", "first")
    found = classes.join(n_links, "first", "left").join(linked, "first", "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id"), (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links")
    )
    found = stored(found.where("n_links > 0"), "found")
    return described.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _without_copies(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """One document of each text.

    Copies would make every shingle of a text a frequent one, so that none of
    them told it from other texts.  The shorter list, of copies or of the
    documents to keep, is sent to the texts.
    """
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = digests.select("doc_id").join(firsts, "doc_id", "left_anti")
    n_firsts, n_copies = firsts.count(), copies.count()
    names, how = (copies, "left_anti") if n_copies < n_firsts else (firsts, "left_semi")
    return texts.join(F.broadcast(names) if min(n_firsts, n_copies) <= BROADCAST_ROWS else names, "doc_id", how)


def _links(texts: DataFrame, groups: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the whole sets of each group of candidates, block by block.

    Returns a, b (connected) and n_links, the documents that this comparison links to a.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(classes.select(F.col("first").alias("node"), "copies"), "node")
    members = members.withColumnRenamed("node", "doc_id")
    members = tables.write_table(members, tables.new_location(texts.sparkSession, "jaccard", "members"))
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)

    def with_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size).view(np.int64) for text in batch.column("text")]
            columns = {name: batch.column(name) for name in ("doc_id", "component", "blocks", "copies")}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(sets, pa.list_(pa.int64()))})

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [row.values.to_numpy() for chunk in group.column("shingles").chunks for row in chunk]
        roots, n_links = _compare(sets, group.column("copies").to_numpy(), group.column("block").to_numpy(), percent)
        return pa.table({"a": ids, "b": ids[roots], "n_links": n_links})

    sets = texts.join(members, "doc_id").mapInArrow(releasing(with_set), "doc_id long, component long, blocks int, copies long, shingles array<long>")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumns({"_low": F.least("block", "other"), "_high": F.greatest("block", "other")})
    return paired.groupBy("component", "_low", "_high").applyInArrow(compare, "a long, b long, n_links long")
