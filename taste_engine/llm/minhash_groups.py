"""Near-duplicate groups found with MinHash signatures and confirmed on whole shingle sets.

One permutation gives the whole signature: the hashes of a set are dealt into
bins, and each bin keeps its smallest.  An empty bin borrows from a filled one,
by a fixed random order of its own, so that similar sets borrow alike.
Neighbouring bins form bands, and sets that agree in a band are candidates.

Candidates form stars: each set is only compared with the smallest set of its
bucket, never with all others there.  That settles groups of copies.  Where an
arm doesn't match the centre of its star, it could still match other arms, so
the arms of such stars are compared with each other in blocks of bounded size.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taste_engine.llm import hashing
from taste_engine.llm.components import connected_components
from taste_engine.llm.jaccard_join import shingles
from taste_engine.sources import tables

# Bins in a band.
ROWS = 6
# Chance that a pair just at the threshold agrees in no band.
MISSED = 1e-9
# Sets in one block of a comparison.
BLOCK = 256


def bands_for(percent: int) -> int:
    """Bands needed to miss hardly any pair of sets with so many hundredths of their union in common."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS))) if percent < 100 else 1


@cache
def _lenders(bins: int) -> np.ndarray:
    """For each bin, the order in which it asks the others for a value; it comes first itself."""
    order = np.random.default_rng(5).permuted(np.tile(np.arange(1, bins + 1, dtype=np.uint16), (bins, 1)), axis=1)
    np.fill_diagonal(order, 0)
    return order


def signature(found: np.ndarray, bins: int) -> np.ndarray:
    """Smallest hash of each bin of a sorted, non-empty set of 64-bit hashes, empty bins filled from others."""
    owners = ((found >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(owners, prepend=np.uint64(bins)))
    lender = np.take(_lenders(bins), owners[first].astype(np.int64), axis=1).argmin(axis=1)
    return found[first][lender]


def band_keys(found: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of a set's signature."""
    places = np.arange(bands * ROWS, dtype=np.uint64)
    return hashing.mix(hashing.mix(signature(found, bands * ROWS) + hashing.mix(places)).reshape(bands, ROWS).sum(axis=1))


def _set_id(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have so many hundredths of their union in common."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Hashes of a single set add nothing to what sets have in common.
    shared = counts[columns] > 1
    columns, owners = (np.cumsum(counts > 1) - 1)[columns[shared]], owners[shared]
    for start in range(0, int(columns.max(initial=-1)) + 1, 4096):
        here = (columns >= start) & (columns < start + 4096)
        part = np.zeros((len(sets), 4096), np.float32)
        part[owners[here], columns[here] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links between documents of similar shingle sets.

    Two documents link when their sets of ``size``-word shingles have at least
    ``percent`` hundredths of their union in common.  A-Z count as lower case;
    a text with fewer words has one shingle, all of them.  Returns a row for
    each row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links) and kept (whether that is the document itself).

    Texts that are null or have no words have no shingles, link with nothing
    and are kept.  Rows that share a doc_id are kept or dropped together where
    they link.  A row without doc_id is kept only if nothing it links with has
    one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    bands = bands_for(percent)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return tables.write_table(rows, tables.new_location(spark, "minhash", name))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch.column("text")]
            keys = [band_keys(found, bands).view(np.int64) if len(found) else found.view(np.int64) for found in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"), "set_id": pa.array(map(_set_id, sets), pa.binary()),
                    "n_shingles": pa.array(map(len, sets), pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    described = stored(texts.mapInArrow(describe, "doc_id long, set_id binary, n_shingles long, keys array<long>"), "sets")

    # Equal sets count once: they have the same set_id and so never make a bucket of their own.
    keyed = described.select(F.explode("keys").alias("key"), "set_id", "n_shingles")
    centres = keyed.groupBy("key").agg(F.min(F.struct("set_id", "n_shingles")).alias("centre"), F.max("set_id").alias("last"))
    centres = stored(centres.where("centre.set_id < last").select("key", F.col("centre.set_id").alias("centre"), F.col("centre.n_shingles").alias("n_centre")), "centres")
    arms = keyed.join(centres, "key").where("set_id != centre").groupBy("centre", "set_id").agg(F.min("n_shingles").alias("n"), F.min("n_centre").alias("n_centre"))
    arms = stored(arms, "arms")

    whole = stored(_whole_sets(texts, described, arms, size), "whole")
    ends = arms.join(whole, "set_id").join(whole.select(F.col("set_id").alias("centre"), F.col("shingles").alias("others")), "centre")
    common = F.size(F.array_intersect("shingles", "others"))
    matched = F.coalesce(100 * common >= percent * (F.col("n") + F.col("n_centre") - common), F.lit(False))
    stars = stored(ends.select("centre", "set_id", matched.alias("matched")), "stars")
    links = stars.where("matched").select(F.col("set_id").alias("a"), F.col("centre").alias("b"))
    more = stored(_between_arms(stars, connected_components(links), whole, percent), "links")

    groups = connected_components(links.union(more)).withColumnsRenamed({"node": "set_id", "component": "group"})
    firsts = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts.join(groups, "set_id", "left").where("copies > 1 or group is not null").withColumn("group", F.coalesce("group", "set_id")), "firsts")
    smallest = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    found = firsts.join(smallest, "group").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return described.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")
    )


def _whole_sets(texts: DataFrame, described: DataFrame, arms: DataFrame, size: int) -> DataFrame:
    """The shingles of all sets that take part in a star, from one document of each."""
    wanted = arms.select("set_id").union(arms.select("centre")).distinct()
    owners = described.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("owner")).select("owner").distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"set_id": pa.array(map(_set_id, sets), pa.binary()), "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    sets = texts.join(owners, texts["doc_id"].eqNullSafe(owners["owner"]), "left_semi").mapInArrow(whole, "set_id binary, shingles array<long>")
    # Repeated ids may bring other texts along, or the same one again.
    return sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _between_arms(stars: DataFrame, groups: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the arms of stars that don't hang together yet.

    ``groups`` (node, component) tells what the stars have linked.  Blocks of
    arms are compared in pairs.  Each comparison names groups instead of arms
    and returns only as many links as it takes to connect them.
    """
    arms = stars.join(groups, stars["set_id"] == groups["node"], "left").select("centre", "set_id", F.coalesce("component", "set_id").alias("group"))
    parted = arms.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("group").alias("first"), F.max("group").alias("last"))
    members = arms.join(parted.where("first < last").select("centre", "blocks"), "centre")
    block = F.pmod(F.hash("set_id"), F.col("blocks")).cast("int")
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("centre", "set_id", "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        linked = _links([row.values.to_numpy() for chunk in rows.column("shingles").chunks for row in chunk], percent)
        names, group = np.unique(np.array(rows.column("group").to_pylist(), object), return_inverse=True)
        near = np.zeros((len(names), len(names)), bool)
        near[group[np.nonzero(linked)[0]], group[np.nonzero(linked)[1]]] = True
        ends, waiting = [], np.ones(len(names), bool)
        for root in range(len(names)):
            edge = [root] if waiting[root] else []
            waiting[root] = False
            while edge:
                at = edge.pop()
                reached = np.flatnonzero(near[at] & waiting).tolist()
                waiting[reached] = False
                ends += [(names[at], names[other]) for other in reached]
                edge += reached
        return pa.table({"a": pa.array([a for a, _ in ends], pa.binary()), "b": pa.array([b for _, b in ends], pa.binary())})

    return members.join(whole, "set_id").groupBy("centre", "low", "high").applyInArrow(compare, "a binary, b binary")
