"""Trie of conversations that begin alike.

Conversations are cut into blocks of a fixed number of turns, and a digest
stands for all turns up to the end of each block.  Conversations are grouped by
these digests first.  Where a single block follows on a beginning, all its
turns have the same conversations and need no further look.  Only where
different blocks follow are single turns compared, and then once for each
different block instead of each conversation.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taste_engine.sources import tables

# Turns in a block.
BLOCK = 4
# Ids that are joined to one text at a time.
LISTED = 100_000

# The beginning without turns.
ROOT = "0-0"


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's depth and length, and digests of all turns before it and up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("long").alias("length"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "length", "one", "two")
    # The place goes into the digest, so that their sum by exclusive or keeps the order of turns.
    placed = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({"one": F.xxhash64("depth", "one"), "two": F.xxhash64("two", "depth")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumns({"all_one": F.bit_xor("one").over(so_far), "all_two": F.bit_xor("two").over(so_far)})

    def named(one, two):
        return F.concat(F.hex(one), F.lit("-"), F.hex(two))

    before = named(F.col("all_one").bitwiseXOR(F.col("one")), F.col("all_two").bitwiseXOR(F.col("two")))
    return ends.select("conv_id", "depth", "length", before.alias("before"), named("all_one", "all_two").alias("node"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Find every different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node stands for the first ``depth`` turns, compared by role and text, of
    all conversations that begin with them.  ``conversations`` (conv_id) names
    all conversations where some have no turns.

    Returns two tables.  The nodes: node (a digest), conv_id (the smallest
    conversation), depth, parent_conv_id (that of the node one turn shorter,
    null at the top), n_convs, n_children, n_leaves (nodes without children at
    or below it) and saved_tokens (characters that conversations at or below it
    share with an earlier one).  The ends: conv_id and the node that holds all
    its turns.

    Turns are ordered by ``turn``, null first; equal ones keep a fixed order of
    their own.  A null role or text is empty.  Rows without conv_id are left
    out, repeated rows are repeated turns, and without any conversation there
    are no nodes.  Other columns are ignored.
    """
    spark = turns.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return tables.write_table(rows, tables.new_location(spark, "trie", name))

    turn = F.struct("depth", "before", "node", "length")
    blocks = _prefixes(turns).groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = stored(blocks.withColumn("last", F.element_at("turns", -1)), "blocks")
    ids = (conversations or turns).where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    last = blocks.select("conv_id", "last.depth", "last.node").union(ids.select("conv_id", F.lit(0).cast("long"), F.lit(ROOT)))
    ends = stored(last.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node"), "ends")
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).first()

    alike = blocks.groupBy("last.node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("turns").alias("turns"))
    alike = stored(alike.withColumn("before", F.col("turns")[0]["before"]), "alike")
    forks = alike.groupBy("before").agg(F.count("*").alias("blocks")).where("blocks > 1").select("before", F.lit(True).alias("fork"))
    single = alike.join(forks, "before", "left").select("conv_id", "n_convs", "fork", F.posexplode("turns").alias("at", "turn"))
    single = single.select("conv_id", "n_convs", "fork", "turn.*", F.when(F.col("at") > 0, F.col("conv_id")).alias("parent_conv_id"))
    # Different blocks may begin with the same turns.
    forked = single.where("fork").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *(F.any_value(name).alias(name) for name in ("depth", "before", "length"))
    )
    columns = ["node", "conv_id", "depth", "before", "n_convs", "length", "parent_conv_id"]
    nodes = single.where("fork is null").select(columns).union(forked.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    nodes = stored(nodes, "single")

    parents = nodes.select(F.col("node").alias("before"), F.col("conv_id").alias("above"))
    known = F.when(F.col("depth") == 1, F.lit(top.conv_id)).otherwise(F.col("parent_conv_id"))
    nodes = nodes.withColumn("parent_conv_id", known)
    found = nodes.where("parent_conv_id is null").join(parents, "before").withColumn("parent_conv_id", F.col("above")).select(columns)
    nodes = nodes.where("parent_conv_id is not null").union(found)
    root = spark.range(1 if top.n else 0).select(
        F.lit(ROOT), F.lit(top.conv_id).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("string"), F.lit(top.n), F.lit(0).cast("long"), F.lit(None).cast("long")
    )
    nodes = stored(nodes.union(root), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, "n_children")
    saved = (F.col("n_convs") - 1) * F.col("length")
    nodes = stored(nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": saved}), "counted")
    sums = _subtree_sums(nodes.select("conv_id", "depth", "parent_conv_id", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])
    nodes = nodes.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"])
    return nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def _subtree_sums(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Sums of ``columns`` over each node (conv_id, depth) and all nodes below it.

    In each round a node passes what it has gathered to the node twice as far
    above it as in the round before, so a few rounds serve deep tries too.
    """
    sums, active, step = nodes.select("conv_id", "depth", *columns), nodes.withColumnRenamed("parent_conv_id", "above").where("depth > 0"), 1
    while not active.isEmpty():
        sent = active.groupBy(F.col("above").alias("conv_id"), (F.col("depth") - step).alias("depth")).agg(*(F.sum(name).alias(name) for name in columns))
        sent = tables.write_table(sent, tables.new_location(nodes.sparkSession, "trie", "sent"))
        sums = sums.union(sent)
        further = active.where(F.col("depth") >= step).select(F.col("conv_id").alias("above"), (F.col("depth") + step).alias("depth"), F.col("above").alias("further"))
        added = sent.select("conv_id", "depth", *(F.col(name).alias(f"more_{name}") for name in columns))
        active = active.where(F.col("depth") >= 2 * step).join(further, ["above", "depth"]).join(added, ["conv_id", "depth"], "left")
        active = active.select("conv_id", "depth", F.col("further").alias("above"), *((F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in columns))
        active = tables.write_table(active, tables.new_location(nodes.sparkSession, "trie", "active"))
        step *= 2
    return sums.groupBy("conv_id", "depth").agg(*(F.sum(name).alias(name) for name in columns))


def list_digests(ends: DataFrame) -> DataFrame:
    """For each node of ``ends`` (conv_id, node), the SHA-256 of its conv_ids in ascending order, joined by commas.

    The lists are sorted and joined piece by piece in many tasks; a digest then
    takes in one piece after the other, so that no list is held whole.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [at for at in range(len(nodes)) if at == 0 or nodes[at] != nodes[at - 1]]
            lists = zip(starts, [*starts[1:], len(nodes)], strict=False)
            pieces = [(a, min(a + LISTED, end)) for start, end in lists for a in range(start, end, LISTED)]
            yield pa.RecordBatch.from_pydict(
                {
                    "node": pa.array([nodes[a] for a, _ in pieces], pa.string()), "first": pa.array([ids[a] for a, _ in pieces], pa.int64()),
                    "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in pieces], pa.string()),
                }
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids"), strict=True):
                if node == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if current else []
                    current, state = node, hashlib.sha256()
                state.update(ids.as_py().encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()), "digest": pa.array([d for _, d in done], pa.string())})
        if current:
            yield pa.RecordBatch.from_pydict({"node": [current], "digest": [state.hexdigest()]})

    pieces = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(join, "node string, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node string, digest string")
