"""Exact search for the largest inner products with two cover trees.

Queries and data are both indexed.  A node of a cover tree is a centre with
the radius that covers its points, which bounds every inner product between
two nodes.  A pair of nodes is skipped when its bound can't reach the worst
k-th score that any query below the first node has so far.

Data and queries are dealt into groups that fit a task, and every group of
queries meets every group of data in one task.  There both are searched in
blocks, each query keeping its best scores from block to block, and the best of
all groups are merged per query.  Groups are large, so that a vector is sent to
few tasks however many there are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_BLOCK = 4096
QUERY_BLOCK = 2048
# Vectors of either kind that one task holds at most, about.
GROUP = 131_072
LEAF = 48
# Below any score, for places that no candidate has filled yet.
NOTHING = np.iinfo(np.int64).min


class CoverTree:
    """A cover tree over the rows of ``points``: centres, covering radii, and points in the leaves."""

    def __init__(self, points: np.ndarray):
        self.points, self.squares = points, np.einsum("ij,ij->i", points, points)
        self.rows, self.centres, self.radii, self.children = [], [], [], []
        if len(points):
            self._add(np.arange(len(points)), points[0])
        self.centres = np.array(self.centres).reshape(len(self.rows), -1)
        self.radii = np.array(self.radii)
        self.norms = np.linalg.norm(self.centres, axis=1)

    def _add(self, rows: np.ndarray, centre: np.ndarray) -> int:
        node = len(self.rows)
        points, squares = self.points[rows], self.squares[rows]

        def distances_to(place: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squares - 2 * (points @ place) + place @ place, 0))

        distances = np.linalg.norm(points - centre, axis=1)
        radius = float(distances.max())
        self.rows.append(rows)
        self.centres.append(centre)
        self.radii.append(radius)
        self.children.append(())
        if len(rows) > LEAF and radius > 0:
            # Farthest points become centres until each point is within half the radius of one,
            # or until there are enough for leaves of a good size; radii are measured either way.
            nearest, owner, centres = distances, np.zeros(len(rows), int), [centre]
            while len(centres) < 2 or nearest.max() > radius / 2 and len(centres) < 2 * len(rows) // LEAF:
                farthest = nearest.argmax()
                new = points[farthest]
                to_new = distances_to(new)
                to_new[farthest] = -1.0
                owner[to_new < nearest] = len(centres)
                nearest = np.minimum(nearest, to_new)
                centres.append(new)
            order = np.argsort(owner, kind="stable")
            starts = np.searchsorted(owner[order], np.arange(len(centres) + 1))
            groups = [(rows[order[a:b]], c) for a, b, c in zip(starts, starts[1:], centres) if b > a]
            small = [group for group in groups if len(group[0]) < LEAF // 4]
            if len(small) > 1:
                # Scattered points share nodes, so that the tree doesn't fall apart into single points.
                groups = [group for group in groups if len(group[0]) >= LEAF // 4]
                scattered = np.concatenate([group[0] for group in small])
                parts = [scattered[at : at + LEAF] for at in range(0, len(scattered), LEAF)]
                groups += [(part, self.points[part].mean(axis=0)) for part in parts]
            self.children[node] = tuple(self._add(*group) for group in groups)
        return node


def dual_tree_search(queries, query_ids, points, point_ids, k: int, found=None, query_tree: CoverTree | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best points of each query, ties to the smaller id.

    A point with the query's own id is left out.  Unfilled places hold
    ``NOTHING``.  Rows are whole numbers, so scores are exact.  ``found``, the
    result for other points, is brought up to date in place.
    """
    best, best_ids = found or (np.full((len(queries), k), NOTHING), np.zeros((len(queries), k), np.int64))
    if not len(queries) or not len(points):
        return best, best_ids
    query_tree, tree = query_tree or CoverTree(queries.astype(float)), CoverTree(points.astype(float))
    # Sums of products below 2**24 are exact as floats and those below 2**53 as doubles, which multiply much faster.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0)) * queries.shape[1]
    number = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    exact_queries, exact_points = queries.astype(number), points.astype(number)

    def compare(query_rows: np.ndarray, rows: np.ndarray) -> None:
        scores = (exact_queries[query_rows] @ exact_points[rows].T).astype(np.int64)
        ids = point_ids[rows]
        scores[query_ids[query_rows][:, None] == ids] = NOTHING
        better = scores.max(axis=1) >= best[query_rows, -1]
        query_rows, scores = query_rows[better], scores[better]
        scores = np.hstack([best[query_rows], scores])
        ids = np.hstack([best_ids[query_rows], np.broadcast_to(ids, (len(query_rows), len(ids)))])
        order = np.lexsort((ids, -np.maximum(scores, NOTHING + 1)))[:, :k]
        best[query_rows] = np.take_along_axis(scores, order, 1)
        best_ids[query_rows] = np.take_along_axis(ids, order, 1)

    def bounds(query_nodes, nodes) -> np.ndarray:
        """Upper bounds of the inner products between two nodes, with room for rounding."""
        q_radius, radius = query_tree.radii[query_nodes], tree.radii[nodes]
        q_norm, norm = query_tree.norms[query_nodes], tree.norms[nodes]
        centres = query_tree.centres[query_nodes] @ tree.centres[nodes].T
        spread = q_radius * norm + radius * q_norm + q_radius * radius
        return centres + spread + 0.5 + 1e-9 * (np.abs(centres) + spread)

    waiting = [(np.inf, 0, 0)]
    while waiting:
        bound, query_node, node = waiting.pop()
        if bound < best[query_tree.rows[query_node], -1].min():
            continue
        query_children, children = query_tree.children[query_node], tree.children[node]
        if not query_children and not children:
            compare(query_tree.rows[query_node], tree.rows[node])
        elif children and (not query_children or tree.radii[node] >= query_tree.radii[query_node]):
            found = bounds(query_node, list(children))
            waiting += [(found[at], query_node, children[at]) for at in np.argsort(found)]
        else:
            waiting += [(float(bounds(child, node)), child, node) for child in query_children]
    return best, best_ids


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _dealt(rows: DataFrame, number: int, name: str, others: int, other: str) -> DataFrame:
    """Rows dealt by hash into ``number`` groups, once for each group of the other kind."""
    own = F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias(name)
    return rows.select("id", "vector", own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def top_k(data: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each row of ``queries``.

    Both have id and vector (array of whole numbers, as ``whole_numbers``
    makes them).  Returns query_id, rank (from 1), id and score; ties go to
    the smaller id, and fewer rows come back where there are fewer candidates.
    A row of ``data`` with the query's own id is no candidate.  Null ids and
    vectors take no part; shorter vectors count as filled up with zeros;
    repeated rows are dropped; empty tables give an empty result.
    """
    spark = data.sparkSession
    data = data.select("id", "vector").dropna().dropDuplicates(["id", "vector"])
    queries = queries.select("id", "vector").dropna().dropDuplicates(["id", "vector"])
    sizes = [rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for rows in (data, queries)]
    width = max(1, sizes[0][1], sizes[1][1])
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Enough groups for all tasks as long as each fills a block.
    data_groups = max(1, -(-sizes[0][0] // GROUP), min(tasks, -(-sizes[0][0] // DATA_BLOCK)))
    query_groups = max(1, -(-sizes[1][0] // GROUP))
    keys = ["data", "query"]
    dealt = _dealt(data.withColumn("vector", padded), data_groups, "data", query_groups, "query").groupBy(*keys)
    asked = _dealt(queries.withColumn("vector", padded), query_groups, "query", data_groups, "data").groupBy(*keys)

    def blocks(group: pa.Table, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(group), size):
            block = group.slice(at, size).combine_chunks()
            vectors = block.column("vector").combine_chunks()
            yield block.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(-1, width)

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        waiting = []
        for query_ids, vectors in blocks(asked, QUERY_BLOCK):
            nothing = np.full((len(vectors), k), NOTHING), np.zeros((len(vectors), k), np.int64)
            waiting.append((vectors, query_ids, nothing, CoverTree(vectors.astype(float))))
        for ids, block in blocks(points, DATA_BLOCK) if waiting else ():
            for vectors, query_ids, found, tree in waiting:
                dual_tree_search(vectors, query_ids, block, ids, k, found, tree)
        columns = {"query_id": [], "id": [], "score": []}
        for _, query_ids, (scores, found), _ in waiting:
            filled = scores != NOTHING
            for name, values in zip(columns, (np.broadcast_to(query_ids[:, None], scores.shape), found, scores), strict=True):
                columns[name].append(values[filled])
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *values]) for name, values in columns.items()})

    found = dealt.cogroup(asked).applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
