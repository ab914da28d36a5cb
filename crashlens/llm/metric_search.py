"""Exact top-k search by inner product with M-trees.

Each task keeps its vectors in an M-tree. A node is a page of entries around a
centre; it knows each entry's distance from the centre and, for child nodes, a
covering radius. For a query q, no vector x within r of c can have an inner product
above q.c + |q| r. Nodes are visited in order of that bound, and the stored
distances rule entries out before any product with them is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import read_table

PAGE = 64
TREE_VECTORS = 1 << 16
QUERY_BLOCK = 1 << 14


class Node(NamedTuple):
    """A page: entries (children's centres or vectors), their distance from its own centre, and radii."""

    points: np.ndarray
    from_centre: np.ndarray
    radii: np.ndarray
    children: list[Node] | None
    rows: np.ndarray | None


def build_tree(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
    """The M-tree of ``vectors`` below a page around ``centre``; ``rows`` are their numbers."""
    distance = np.linalg.norm(vectors - centre, axis=1)
    if len(vectors) <= PAGE:
        return Node(vectors, distance, np.zeros(len(vectors)), None, rows)
    seeds = vectors[np.linspace(0, len(vectors) - 1, min(PAGE, len(vectors) // PAGE + 2)).astype(int)]
    nearest = np.argmin((seeds**2).sum(1) - 2 * vectors @ seeds.T, axis=1)
    groups = [g for g in (np.flatnonzero(nearest == i) for i in range(len(seeds))) if len(g)]
    if len(groups) == 1:  # seeds that do not tell the vectors apart
        groups = np.array_split(groups[0], 2)
    centres = np.array([vectors[g].mean(0) for g in groups])
    radii = np.array([np.linalg.norm(vectors[g] - c, axis=1).max() for g, c in zip(groups, centres)])
    children = [build_tree(vectors[g], rows[g], c) for g, c in zip(groups, centres)]
    return Node(centres, np.linalg.norm(centres - centre, axis=1), radii, children, None)


class Best:
    """The k best (score, smaller id first) candidates of a query so far.

    What looks like the query's own row is kept apart. Only all tasks together know whether it
    is, or a copy of it.
    """

    def __init__(self, k: int, floor: float, own: tuple[int, int]):
        self.k, self.floor, self.found, self.own, self.alike = k, floor, [], own, []

    def add(self, scores: np.ndarray, ids: list[list[int]]) -> None:
        new = [(-int(s), i) for s, same in zip(scores, ids) for i in same]
        if self.own in new:
            self.alike = (self.alike + [m for m in new if m == self.own])[:self.k + 1]
            new = [m for m in new if m != self.own]
        self.found = heapq.nsmallest(self.k, self.found + new)
        if len(self.found) == self.k:
            self.floor = max(self.floor, -self.found[-1][0])


def search(tree: Node, centre: np.ndarray, ids: list[list[int]], query: np.ndarray, best: Best) -> None:
    """Adds the tree's best candidates for ``query``, best bounds first."""
    length = float(np.sqrt(query @ query))
    slack = 1e-9 * (1 + length) * (1 + float(np.abs(centre).max(initial=0)))  # for rounding in the distances
    queue = [(-np.inf, 0, float(query @ centre), tree)]
    pushed = 0
    while queue:
        bound, _, product, node = heapq.heappop(queue)
        if -bound < best.floor:
            return
        # The triangle inequality over the page's centre, before any product is computed.
        near = np.flatnonzero(product + length * (node.from_centre + node.radii) * (1 + 1e-9) + slack >= best.floor)
        if not len(near):
            continue
        products = node.points[near] @ query
        if node.children is None:
            good = products >= best.floor
            if good.any():
                best.add(products[good], [ids[r] for r in node.rows[near[good]]])
            continue
        bounds = products + length * node.radii[near] * (1 + 1e-9) + slack
        for i, value, upper in zip(near, products, bounds):
            if upper >= best.floor:
                pushed += 1
                heapq.heappush(queue, (-upper, pushed, float(value), node.children[i]))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(column), -1)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best matches (query_id, rank, vec_id, score) of every query among all vectors.

    Both tables hold vec_id and embedding. Components count as floor(scale * x), and
    the score is their inner product, exact as long as it stays below 2^53. Equal
    scores go to the smaller vec_id. A query doesn't match its own row, if the table has
    it: one with the same id and vector. Repeated ids are rows of their own, as queries and as
    matches. Vectors of another length don't match. Unusable vectors (null, empty, or with a null or non-finite
    component) and null ids take no part. Queries go to the tasks in blocks of at most
    QUERY_BLOCK, each searched in all vectors; a task holds TREE_VECTORS vectors.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries = queries.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    blocks = max(-(-queries.count() * 5 // 4 // QUERY_BLOCK), 1)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    some = vectors.limit(1_000).toArrow()
    found = reduce(DataFrame.union, (
        _block_matches(vectors, queries.filter(part == b), some, k, scale).withColumn("block", F.lit(b)) for b in range(blocks)))
    # Of the rows that equal a query, one is its own.
    query = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("place", F.row_number().over(query)).filter(F.col("place") <= k + 1)
    own = F.min(F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own_score")), F.col("place")))
    best = best.withColumn("own", F.coalesce(own.over(Window.partitionBy("block", "query")), F.lit(k + 2))).filter("place != own")
    ranked = best.withColumn("rank", F.col("place") - (F.col("place") > F.col("own")).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _block_matches(vectors: DataFrame, queries: DataFrame, some: pa.Table, k: int, scale: int) -> DataFrame:
    """Each task's k best matches for one block of queries; ``some`` are rows of ``vectors``."""
    rows = queries.toArrow()
    some_sizes = np.array([len(v) for v in some["embedding"]], int)
    by_size: dict[int, tuple[list[int], np.ndarray, np.ndarray]] = {}
    sizes = np.array([len(v) for v in rows["embedding"]], int)
    for size in np.unique(sizes):
        part = rows.filter(pa.array(sizes == size)).combine_chunks()
        ids, matrix = part["vec_id"].to_pylist(), _matrix(part["embedding"].combine_chunks(), scale)
        # The k-th best score among some of the searched vectors is a first lower bound.
        floors = np.full(len(ids), -np.inf)
        others = some.filter(pa.array(some_sizes == size)).combine_chunks()
        if others.num_rows >= k:
            scores = matrix @ _matrix(others["embedding"].combine_chunks(), scale).T
            scores[np.equal.outer(np.array(ids), others["vec_id"].to_numpy())] = -np.inf
            floors = np.partition(scores, -k, axis=1)[:, -k]
        by_size[int(size)] = ids, matrix, floors
    sent = vectors.sparkSession.sparkContext.broadcast(by_size)
    schema = pa.schema([(name, pa.int64()) for name in ("query", "query_id", "own_score", "vec_id", "score")])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            if held >= TREE_VECTORS:
                yield pa.Table.from_batches(waiting)
                waiting, held = [], 0
        if held:
            yield pa.Table.from_batches(waiting)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: [Best(k, floor, (-int(query @ query), own)) for own, query, floor in zip(*found)] for size, found in sent.value.items()}
        for table in groups(batches):
            table = table.combine_chunks()
            lengths = np.array([len(v) for v in table["embedding"]], int)
            for size, (ids, matrix, _) in sent.value.items():
                part = table.filter(pa.array(lengths == size)).sort_by("vec_id").combine_chunks()
                if not part.num_rows:
                    continue
                # Equal vectors are one entry, for which k + 1 ids are enough.
                points, place = np.unique(_matrix(part["embedding"].combine_chunks(), scale), axis=0, return_inverse=True)
                same: list[list[int]] = [[] for _ in points]
                for i, vec_id in zip(place.ravel(), part["vec_id"].to_pylist()):
                    if len(same[i]) <= k:
                        same[i].append(vec_id)
                centre = points.mean(0)
                tree = build_tree(points, np.arange(len(points)), centre)
                for query, top in zip(matrix, best[size]):
                    search(tree, centre, same, query, top)
        out, number = [], 0
        for tops in best.values():
            for top in tops:
                out += [(number, top.own[1], -top.own[0], i, -s) for s, i in top.found + top.alike]
                number += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], schema=schema)

    return vectors.mapInArrow(match, "query long, query_id long, own_score long, vec_id long, score long")


def build_top_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return top_matches(vectors, vectors.filter("vec_id % 50 = 0"))
