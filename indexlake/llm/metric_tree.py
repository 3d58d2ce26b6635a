"""Exact search for the highest inner products, with M-trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlake.llm.tables import written

# Vectors in one tree, about, in one of its pages, and pages below one upper node.
TREE_VECTORS = 8_192
PAGE_VECTORS = 128
FAN_OUT = 16
# Queries that are searched together in one tree.
QUERY_BLOCK = 2_048
# Each wave searches this many times the trees of all waves before it.
WAVE_GROWTH = 64
# Distances are rounded; bounds are widened by this share of the longest vector.
SLACK = 1e-6


def scaled_vector(vector: Column, scale: int = 64) -> Column:
    """Whole components ``floor(scale * x)``; NULL if any component is missing or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


@dataclass(frozen=True)
class Node:
    """A page or an upper node: where its routing object lies, how far its entries reach, and what is below."""

    centre: np.ndarray
    radius: float
    to_parent: float
    children: list[Node] | None
    entries: slice | None


class MetricTree:
    """M-tree over vectors that were lengthened by one component so that all have the same norm.

    The nearest neighbours of a query in that space are those with the highest
    inner product. Each node stores its covering radius and its distance to its
    parent, each entry its distance to its page's routing object. By the triangle
    inequality these rule out nodes and entries before any distance is computed.
    """

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        squares = (vectors**2).sum(1)
        self.norm = float(squares.max())
        points = np.column_stack([vectors, np.sqrt(self.norm - squares)])
        self.order: list[np.ndarray] = []
        self.distances: list[np.ndarray] = []
        self.count = 0
        centre = points.mean(0)
        self.root = self._node(points, np.arange(len(points)), centre, centre)
        order = np.concatenate(self.order)
        self.keys, self.vectors = keys[order], vectors[order]
        self.to_page = np.concatenate(self.distances)
        del self.order, self.distances

    def _node(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray, parent: np.ndarray) -> Node:
        away = np.linalg.norm(points[rows] - centre, axis=1)
        to_parent = float(np.linalg.norm(centre - parent))
        if len(rows) <= PAGE_VECTORS:
            nearest = np.argsort(away, kind="stable")
            self.order.append(rows[nearest])
            self.distances.append(away[nearest])
            entries = slice(self.count, self.count + len(rows))
            self.count += len(rows)
            return Node(centre, float(away.max()), to_parent, None, entries)
        # Rows spread over the distances become routing objects; equal points are dealt out evenly.
        wanted = min(FAN_OUT, -(-len(rows) // PAGE_VECTORS))
        picked = points[rows[np.argsort(away, kind="stable")[:: -(-len(rows) // wanted)]]]
        nearest = (-2 * points[rows] @ picked.T + (picked**2).sum(1)).argmin(1)
        groups = [rows[nearest == i] for i in range(len(picked))]
        if max(map(len, groups)) > 0.9 * len(rows):
            groups = np.array_split(rows, wanted)
            picked = [points[group].mean(0) for group in groups]
        children = [self._node(points, group, at, centre) for group, at in zip(groups, picked) if len(group)]
        return Node(centre, float(away.max()), to_parent, children, None)

    def _away(self, queries: np.ndarray, squares: np.ndarray, node: Node) -> np.ndarray:
        return np.sqrt(np.maximum(0, squares + node.centre @ node.centre - 2 * queries @ node.centre[:-1]))

    def search(self, keys: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query number, key and score of each query's ``k`` highest inner products of at least ``least``.

        The node that may hold the nearest entry to any query is opened first,
        for all queries that it can still matter to. Ties go to smaller keys.
        """
        squares, least = (queries**2).sum(1), least.copy()
        slack = SLACK * (1 + self.norm + squares.max()) ** 0.5
        far = np.sqrt(np.maximum(0, squares + self.norm - 2 * least)) + slack
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, int), np.zeros(0, self.keys.dtype), np.zeros(0))]

        def keep_best() -> None:
            number, key, score = map(np.concatenate, zip(*found))
            order = np.lexsort((key, -score, number))
            rank = np.arange(len(order)) - np.searchsorted(number[order], number[order])
            last = order[rank == k - 1]
            least[number[last]] = score[last]
            far[number[last]] = np.sqrt(np.maximum(0, squares[number[last]] + self.norm - 2 * score[last])) + slack
            order = order[rank < k]
            found[:] = [(number[order], key[order], score[order])]

        pushed = held = 0
        queue = [(0.0, 0, self.root, np.arange(len(queries)), self._away(queries, squares, self.root))]
        while queue:
            _, _, node, rows, away = heapq.heappop(queue)
            near = away - node.radius <= far[rows]
            rows, away = rows[near], away[near]
            if not len(rows):
                continue
            for child in node.children or []:
                own = rows[np.abs(away - child.to_parent) - child.radius <= far[rows]]
                distance = self._away(queries[own], squares[own], child)
                near = distance - child.radius <= far[own]
                if near.any():
                    pushed += 1
                    heapq.heappush(queue, (float((distance - child.radius)[near].min()), pushed, child, own[near], distance[near]))
            if node.children:
                continue
            # Entries lie by their distance to the routing object.
            span = self.to_page[node.entries]
            start = node.entries.start + span.searchsorted((away - far[rows]).min())
            stop = node.entries.start + span.searchsorted((away + far[rows]).max(), "right")
            scores = queries[rows] @ self.vectors[start:stop].T
            row, entry = np.nonzero((scores >= least[rows, None]) & (self.keys[start:stop] != keys[rows, None]))
            found.append((rows[row], self.keys[start:stop][entry], scores[row, entry]))
            held += len(row)
            if held > 4 * k * len(queries):
                keep_best()
                held = 0
        keep_best()
        return found[0]


FOUND_SCHEMA = "query_id long, vec_id long, score long"


def _search_trees(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search queries in the trees that they name. Both inputs have ``length, tree, slice, key, vector``, queries also ``least``.

    Vectors come before queries, so a task holds one tree and one block of queries.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, parts, tree, asked = None, [], None, []

        def answer() -> pd.DataFrame:
            rows = pd.concat(asked)
            keys, least = rows["key"].to_numpy(np.int64), rows["least"].fillna(-np.inf).to_numpy(float)
            number, key, score = tree.search(keys, np.stack(rows["vector"]).astype(float), least, k)
            asked.clear()
            return pd.DataFrame({"query_id": keys[number], "vec_id": key, "score": score.astype(np.int64)})

        for batch in batches:
            for own, rows in batch.groupby(["length", "tree", "slice", "asks"], sort=True):
                if own[:3] != place:
                    if asked:
                        yield answer()
                    place, parts, tree = own[:3], [], None
                if not own[3]:
                    parts.append((rows["key"].to_numpy(np.int64), np.stack(rows["vector"]).astype(float)))
                elif parts or tree:
                    tree = tree or MetricTree(*map(np.concatenate, zip(*parts)))
                    parts = []
                    asked.append(rows)
                    if sum(map(len, asked)) >= QUERY_BLOCK:
                        yield answer()
        if asked:
            yield answer()

    both = vectors.withColumns({"asks": F.lit(False), "least": F.lit(None).cast("long")})
    both = both.unionByName(queries.withColumn("asks", F.lit(True)))
    place = ["length", "tree", "slice"]
    return both.repartition(*place).sortWithinPartitions(*place, "asks").mapInPandas(search, FOUND_SCHEMA)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query.

    Both inputs have ``key`` and ``vector`` (whole numbers). The vectors are
    dealt to trees. A first tree gives every query a score to beat, and later
    waves of trees return only what reaches the best scores so far. A vector is
    no candidate for its own key, nor for queries of another length. Of equal
    vectors only the smallest keys can be among the best; the others are set
    aside first. Rows with a NULL key or vector take no part. Of several queries
    with one key the one with the greatest vector is asked. Repeated rows are
    candidates each, and an empty table gives no rows.
    """
    usable = lambda df: df.where("key IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0").select("key", "vector")
    same = Window.partitionBy("vector").orderBy("key")
    vectors = usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    vectors = vectors.select("key", "vector", F.size("vector").alias("length"))
    queries = usable(queries).groupBy("key").agg(F.max("vector").alias("vector")).withColumn("length", F.size("vector"))
    vectors, queries = written(vectors, "vectors"), written(queries, "queries")
    trees = -(-vectors.count() // TREE_VECTORS) or 1
    slices = -(-queries.count() // QUERY_BLOCK) or 1
    vectors = vectors.withColumn("tree", F.pmod(F.xxhash64("vector", "key"), F.lit(trees)))
    queries = queries.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked, start, end = None, 0, 1
    while start < trees:
        wave = vectors.where(F.col("tree").between(start, end - 1))
        wave = wave.withColumn("slice", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")))
        asked = queries.withColumn("tree", F.explode(F.expr(f"sequence({start}L, {min(end, trees) - 1}L)")))
        if ranked is None:
            asked = asked.withColumn("least", F.lit(None).cast("long"))
        else:
            last = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("key"), F.col("score").alias("least"))
            asked = asked.join(last, "key", "left")
        found = _search_trees(wave, asked, k)
        found = found if ranked is None else found.unionByName(ranked.drop("rank"))
        ranked = written(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "nearest")
        start, end = end, end * WAVE_GROWTH
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth embedding of the folder, among all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = rows.select(F.col("vec_id").alias("key"), scaled_vector(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, rows.where("key % 20 = 0"))
