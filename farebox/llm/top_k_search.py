"""Exact search for the highest inner products with two cover trees.

Queries and candidates are both indexed by cover trees: a node's points lie within its
radius of its centre, and its children's centres are more than half that radius apart. Two
nodes, one of each tree, are searched together. The product of their centres and their radii
bounds every product between them; if that is below the worst k-th score found so far in the
query group, the whole pair is skipped.

Spark deals candidates into shards and queries into blocks of bounded size, searches each
pair of them in a task, and merges the best of all shards.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 14
BLOCK_ROWS = 1 << 12
LEAF_ROWS = 256
#: Scores worked out at a time.
_TILE = 1024


@dataclass
class Node:
    center: np.ndarray
    radius: float
    #: Ascending places of the points that lie under this node.
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Index the points; those that don't cluster at a level stay together in a leaf."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    center = own[0]
    nearest = np.sqrt(((own - center) ** 2).sum(1))
    node = Node(center, float(nearest.max()), rows)
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    owner, centers = np.zeros(len(rows), np.int64), 1
    while nearest.max() > node.radius / 2:
        if centers * LEAF_ROWS > 8 * len(rows):
            return node
        distance = np.sqrt(((own - own[int(nearest.argmax())]) ** 2).sum(1))
        closer = distance < nearest
        owner[closer], nearest[closer] = centers, distance[closer]
        centers += 1
    node.children = [cover_tree(points, rows[owner == i]) for i in range(centers)]
    return node


class Search:
    """The k best candidates of each query, by score and then by place."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int):
        """`own` is each query's place among the candidates, or -1."""
        self.queries, self.candidates, self.own, self.k = queries, candidates, own, k
        self.worst = np.full(len(queries), -np.inf)
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries]

    def run(self) -> None:
        if len(self.queries) and len(self.candidates):
            self._pair(cover_tree(self.queries), cover_tree(self.candidates))

    def _bound(self, q: Node, c: Node) -> float:
        reach = np.linalg.norm(q.center) * c.radius + np.linalg.norm(c.center) * q.radius + q.radius * c.radius
        # A little more, for rounding.
        return float(q.center @ c.center + reach) * 1.0 + 1e-9 * (1 + abs(reach)) + 1e-6

    def _pair(self, q: Node, c: Node) -> None:
        if self._bound(q, c) < self.worst[q.rows].min():
            return
        if not q.children and not c.children:
            for i in range(0, len(q.rows), _TILE):
                for j in range(0, len(c.rows), _TILE):
                    self._score(q.rows[i : i + _TILE], c.rows[j : j + _TILE])
            return
        # The wider node is opened first; its most promising child is searched first.
        open_query = q.children and (not c.children or q.radius > c.radius)
        pairs = [(x, c) for x in q.children] if open_query else [(q, x) for x in c.children]
        for pair in sorted(pairs, key=lambda pair: -self._bound(*pair)):
            self._pair(*pair)

    def _score(self, q: np.ndarray, c: np.ndarray) -> None:
        scores = self.queries[q] @ self.candidates[c].T
        good = scores >= self.worst[q][:, None]
        good &= self.own[q][:, None] != c[None, :]
        for i in np.flatnonzero(good.any(1)).tolist():
            old_scores, old_places = self.found[q[i]]
            new = good[i]
            values, places = np.concatenate([old_scores, scores[i, new]]), np.concatenate([old_places, c[new]])
            best = np.lexsort((places, -values))[: self.k]
            self.found[q[i]] = values[best], places[best]
            if len(best) == self.k:
                self.worst[q[i]] = values[best[-1]]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which add nothing to a product."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors.to_pylist()):
        out[i, : len(vector)] = vector
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """The k highest inner products of every query with all other rows.

    `vectors` has `vec_id` and `embedding`. Components are first turned into the whole
    numbers floor(scale * x), so scores are exact as long as they stay below 2**53. Returns
    `query_id`, `rank` (from 1), `vec_id` and `score`; ties go to the smaller `vec_id`. A
    vector that is null or holds a null or non-finite component takes no part. With fewer
    than k other rows, all are returned. Other columns are ignored.
    """
    x = F.col("embedding")
    usable = F.coalesce(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)), F.lit(False))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(usable & F.col("vec_id").isNotNull())
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n // SHARD_ROWS) or 1, -(-n_queries // BLOCK_ROWS) or 1
    place = F.xxhash64("vec_id")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("vec_id", whole, F.pmod(place, F.lit(shards)).cast("int").alias("shard"), each(blocks).alias("block"))
    queries = rows.where("is_query").select("vec_id", whole, F.pmod(place, F.lit(blocks)).cast("int").alias("block"), each(shards).alias("shard"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates, queries = candidates.sort_by("vec_id"), queries.sort_by("vec_id")
        ids, query_ids = (t["vec_id"].to_numpy().astype(np.int64) for t in (candidates, queries))
        width = max([len(v) for t in (queries, candidates) for v in t["vector"].to_pylist()], default=0)
        at = np.minimum(np.searchsorted(ids, query_ids), max(len(ids) - 1, 0))
        own = np.where(ids[at] == query_ids, at, -1) if len(ids) else np.full(len(query_ids), -1)
        found = Search(_matrix(queries["vector"], width), _matrix(candidates["vector"], width), own, k)
        found.run()
        counts = [len(places) for _, places in found.found]
        places = np.concatenate([p for _, p in found.found] or [np.zeros(0, np.int64)])
        scores = np.concatenate([s for s, _ in found.found] or [np.zeros(0)])
        return pa.table({"query_id": np.repeat(query_ids, counts), "vec_id": ids[places], "score": scores.astype(np.int64)})

    keys = ("shard", "block")
    partial = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
