"""Exact top-k search by inner product with M-trees.

The rows are indexed in trees of pages. An entry of a page stands for a ball: a
vector, the radius that covers everything below it, and its distance from the
page's own vector. A query opens the nearest balls first. By the triangle
inequality the stored distances rule out most entries before any distance is
computed. One more coordinate makes all indexed vectors equally long, so the
nearest vectors are those with the greatest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAGE = 64
# Vectors per tree, and queries sent to every task at once.
TREE = 50_000
QUERIES = 4_000
SLACK = 1e-6


class MTree:
    """A tree over integer vectors; `extra` is the coordinate that evens out their lengths."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        square = (vectors.astype(float) ** 2).sum(axis=1)
        self.longest = float(square.max())
        self.points = np.column_stack([vectors, np.sqrt(self.longest - square)])
        self.pages: list[tuple[bool, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.root = self._page(np.arange(len(ids)), self.points[0])

    def _page(self, rows: np.ndarray, parent: np.ndarray) -> int:
        """Store the page for these rows: kind, vectors, parent distances, radii, and rows or child pages."""
        if len(rows) <= PAGE:
            centres, radii, below, leaf = rows, np.zeros(len(rows)), rows, True
        else:
            centres = rows[np.linspace(0, len(rows) - 1, min(PAGE, len(rows) // PAGE + 2)).astype(int)]
            points = self.points[rows]
            distance = np.stack([np.linalg.norm(points - self.points[c], axis=1) for c in centres])
            nearest = distance.argmin(axis=0)
            if np.bincount(nearest).max() > 0.9 * len(rows):  # copies: deal them out evenly instead
                nearest = np.arange(len(rows)) * len(centres) // len(rows)
            used = np.unique(nearest)
            centres, leaf = centres[used], False
            radii = np.array([distance[u, nearest == u].max() for u in used])
            below = np.array([self._page(rows[nearest == u], self.points[c]) for u, c in zip(used, centres)])
        points = self.points[centres]
        self.pages.append((leaf, points, np.linalg.norm(points - parent, axis=1), radii, below))
        return len(self.pages) - 1

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k greatest inner products as (score, id), ties to the smaller id, without the query's own row."""
        point = np.append(query.astype(float), 0.0)
        found: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        reach = np.inf
        start = float(np.linalg.norm(point - self.points[0]))
        queue = [(0.0, self.root, start)]
        while queue:
            nearest, page, own = heapq.heappop(queue)
            if nearest > reach:
                break
            leaf, points, from_parent, radii, below = self.pages[page]
            near = np.flatnonzero(np.abs(own - from_parent) - radii <= reach)
            if leaf:
                rows = below[near]
                for score, row in zip((self.vectors[rows] @ query).tolist(), self.ids[rows].tolist()):
                    if row != query_id:
                        (heapq.heappush if len(found) < k else heapq.heappushpop)(found, (score, -row))
                if len(found) == k:
                    reach = np.sqrt(max(point @ point + self.longest - 2 * found[0][0], 0)) + SLACK
                continue
            distance = np.linalg.norm(points[near] - point, axis=1)
            for d, r, child in zip(distance.tolist(), radii[near].tolist(), below[near].tolist()):
                if d - r <= reach:
                    heapq.heappush(queue, (max(d - r - SLACK, 0.0), child, d))
        return [(score, -row) for score, row in found]


def _search(queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """Search the trees of each task's rows; queries by their number of dimensions."""

    def answers(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        size = table["size"].to_numpy()
        for dimensions, (query_ids, vectors) in queries.items():
            own = table.filter(pa.array(size == dimensions))
            if not len(own):
                continue
            flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in own["vector"].chunks])
            tree = MTree(own["id"].to_numpy(), flat.reshape(-1, dimensions))
            hits = [(q, row, score) for q, v in zip(query_ids.tolist(), vectors) for score, row in tree.search(q, v, k)]
            if hits:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*hits)], names=["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            held.append(batch)
            total += len(batch)
            if total >= TREE:
                yield from answers(held)
                held, total = [], 0
        if total:
            yield from answers(held)

    return run


def top_k(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The `k` rows of `rows` with the greatest inner product for each query row.

    Components count as floor(1024 * x), so scores are exact integers. Columns:
    `query_id`, `rank` (from 1), `id_col`, `score`; ties go to the smaller id. A
    query never finds its own id. Vectors that are null, empty, or hold a null or
    non-finite component take no part; vectors of different lengths don't meet.
    Query rows that repeat an id are asked once, with the first of their vectors in
    order; repeated rows to be found each count. Without any usable row or query the
    result is empty. Other columns are ignored.
    Queries are sent to the tasks in blocks of `QUERIES`.
    """

    def whole(df: DataFrame) -> DataFrame:
        doubles = F.col(vector_col).cast("array<double>")
        finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where((F.size(vector_col) > 0) & finite & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(doubles, lambda x: F.floor(x * 1024)).alias("vector"),
            F.size(vector_col).alias("size"),
        )

    asked, index = whole(queries).groupBy("id").agg(F.min("vector").alias("vector")), whole(rows)
    asked = asked.withColumn("size", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERIES))
    found = None
    for i in range(blocks):
        own: dict[int, list] = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).collect():
            own.setdefault(row["size"], []).append((row["id"], row["vector"]))
        block = {n: (np.array([i for i, _ in x]), np.array([v for _, v in x], np.int64)) for n, x in own.items()}
        hits = index.mapInArrow(_search(block, k), "query_id long, id long, score long")
        found = hits if found is None else found.union(hits)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
