"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors gives an exact neighbour graph, which is cut
into equally large parts with few edges between them. A small neural network
learns to tell the part of a vector. It files every row of the table under its
likeliest part and sends each query to the several most probable parts, where
all vectors are compared exactly. How many parts a query visits is measured on
the sample, so that the wanted share of true neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.vectors import best, finite, hits, matrix, ranked, search_cells

#: Vectors of the sample that the partition is learned on.
SAMPLE_ROWS = 8192
PARTS = 16
#: Share of the sample's true neighbours that the visited parts must hold.
RECALL = 0.96
#: Vectors of one part that a task holds, on average.
CELL_ROWS = 16_384


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each vector, the k others with the largest inner products."""
    k = min(k, len(vectors) - 1)
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at : at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def halve(vectors: np.ndarray, graph: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Split a graph into two equal sides (0 and 1) with few edges between them.

    The start is a cut across the direction of greatest spread. Then the nodes
    that gain most by changing sides are swapped in pairs, which keeps the sides
    equal. Edges that lead out of the node set are -1.
    """
    centred = vectors - vectors.mean(axis=0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    side = np.zeros(len(vectors), np.int64)
    side[np.argsort(centred @ direction, kind="stable")[len(vectors) // 2 :]] = 1
    source, edge = np.nonzero(graph >= 0)
    target = graph[source, edge]
    for _ in range(rounds):
        cut = np.where(side[source] != side[target], 1.0, -1.0)
        gain = np.bincount(source, cut, len(side)) + np.bincount(target, cut, len(side))
        left, right = (np.flatnonzero(side == s) for s in (0, 1))
        left, right = left[np.argsort(-gain[left], kind="stable")], right[np.argsort(-gain[right], kind="stable")]
        n = min(len(left), len(right))
        better = np.flatnonzero(gain[left[:n]] + gain[right[:n]] <= 0)
        swaps = (better[0] if len(better) else n) // 2  # half, as neighbours would swap past each other
        if not swaps:
            break
        side[left[:swaps]], side[right[:swaps]] = 1, 0
    return side


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Equally large parts by halving again and again; ``parts`` is a power of two."""
    part = np.zeros(len(vectors), np.int64)
    size = 1
    while size < parts:
        for p in range(size):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                inside = np.full(len(vectors), -1)
                inside[rows] = np.arange(len(rows))
                part[rows] += size * halve(vectors[rows], inside[graph[rows]])
        size *= 2
    return part


@dataclass
class Router:
    """A network with one hidden layer from a vector to its part, and how many parts a query visits."""

    weights: list[np.ndarray]
    visits: int = 1

    @property
    def length(self) -> int:
        return len(self.weights[0])

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(vectors @ a + b, 0) @ c + d

    @classmethod
    def fit(cls, vectors: np.ndarray, parts: np.ndarray, classes: int, hidden: int = 96, epochs: int = 25) -> Router:
        """Train by stochastic gradient descent with momentum."""
        rng = np.random.default_rng(5)
        n = vectors.shape[1]
        weights = [rng.normal(0, (2 / n) ** 0.5, (n, hidden)), np.zeros(hidden), np.zeros((hidden, classes)), np.zeros(classes)]
        speed = [np.zeros_like(w) for w in weights]
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 128)):
                x = vectors[rows]
                h = np.maximum(x @ weights[0] + weights[1], 0)
                z = h @ weights[2] + weights[3]
                z = np.exp(z - z.max(axis=1, keepdims=True))
                error = z / z.sum(axis=1, keepdims=True)
                error[np.arange(len(rows)), parts[rows]] -= 1
                error /= len(rows)
                back = (error @ weights[2].T) * (h > 0)
                for w, v, g in zip(weights, speed, (x.T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0))):
                    v *= 0.9
                    v -= 0.5 * (1 - epoch / epochs) * g
                    w += v
        return cls(weights)


def learn_router(vectors: np.ndarray, neighbours: int, parts: int = PARTS, recall: float = RECALL) -> Router:
    """Partition the sample, train the router, and measure how many parts must be visited."""
    scale = np.sqrt((vectors**2).sum(axis=1).mean())
    vectors = vectors / scale
    graph = neighbour_graph(vectors, neighbours)
    router = Router.fit(vectors, balanced_parts(vectors, graph, parts), parts)
    scores = router.scores(vectors)
    home, turn = scores.argmax(axis=1), np.argsort(np.argsort(-scores, axis=1), axis=1)
    if graph.shape[1]:
        needed = turn[np.arange(len(vectors))[:, None], home[graph]] + 1
        router.visits = int(np.quantile(needed, recall, method="higher"))
    router.weights[0] = router.weights[0] / scale
    return router


def route(vectors: DataFrame, router: Router, visits: int, sizes: Sequence[int] = (0,) * PARTS, least: int = 0) -> DataFrame:
    """One row per vector and part among its ``visits`` most probable ones, in a column ``part``.

    Further parts follow until those visited hold ``least`` rows together, by
    the ``sizes`` of the parts, or none is left. Vectors of another length than
    the router's form a part for each length.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for length, rows in b.groupby(b["vector"].map(len)):
                if length == router.length:
                    order = np.argsort(-router.scores(matrix(rows["vector"])), axis=1, kind="stable")
                    held = np.cumsum(np.array(sizes)[order], axis=1)
                    turns = np.maximum(visits, (held < least).sum(axis=1) + 1)
                    rows = rows.assign(part=[o[:n] for o, n in zip(order, turns)]).explode("part")
                else:
                    rows = rows.assign(part=-length)
                yield rows.astype({"part": int})

    return vectors.mapInPandas(run, "vec_id long, vector array<double>, part int")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors found with the largest inner products for each query, its own id left out.

    Both sides have vec_id and vector (array of doubles). Returns query_id,
    rank, vec_id and score (the exact inner product), ties to the smaller
    vec_id. Only where fewer than k other vectors of its length exist does a
    query get fewer. Ids tell vectors apart.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(23)), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    if sample.empty:
        return queries.selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score").filter("false")
    length = sample.map(len).mode()[0]
    router = learn_router(matrix(sample[sample.map(len) == length]), k)
    filed = route(vectors, router, 1).checkpoint()
    sizes = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    shards = F.create_map(*[F.lit(x) for part, n in sizes.items() for x in (part, -(-n // CELL_ROWS))])[F.col("part")]
    filed = filed.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(29)), shards).cast("int"))
    # One row more than k, as a query may meet itself.
    asked = route(queries, router, router.visits, [sizes.get(p, 0) for p in range(PARTS)], k + 1).filter(shards.isNotNull())
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), (shards - 1).cast("int"))))

    def search(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        ids, ask = ours["vec_id"].to_numpy(), theirs["vec_id"].to_numpy()
        rows, found = matrix(ours["vector"]), []
        for part in np.array_split(np.arange(len(ask)), -(-len(ask) // 256)):
            scores = matrix(theirs["vector"].iloc[part]) @ rows.T
            scores[ask[part][:, None] == ids] = -np.inf
            found.append(hits(ask[part], *best(scores, ids, k)))
        return pd.concat(found)

    found = search_cells(filed, asked, ["part", "shard"], search)
    return ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_report(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Search a table with every ``every``-th id as a query.

    ``embeddings`` has vec_id and embedding. Vectors that are null, empty or
    zero or hold a null or non-finite component take no part.
    """
    vector = F.col("embedding")
    usable = finite(vector) & F.exists(vector, lambda x: x != 0)
    vectors = embeddings.filter(usable).select("vec_id", vector.cast("array<double>").alias("vector"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
