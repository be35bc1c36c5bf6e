"""Exact search for the largest inner products with ball trees.

Candidates are dealt into shards, and each shard is a ball tree. For a query
``q`` no vector of a ball with centre ``c`` and radius ``r`` scores more than
``q.c + |q| r``. A query visits leaves in order of that bound and stops when
the next bound is below its k-th best score so far. The k-th scores of a first
shard are shared with all others, which then open few leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.vectors import best, finite, hits, matrix, ranked, search_cells

#: Vectors of a shard, on average, and of a leaf, at most.
SHARD_ROWS = 16_384
LEAF_ROWS = 128


@dataclass
class BallTree:
    """A balanced tree: level ``l`` cuts ``order`` at ``cuts[l]`` into balls with centres and radii."""

    order: np.ndarray
    cuts: list[np.ndarray]
    centres: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> BallTree:
        """Halve each ball across the direction from one far vector to another until leaves are small."""
        order, cuts = np.arange(len(vectors)), [np.array([0, len(vectors)])]
        while np.diff(cuts[-1]).max() > LEAF_ROWS:
            edges = [0]
            for a, b in zip(cuts[-1][:-1], cuts[-1][1:]):
                part = vectors[order[a:b]]
                one = part[np.argmax(((part - part.mean(axis=0)) ** 2).sum(axis=1))]
                two = part[np.argmax(((part - one) ** 2).sum(axis=1))]
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(part @ (two - one), middle)]
                edges += [a + middle, b]
            cuts.append(np.array(edges))
        centres, radii = [], []
        for edges in cuts:
            parts = [vectors[order[a:b]] for a, b in zip(edges[:-1], edges[1:])]
            centres.append(np.stack([p.mean(axis=0) for p in parts]))
            radii.append(np.array([np.sqrt(((p - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres[-1])]))
        return cls(order, cuts, centres, radii)

    def leaf_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's scores in each leaf, the tightest of the balls around it."""
        norm = np.sqrt((queries**2).sum(axis=1))
        bound = np.full((len(queries), 1), np.inf)
        for depth, (c, r) in enumerate(zip(self.centres, self.radii)):
            bound = np.minimum(np.repeat(bound, 2, axis=1) if depth else bound, queries @ c.T + np.outer(norm, r))
        return bound + 1e-9 * (1 + np.abs(bound))  # rounding must not hide a score that is just reached


def search_tree(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores and ids of each query, apart from its own row.

    Scores below ``floor`` may be left out. Missing places have score minus
    infinity.
    """
    tree = BallTree.build(vectors)
    bound = tree.leaf_bounds(queries)
    turn = np.argsort(-bound, axis=1)
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1, np.int64)
    active = np.arange(len(queries))
    for step in range(bound.shape[1]):
        leaf = turn[active, step]
        needed = bound[active, leaf] >= np.maximum(scores[active, -1], floor[active])
        active, leaf = active[needed], leaf[needed]
        if not len(active):
            break
        for one in np.unique(leaf):
            who = active[leaf == one]
            rows = tree.order[tree.cuts[-1][one] : tree.cuts[-1][one + 1]]
            new = queries[who] @ vectors[rows].T
            new[query_ids[who][:, None] == ids[rows]] = -np.inf
            all_ids = np.hstack([found[who], np.broadcast_to(ids[rows], new.shape)])
            scores[who], found[who] = best(np.hstack([scores[who], new]), all_ids, k)
    return scores, found


def scaled(vector: Column) -> Column:
    """Components as whole numbers: floor(256 x), with x in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k largest inner products of every query with all vectors of other ids.

    Both sides have vec_id and vector (whole numbers in an array of doubles,
    exact up to 2^53). Vectors are compared with vectors of the same length.
    Returns query_id, rank, vec_id and score, ties to the smaller vec_id;
    queries without any candidate have no rows.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    sized = vectors.withColumn("length", F.size("vector"))
    sized = sized.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(shards)).cast("int"))
    asked = queries.withColumn("length", F.size("vector"))

    def search(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        ask = theirs["vec_id"].to_numpy()
        floor = theirs["floor"].fillna(-np.inf).to_numpy(dtype=float)
        found = search_tree(ours["vec_id"].to_numpy(), matrix(ours["vector"]), ask, matrix(theirs["vector"]), floor, k)
        return hits(ask, *found)

    cell = ["length", "shard"]
    first = asked.withColumns({"shard": F.lit(0), "floor": F.lit(None).cast("double")})
    found = search_cells(sized.filter("shard = 0"), first, cell, search)
    if shards > 1:
        found = found.checkpoint()
        full = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).filter(F.col("n") >= k)
        shared = asked.join(full, asked["vec_id"] == full["query_id"], "left").select(*asked.columns, "floor")
        rest = shared.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        found = found.union(search_cells(sized.filter("shard > 0"), rest, cell, search))
    return ranked(found, k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def scaled_top_scores(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """Search the scaled vectors of a table with every ``every``-th id as a query.

    ``embeddings`` has vec_id and embedding. Vectors that are null or empty or
    hold a null or non-finite component take no part.
    """
    vectors = embeddings.filter(finite(F.col("embedding"))).select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_scores(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
