"""Helpers for searches over embedding tables: valid vectors, blocks, and merging of best lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries searched together by one task.
QUERY_BLOCK = 4096


def finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and each of them is a finite number."""
    limit = F.lit(float("inf"))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(good, F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, ties to the smaller id.

    ``ids`` has one id per column or one per cell.
    """
    ids = np.broadcast_to(ids, scores.shape)
    if scores.shape[1] > 4 * k:
        floor = np.partition(scores, -k, axis=1)[:, -k]
        most = int((scores >= floor[:, None]).sum(axis=1).max())
        part = np.argpartition(-scores, min(most, scores.shape[1]) - 1, axis=1)[:, :most]
        scores, ids = np.take_along_axis(scores, part, 1), np.take_along_axis(ids, part, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def hits(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Best lists as rows; cells of score minus infinity are empty."""
    found = np.isfinite(scores)
    return pd.DataFrame(
        {"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]}
    )


def search_cells(
    candidates: DataFrame, queries: DataFrame, cell: list[str], search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """Run ``search(candidates, queries)`` in every cell: rows of both sides that agree on ``cell``.

    Both sides have vec_id and vector. The queries of a cell are dealt into
    blocks, and each block meets a copy of the cell's candidates, so a task
    holds one cell and one block. Returns query_id, vec_id and score.
    """
    total = queries.select("vec_id").distinct().count()
    blocks = max(1, -(-total // QUERY_BLOCK))
    key = [*cell, "block"]
    left = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(blocks)).cast("int"))

    right = right.toDF(*right.columns)  # both sides may stem from one table

    def run(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if ours.empty or theirs.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(ours, theirs)

    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(run, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best hits of each query with their rank from 1, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
