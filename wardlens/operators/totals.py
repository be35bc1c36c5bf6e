"""Attach the one row of a global aggregate to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """``df`` with the columns of ``totals``, an aggregate without grouping keys (exactly one row).

    The aggregate is computed once and broadcast: its size is one row by
    construction, so each task of ``df`` reads it locally and ``df`` is not
    shuffled. Referring to the aggregate through scalar subqueries instead
    would plan one subquery, and one pass over the input, per reference.
    """
    return df.join(F.broadcast(totals), how="inner")
