"""Least-squares line per group from moment sums.

The fit needs only five sums per group (n, Σx, Σx², Σy, Σxy), which Spark
computes as a partial aggregate on each map task, so the shuffle carries one
small row per group and task, however many rows a group holds. A null y drops
out of Σy and Σxy only, while n counts every row: that is the classic sum
formula, not a pairwise regression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_sums(df: DataFrame, keys: list[str], x: str, ys: list[str]) -> DataFrame:
    """n, Σx, Σx² and per y: Σy, Σxy. Sums of y stay exact decimals."""
    xc = F.col(x)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(xc.cast("bigint")).alias("sx"),
        F.sum(xc.cast("bigint") * xc.cast("bigint")).alias("sxx"),
        F.max(xc).alias(f"last_{x}"),
    ]
    for y in ys:
        aggs += [F.sum(y).alias(f"sy_{y}"), F.sum(xc * F.col(y)).alias(f"sxy_{y}")]
    return df.groupBy(*keys).agg(*aggs)


def denominator() -> Column:
    """n·Σx² − (Σx)², exact in integers."""
    return F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")


def slope(y: str) -> Column:
    """(n·Σxy − Σx·Σy) / (n·Σx² − (Σx)²); null when the denominator is 0."""
    num = F.col("n").cast("double") * F.col(f"sxy_{y}").cast("double") - F.col("sx").cast("double") * F.col(
        f"sy_{y}"
    ).cast("double")
    den = denominator()
    return F.when(den != 0, num / den.cast("double"))


def intercept(y: str, slope_col: Column) -> Column:
    """(Σy − slope·Σx) / n."""
    return (F.col(f"sy_{y}").cast("double") - slope_col * F.col("sx").cast("double")) / F.col("n").cast("double")
