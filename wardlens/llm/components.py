"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``links`` (a, b).

    Large-star and small-star steps in turn (Kiveris et al., 2014): nodes hang
    themselves onto the smallest node around, so the number of links never grows
    and long chains fold up in few rounds. Each round is kept in the checkpoint
    folder. Links that are stars already take no round. Null ends and links of a
    node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a > b").distinct().checkpoint()
    while not _are_stars(links):
        around = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).toDF("b", "least")
        large = links.join(least, "b").select("a", F.col("least").alias("b"))
        small = large.join(large.groupBy("a").agg(F.min("b").alias("least")), "a")
        small = small.select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
        links = small.filter("a > b").distinct().checkpoint()
    roots = links.select("b", "b").distinct()
    return links.union(roots).toDF("node", "component")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    met = ends.groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("n"))
    return not met.agg(F.bool_or(F.expr("up = 1 and n > 1"))).first()[0]
