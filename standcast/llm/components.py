"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it reaches.

    Alternates the large-star and small-star steps: each hooks the neighbours
    of a node to the smallest of them, first the larger, then the smaller
    ones, until every node hangs on its root.  Rounds grow with the logarithm
    of the longest chain.  Links and minima stay in Spark, and each round is
    written to the shared scratch folder, which also cuts the lineage.
    """
    links = links.where(F.col("a") != F.col("b"))
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    down = materialise(down, "links")
    seen = None
    while (state := _state(down)) != seen:
        seen = state
        down = materialise(_small_star(_large_star(down)), "links")
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _state(down: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(down.agg(F.count("*"), digest).first())


def _large_star(down: DataFrame) -> DataFrame:
    both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return (both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(down: DataFrame) -> DataFrame:
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    hooked = down.join(smallest, "u").where("v > m").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v"))
    return hooked.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
