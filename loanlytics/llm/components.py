"""Connected components of links between 64-bit numbers, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlytics.llm.tables import written

MAX_ROUNDS = 60


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node (the larger ones, or it and the smaller ones) to their smallest.

    The smallest neighbour is found before the join, so a node with very many links isn't gathered.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger else both.where("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = sides.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns a and b).

    Links to itself and repeated links change nothing. Each round writes its links, so that a lost
    executor costs one round at most.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    for _ in range(MAX_ROUNDS):
        links = written(_stars(_stars(links, larger=True).distinct(), larger=False).distinct(), "links")
        now = _state(links)
        if now == state:
            ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
