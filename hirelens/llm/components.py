"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.storage import checkpoint_root


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its neighbours (``low``)."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the least node it reaches, for every linked node but the least.

    ``links`` holds pairs (a, b) of longs in any direction; nulls and self-links are ignored.
    Two steps alternate until nothing changes: every node first hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of steps grows with the
    logarithm of the graph's diameter. No step gathers a node's neighbours: a hub's links
    are a minimum and a join, which Spark can split. Each step is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.filter("b > a").join(_nearest(both), "a").select(F.col("b").alias("a"), "low")
        links = larger.select("a", F.col("low").alias("b")).filter("a <> b").distinct()
        low = _nearest(links)
        smaller = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = low.select("a", F.col("low").alias("b"))
        links = smaller.unionByName(own).filter("a <> b").distinct().checkpoint()
        state = links.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        before = state
