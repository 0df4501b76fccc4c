"""Connected components of a link table, by alternating star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casafeed.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b), named by its smallest node.

    Each step is a combinable minimum and an equi-join, so a node with very many links is reduced before
    the shuffle and split in the join. Steps alternate until the links form stars, in about log(n) rounds.
    Links that hold a null or join a node to itself are ignored; nodes with no other link are not returned.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    seen = _fingerprint(links)
    while seen[0]:
        links = materialize(_small_star(_large_star(links)).distinct(), "stars")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
