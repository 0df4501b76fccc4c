"""Listing ids already in history, and the split of a crawl into known and new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_ids(history: DataFrame) -> DataFrame:
    """Distinct listing ids of history, as exact text (never cast to a number)."""
    return history.select(F.col("listing_id").cast("string").alias("listing_id")).distinct()


def tag_known(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """rows plus known: whether the id is in ids. ids must be distinct, so no row multiplies."""
    hits = ids.select("listing_id", F.lit(True).alias("_hit"))
    return rows.join(hits, "listing_id", "left").withColumn("known", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def new_listings(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is not in ids."""
    return rows.join(ids, "listing_id", "left_anti")


# Largest number of candidate ids broadcast to look them up in history.
MAX_BROADCAST_IDS = 2_000_000


def known_among(history: DataFrame, candidates: DataFrame, max_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Known ids, restricted to the candidates' ids when those are few.

    A daily load checks a small batch against a history that only grows.
    When the batch's distinct ids are at most max_ids (counted first), they
    are broadcast and history's id column is filtered against them as it is
    read, so history is never shuffled; otherwise all known ids are used and
    Spark shuffles both sides.
    """
    ids = candidates.select("listing_id").distinct()
    if ids.count() <= max_ids:
        hist = history.select(F.col("listing_id").cast("string").alias("listing_id"))
        return hist.join(F.broadcast(ids), "listing_id", "left_semi").distinct()
    return known_ids(history)
