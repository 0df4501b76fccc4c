"""First-in-crawl-order deduplication within a run.

Listings of one run that agree on title, address and displayed price are one
listing; the first in crawl order is kept. NULL equals NULL in the key, and
the listing id plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casafeed import profile


def _key(scope: str = "run_id", key=profile.BUSINESS_KEY) -> list[str]:
    return [scope, *key]


def dedupe_first(rows: DataFrame, scope: str = "run_id", key=profile.BUSINESS_KEY, order=profile.CRAWL_ORDER) -> DataFrame:
    """Keep the first row in crawl order of every (scope, key) group.

    The row_number filter is planned as a group limit, so every map task keeps
    at most one row per group before the shuffle and a hot group costs no
    more than any other.
    """
    w = Window.partitionBy(*_key(scope, key)).orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def kept_per_group(rows: DataFrame, scope: str = "run_id", key=profile.BUSINESS_KEY, order=profile.CRAWL_ORDER) -> DataFrame:
    """(scope, key..., kept_fetch_id, kept_listing_id) of every group, by a combinable minimum."""
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("listing_id")))
    return rows.groupBy(*_key(scope, key)).agg(first.alias("_first")).select(
        *_key(scope, key), F.col("_first.fetch_id").alias("kept_fetch_id"), F.col("_first.listing_id").alias("kept_listing_id")
    )


def dropped_duplicates(rows: DataFrame, scope: str = "run_id", key=profile.BUSINESS_KEY, order=profile.CRAWL_ORDER) -> DataFrame:
    """Every row the deduplication drops, with the fetch and id kept in its place.

    The kept row per group comes from a combinable minimum, so a hot group is
    reduced map-side; the join back on the group key is left to AQE, which
    splits a skewed partition.
    """
    cols = _key(scope, key)
    kept = kept_per_group(rows, scope, key, order).select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)], "kept_fetch_id", "kept_listing_id"
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(cols)]
    return (
        rows.join(kept, cond, "inner")
        .where(F.col("fetch_id") != F.col("kept_fetch_id"))
        .select("fetch_id", scope, "listing_id", "kept_fetch_id", "kept_listing_id")
    )
