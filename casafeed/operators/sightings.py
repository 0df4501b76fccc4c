"""When listings were published, narrowed down from the crawl runs that showed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casafeed.functions.text import listing_id
from casafeed.sources.pages import ok_filter


def publication_windows(links: DataFrame, index_pages: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """The window in which each listing seen on an index page was published.

    A listing was published by the first run that shows it, or by its first
    load. It was published after the last earlier run that read a search which
    then showed it; without such a run, and for listings that history holds,
    that end stays open (NULL).

    Sightings are reduced to one row per listing, run and search before they
    are shuffled further, so a listing that is on every page costs little.
    """
    started = runs.select("run_id", "started_at")
    seen = links.select(listing_id("url").alias("listing_id"), "run_id", "search_id").distinct().join(started, "run_id")
    per_run = seen.groupBy("listing_id", "run_id", "started_at").agg(F.collect_set("search_id").alias("searches"))
    order = F.struct("started_at", "run_id")
    listings = per_run.groupBy("listing_id").agg(
        F.min(F.struct("started_at", "run_id", "searches")).alias("first"),
        F.max(order)["started_at"].alias("last_seen"),
        F.count(F.lit(1)).alias("runs_seen"),
    )

    reads = index_pages.where(ok_filter()).select("run_id", "search_id").distinct().join(started, "run_id")
    reads = reads.select("search_id", "started_at").distinct()
    before = F.lag("started_at").over(Window.partitionBy("search_id").orderBy("started_at"))
    reads = reads.select("search_id", "started_at", before.alias("before"))
    shown = listings.select("listing_id", F.col("first.started_at").alias("started_at"), F.explode("first.searches").alias("search_id"))
    after = shown.join(reads, ["search_id", "started_at"]).groupBy("listing_id").agg(F.max("before").alias("before"))

    loaded = history.groupBy(F.col("listing_id").cast("string").alias("listing_id")).agg(
        F.min("process_dttm").alias("loaded_at"), F.lit(True).alias("loaded")
    )
    out = listings.join(after, "listing_id", "left").join(loaded, "listing_id", "left")
    return out.select(
        "listing_id",
        F.when(F.col("loaded").isNull(), F.col("before")).alias("published_after"),
        F.least(F.col("first.started_at"), F.col("loaded_at")).alias("published_by"),
        "last_seen",
        "runs_seen",
    )
