"""Crawling the site into snapshot tables: the planned index pages, then every link they show.

A site is a function that takes requests (with run_id and url) and returns them
with fetched_at, status, html and error. ``live_site`` sends real requests;
``stored_site`` answers from fetches that are already stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.operators import links as L
from casafeed.sources.fetch import Transport, fetch_snapshots
from casafeed.sources.pages import INDEX_PAGE_KEY, is_ok
from casafeed.sources.tables import table_path

Site = Callable[[DataFrame], DataFrame]


def live_site(transport: Transport, partitions: int) -> Site:
    """Requests through a transport, at most `partitions` at a time."""
    return lambda requests: fetch_snapshots(requests, transport, partitions)


def stored_site(fetches: DataFrame, fetch_id: str) -> Site:
    """Answers of an earlier crawl: the latest good fetch of the run and URL, else the latest one.

    A request that was never stored has no answer: its status and html are NULL.
    """
    best = Window.partitionBy("run_id", "url").orderBy(is_ok().desc(), F.col("fetched_at").desc(), F.col(fetch_id))
    answers = fetches.select("run_id", "url", "fetched_at", "status", "html", "error", F.row_number().over(best).alias("nth"))
    return lambda requests: requests.join(answers.where("nth = 1").drop("nth"), ["run_id", "url"], "left")


def _store(answers: DataFrame, path: str, fetch_id: str, *position: str) -> DataFrame:
    """Write answers, failed ones included, as a snapshot table and read it back."""
    at = F.coalesce("fetched_at", F.current_timestamp())
    error = F.when(F.col("status").isNull(), F.coalesce("error", F.lit("no answer"))).otherwise(F.col("error"))
    landed = [at.alias("landed_at")] if "card_pos" in position else []
    answers.select(
        F.monotonically_increasing_id().alias(fetch_id), *position, "url", at.alias("fetched_at"), *landed,
        F.col("status").cast("int").alias("status"), "html", error.alias("error"),
    ).write.parquet(path)
    return answers.sparkSession.read.parquet(path)


def crawl_site(frontier: DataFrame, index_site: Site, detail_site: Site, folder: str, base: str = profile.BASE_URL) -> DataFrame:
    """Request every planned page and every link on those that answered; one row per request.

    The answers are written to the tables index_pages and detail_pages of
    `folder`, which the load reads. They are written before they are parsed,
    so a lost executor repeats no request of a finished step.
    """
    pages = _store(index_site(frontier), table_path(folder, "index_pages"), "page_fetch_id", *INDEX_PAGE_KEY)
    links = L.extract_links(L.parsed_items(pages), base).select(*INDEX_PAGE_KEY, "card_pos", "url")
    details = _store(detail_site(links), table_path(folder, "detail_pages"), "fetch_id", *INDEX_PAGE_KEY, "card_pos")
    asked = pages.withColumn("card_pos", F.lit(None).cast("int")).unionByName(details, allowMissingColumns=True)
    return asked.select(*INDEX_PAGE_KEY, "card_pos", "url", "status", "html", is_ok().alias("ok"))
