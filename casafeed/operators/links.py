"""Index pages to listing links: items, their first card anchor, link states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions.text import absolute_url
from casafeed.operators.html import parse_index_pages
from casafeed.session import spread_files
from casafeed.sources.pages import ok_filter

ITEM_KEY = ("run_id", "search_id", "page_no")


def parsed_items(
    index_pages: DataFrame,
    item_class: str = profile.ITEM_CLASS,
    link_class: str = profile.LINK_CLASS,
) -> DataFrame:
    """One row per item element of every chosen, successful index page.

    Columns: run_id, search_id, page_no, pos (0-based, document order), text,
    link_state ('ok', 'no_card', 'no_href') and href.

    A page's chosen fetch, when it has a successful one, is its latest
    successful fetch; so successful fetches are parsed where they are read
    and only their parsed items move when the latest one is chosen.
    """
    ok = index_pages.where(ok_filter()).select(*ITEM_KEY, "page_fetch_id", "fetched_at", "html")
    parsed = parse_index_pages(spread_files(ok, index_pages), item_class, link_class)
    w = Window.partitionBy(*ITEM_KEY).orderBy(F.col("fetched_at").desc(), F.col("page_fetch_id").asc())
    chosen = parsed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return chosen.select(*ITEM_KEY, F.posexplode("items").alias("pos", "item")).select(
        *ITEM_KEY,
        F.col("pos").cast("int").alias("pos"),
        F.col("item.text").alias("text"),
        F.col("item.link_state").alias("link_state"),
        F.col("item.href").alias("href"),
    )


def select_elements(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_KEY, "pos", "text")


def valid_links(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_KEY, F.col("pos").alias("card_pos"), "link_state")


def extract_links(items: DataFrame, base: str = profile.BASE_URL) -> DataFrame:
    """The link of every item whose first card anchor has an href, made absolute."""
    seq = F.col("page_no").cast("long") * F.lit(profile.PAGE_STRIDE) + F.col("pos")
    return items.where(F.col("link_state") == "ok").select(
        *ITEM_KEY,
        F.col("pos").alias("card_pos"),
        "href",
        absolute_url("href", base).alias("url"),
        seq.alias("seq"),
    )


def first_n(links: DataFrame, n: int = 10) -> DataFrame:
    """The first n links of every run in crawl order, ranked from 1."""
    w = Window.partitionBy("run_id").orderBy("search_id", "page_no", "card_pos")
    return (
        links.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("run_id", "rank", "search_id", "page_no", "card_pos", "url")
    )
