"""Detail pages to raw listing records.

parse_chosen_details runs the one Python pass; everything else here is a
projection of its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions.text import listing_id
from casafeed.operators.features import with_feature_map
from casafeed.operators.html import parse_detail_pages
from casafeed.session import spread_files
from casafeed.sources.pages import DETAIL_LINK_KEY, choose_latest, ok_fetches

# Single-element text fields: (output column, class token).
TEXT_FIELDS = (
    ("address_text", profile.REQUIRED_CLASSES[0]),
    ("title_text", profile.REQUIRED_CLASSES[1]),
    ("desc_title_text", profile.REQUIRED_CLASSES[2]),
    ("price_text", profile.REQUIRED_CLASSES[3]),
    ("desc_text", profile.DESCRIPTION_CLASS),
)
PAGE_COLUMNS = ("fetch_id", "run_id", "search_id", "page_no", "card_pos", "url", "fetched_at", "landed_at")


def parse_chosen_details(detail_pages: DataFrame, key=DETAIL_LINK_KEY, derived: dict | None = None) -> DataFrame:
    """Parse every successful detail fetch, then keep the chosen fetch per link.

    Parsing happens where the pages are read, so raw HTML is never shuffled;
    only the parsed fields move when the latest fetch per link is chosen.
    Columns: the page columns, firsts (texts of the five single-element
    classes, NULL when absent), container_text, container_children and
    members (feature item texts). `derived` adds columns computed from the
    page columns before the choice, for keys such as a landing date.
    """
    pages = ok_fetches(detail_pages).select(*PAGE_COLUMNS, "html")
    parsed = parse_detail_pages(
        spread_files(pages, detail_pages),
        first_classes=[token for _, token in TEXT_FIELDS],
        container_class=profile.LOCATION_CLASS,
        child_tag=profile.LOCATION_TAG,
        group_class=profile.FEATURES_CLASS,
        member_tag=profile.FEATURE_TAG,
    )
    for name, column in (derived or {}).items():
        parsed = parsed.withColumn(name, column)
    return choose_latest(parsed, key)


def _first(i: int) -> Column:
    return F.get(F.col("firsts"), i)


def text_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", *[_first(i).alias(name) for i, (name, _) in enumerate(TEXT_FIELDS)])


def location_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "fetch_id",
        F.get("container_children", 0).alias("address_detail"),
        F.get("container_children", 1).alias("address_zone"),
    )


def feature_items(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", F.col("members").alias("items"))


def location_text(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("container_text").isNotNull()).select("fetch_id", F.col("container_text").alias("text"))


def missing_required() -> Column:
    """The required class tokens a page lacks, in their fixed order."""
    checks = [F.when(_first(i).isNull(), F.lit(token)) for i, token in enumerate(profile.REQUIRED_CLASSES)]
    return F.array_compact(F.array(*checks))


def require_fields(parsed: DataFrame) -> DataFrame:
    missing = missing_required()
    return parsed.select("fetch_id", (F.size(missing) == 0).alias("kept"), missing.alias("missing"))


def kept_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size(missing_required()) == 0)


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Pages lacking a required element, with the missing classes as reasons."""
    missing = missing_required()
    return parsed.where(F.size(missing) > 0).select(
        "run_id", F.lit("required").alias("stage"), "url", F.transform(missing, lambda t: F.concat(F.lit("missing "), t)).alias("reasons")
    )


def optional_fields(parsed: DataFrame) -> DataFrame:
    return kept_pages(parsed).select(
        "fetch_id",
        _first(4).alias("description_content"),
        F.get("container_children", 0).alias("address_detail"),
        F.get("container_children", 1).alias("address_zone"),
    )


def extract_listings(parsed: DataFrame, extra=()) -> DataFrame:
    """One raw listing per kept page: positions, texts as found, and the feature bag."""
    return with_feature_map(kept_pages(parsed)).select(
        *extra,
        "fetch_id",
        "run_id",
        "search_id",
        "page_no",
        "card_pos",
        listing_id("url").alias("listing_id"),
        F.col("url").alias("listing_url"),
        _first(0).alias("title_address"),
        _first(1).alias("title_desc_short"),
        _first(2).alias("description_title"),
        _first(4).alias("description_content"),
        _first(3).alias("listing_price"),
        F.get("container_children", 0).alias("address_detail"),
        F.get("container_children", 1).alias("address_zone"),
        "features",
    )
