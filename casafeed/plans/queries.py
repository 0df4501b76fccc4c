"""Every job of the engine as a function of (spark, folder).

`folder` holds the input tables as Parquet (crawl_runs, alert_prefs,
index_pages, detail_pages, listing_history). Jobs that write (loads, digests)
write new tables under the session's shared checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions import time as TM
from casafeed.functions.text import listing_id
from casafeed.operators import clean as C
from casafeed.operators import detail as D
from casafeed.operators import digest as G
from casafeed.operators import features as FT
from casafeed.operators import links as L
from casafeed.operators import sightings as SG
from casafeed.operators import subscribers as SB
from casafeed.operators.dedupe import dedupe_first, dropped_duplicates
from casafeed.operators.known import known_ids, new_listings, tag_known
from casafeed.plans import load as LD
from casafeed.plans import repair as R
from casafeed.plans import site as ST
from casafeed.plans.crawl import Crawl, clean_only
from casafeed.schemas import CLEAN_COLUMNS, REJECT_SCHEMA
from casafeed.session import materialize, scratch_path
from casafeed.sources import pages as P
from casafeed.sources import sinks
from casafeed.sources.tables import Tables, table_path


def _crawl(spark: SparkSession, folder: str, mode: str = "historical") -> Crawl:
    return Crawl(Tables(spark, folder), mode)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).listing_history


# pages ---------------------------------------------------------------------
def frontier_urls(spark, folder):
    t = Tables(spark, folder)
    return P.page_urls(t.crawl_runs, t.index_pages.select("search_id"))


def _reject(rejects: DataFrame, path: str | None) -> None:
    """Write rejects to the table at path, or to a new one under the shared folder."""
    sinks.write_rejects(rejects, path or scratch_path(rejects.sparkSession, "rejects"))


def chosen_index_pages(spark, folder, rejects_path=None):
    """The chosen fetch of every index page; pages without a successful one are written to rejects too."""
    pages = P.fetch_pages(Tables(spark, folder).index_pages)
    _reject(P.rejected_index_pages(pages), rejects_path)
    return pages


def chosen_detail_pages(spark, folder, rejects_path=None):
    """The snapshot to parse for every link; links whose fetches all failed are written to rejects."""
    pages = Tables(spark, folder).detail_pages
    _reject(P.rejected_detail_links(pages), rejects_path)
    return P.fetch_detail_pages(pages)


def fetch_status(spark, folder):
    t = Tables(spark, folder)
    return P.ok_pages(t.index_pages, t.detail_pages)


def site_crawl(spark, folder):
    """A crawl of every run, with the stored fetches in place of the site."""
    t = Tables(spark, folder)
    frontier = P.page_urls(t.crawl_runs, t.index_pages.select("search_id"))
    index, details = ST.stored_site(t.index_pages, "page_fetch_id"), ST.stored_site(t.detail_pages, "fetch_id")
    return ST.crawl_site(frontier, index, details, scratch_path(spark, "crawl"))


# index extraction ------------------------------------------------------------
def item_elements(spark, folder):
    return L.select_elements(_crawl(spark, folder).items)


def listing_links(spark, folder):
    return _crawl(spark, folder).links


def absolute_links(spark, folder):
    return _crawl(spark, folder).links.select("run_id", "search_id", "page_no", "card_pos", "url")


def link_states(spark, folder):
    return L.valid_links(_crawl(spark, folder).items)


def first_links(spark, folder, n: int = 10):
    return L.first_n(_crawl(spark, folder).links, n)


# detail extraction -----------------------------------------------------------
def detail_texts(spark, folder):
    return D.text_fields(_crawl(spark, folder).parsed)


def location_lines(spark, folder):
    return D.location_fields(_crawl(spark, folder).parsed)


def feature_item_lists(spark, folder):
    return D.feature_items(_crawl(spark, folder).parsed)


def location_texts(spark, folder):
    return D.location_text(_crawl(spark, folder).parsed)


def _parsed_with_rejects(spark, folder, rejects_path) -> DataFrame:
    """Parsed pages, stored so that they are parsed once; those that lack a required element are written to rejects."""
    parsed = materialize(_crawl(spark, folder).parsed, "pages")
    _reject(D.rejected_pages(parsed), rejects_path)
    return parsed


def required_fields(spark, folder, rejects_path=None):
    return D.require_fields(_parsed_with_rejects(spark, folder, rejects_path))


def optional_texts(spark, folder):
    return D.optional_fields(_crawl(spark, folder).parsed)


def raw_listings(spark, folder, rejects_path=None):
    return D.extract_listings(_parsed_with_rejects(spark, folder, rejects_path))


def feature_pairs(spark, folder):
    return FT.split_items(D.feature_items(_crawl(spark, folder).parsed))


def feature_bags(spark, folder):
    return FT.with_feature_map(_crawl(spark, folder).parsed).select("fetch_id", "features")


def feature_columns(spark, folder):
    return FT.pivot_features(_crawl(spark, folder).raw)


def amenities(spark, folder):
    return FT.amenity_flags(_crawl(spark, folder).raw)


def amenities_corrected(spark, folder):
    return FT.amenity_flags(_crawl(spark, folder).raw, corrected=True)


def counts(spark, folder):
    return C.parse_counts(_crawl(spark, folder).raw)


def counts_corrected(spark, folder):
    return C.parse_counts(_crawl(spark, folder).raw, corrected=True)


def areas(spark, folder):
    return C.parse_areas(_crawl(spark, folder).raw)


def areas_corrected(spark, folder):
    return C.parse_areas(_crawl(spark, folder).raw, corrected=True)


def area_numbers(spark, folder):
    return C.local_numbers(_crawl(spark, folder).raw)


def money(spark, folder):
    return C.parse_money_table(_crawl(spark, folder).raw)


def money_corrected(spark, folder):
    return C.parse_money_table(_crawl(spark, folder).raw, corrected=True)


def currencies(spark, folder):
    return C.normalize_currency_table(_crawl(spark, folder).raw)


def currencies_corrected(spark, folder):
    return C.normalize_currency_table(_crawl(spark, folder).raw, corrected=True)


def prices(spark, folder):
    return C.price_fields(_crawl(spark, folder).raw)


def expenses(spark, folder):
    return C.expense_fields(_crawl(spark, folder).raw)


def truncated_texts(spark, folder):
    return C.truncate_text(_crawl(spark, folder).raw)


def listing_ids(spark, folder):
    urls = Tables(spark, folder).detail_pages.select("url").distinct()
    return urls.select("url", listing_id("url").alias("listing_id"))


def run_time_texts(spark, folder):
    runs = Tables(spark, folder).crawl_runs
    return runs.select("run_id", TM.run_date_text("started_at").alias("run_date_text"),
                       TM.run_time_text("started_at").alias("run_time_text"))


def run_stamps(spark, folder):
    c = _crawl(spark, folder)
    return C.stamp_run(c.raw, c.t.crawl_runs)


def clean_rows(spark, folder):
    return _crawl(spark, folder).clean.select(*CLEAN_COLUMNS, "fetch_id")


def clean_rows_corrected(spark, folder):
    return _crawl(spark, folder, "corrected").clean.select(*CLEAN_COLUMNS, "issues", "fetch_id")


# dedupe and known ids --------------------------------------------------------
def first_in_crawl(spark, folder):
    return dedupe_first(_crawl(spark, folder).clean).select("fetch_id", "run_id", "listing_id")


def dropped_rows(spark, folder):
    return dropped_duplicates(_crawl(spark, folder).clean)


def history_ids(spark, folder):
    return known_ids(_history(spark, folder))


def tagged_known(spark, folder):
    c = _crawl(spark, folder)
    return tag_known(c.clean.select("fetch_id", "listing_id"), known_ids(c.t.listing_history)).select(
        "fetch_id", "listing_id", "known"
    )


def unseen_listings(spark, folder):
    c = _crawl(spark, folder)
    return new_listings(c.clean.select("fetch_id", "run_id", "listing_id"), known_ids(c.t.listing_history))


def history_last_date(spark, folder):
    return G.last_load_date(_history(spark, folder))


def latest_history_batch(spark, folder):
    return G.latest_batch(_history(spark, folder))


def history_digest_columns(spark, folder):
    return G.digest_columns(_history(spark, folder))


def distinct_digest(spark, folder):
    return G.distinct_digest_rows(_history(spark, folder))


def standard_matches(spark, folder):
    return G.match_preferences(_history(spark, folder))


def daily_counts(spark, folder):
    return G.digest_counts(_history(spark, folder))


def daily_links(spark, folder):
    return G.link_list(_history(spark, folder))


def latest_digest_rows(spark, folder):
    return G.latest_listings(_history(spark, folder))


def latest_digest_rows_on(spark, folder, run_date=None):
    return G.latest_listings(_history(spark, folder), run_date)


def _publish(df: DataFrame, name: str) -> DataFrame:
    """Write df as a new table under the shared folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def subscriber_digest(spark, folder):
    t = Tables(spark, folder)
    return _publish(G.daily_digest(t.listing_history, t.alert_prefs), "digest")


def subscriber_digest_corrected(spark, folder, run_date=None):
    t = Tables(spark, folder)
    return G.daily_digest(t.listing_history, t.alert_prefs, run_date=run_date, corrected=True)


def digest_history(spark, folder):
    t = Tables(spark, folder)
    return G.digest_backfill(t.listing_history, t.alert_prefs)


def advice(spark, folder):
    t = Tables(spark, folder)
    return SB.preference_advice(t.listing_history, t.alert_prefs)


def rendered_digest(spark, folder):
    t = Tables(spark, folder)
    return G.daily_digest(t.listing_history, t.alert_prefs).select("pref_id", "body")


def rebuilt_history(spark, folder):
    c = _crawl(spark, folder)
    path = scratch_path(spark, "history")
    LD.load_listings_job(c, path, scratch_path(spark, "rejects"), scratch_path(spark, "counts"))
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def checked_append(spark, folder):
    c = _crawl(spark, folder)
    rows = clean_only(LD.load_run_rows(c, c.t.listing_history))
    return sinks.append_with_rejects(rows, scratch_path(spark, "history"), scratch_path(spark, "rejects"))


def load_rejects(spark, folder):
    """Rejected pages and links, as written to the rejects table."""
    path = scratch_path(spark, "rejects")
    sinks.write_rejects(LD.quarantine_rejects(_crawl(spark, folder)), path)
    return sinks.read_rejects(spark, path).select(*REJECT_SCHEMA.names)


def load_stage_counts(spark, folder):
    c = _crawl(spark, folder).pin()
    return LD.stage_counts(c, c.t.listing_history)


def reposts(spark, folder):
    c = _crawl(spark, folder)
    return LD.cross_run_reposts(c.appended(c.t.listing_history), c.t.listing_history)


def price_changes(spark, folder):
    c = _crawl(spark, folder)
    return LD.ignored_price_changes(c, c.t.listing_history)


def price_history(spark, folder):
    """Displayed price of every listing per run, with the previous run's price."""
    return LD.listing_price_history(_crawl(spark, folder))


def new_matching_listings(spark, folder):
    """The flagship question on the latest run: new listings meeting the standard preferences."""
    c = _crawl(spark, folder)
    rows = LD.load_run_rows(c, c.t.listing_history)
    return rows.where(G.meets(profile.STANDARD_PREFERENCES)).select(
        "listing_id", "listing_url", "dorms_qty", "baths_qty", "area_built", "price_amt", "price_amt_units"
    )


def publication_windows(spark, folder):
    c = _crawl(spark, folder)
    return SG.publication_windows(c.links, c.t.index_pages, c.t.crawl_runs, c.t.listing_history)


# market views -------------------------------------------------------------------
def newly_loaded(spark, folder):
    """The clean rows that a load of every run appends to history."""
    c = _crawl(spark, folder).pin()
    return clean_only(c.appended(c.t.listing_history))


# upkeep ---------------------------------------------------------------------------
def _table_name(name: str) -> str:
    """A name for a published table of this call."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def misread_texts(spark, folder):
    return R.misread_values(_crawl(spark, folder).raw)
