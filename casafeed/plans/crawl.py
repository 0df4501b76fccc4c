"""The crawl plan: stored snapshots to clean, deduplicated, new listings.

Crawl builds each stage once per input folder and hands the same DataFrame
to every consumer, so a query that needs several stages gets one plan in
which Spark reuses the shared exchanges instead of parsing pages twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.operators import clean as C
from casafeed.operators import detail as D
from casafeed.operators import links as L
from casafeed.operators.dedupe import dedupe_first
from casafeed.operators.known import known_ids, tag_known
from casafeed.schemas import CLEAN_COLUMNS, POSITION_COLUMNS
from casafeed.session import materialize
from casafeed.sources import pages as P
from casafeed.sources.tables import Tables

# Working columns carried next to the clean columns through the load.
WORK_COLUMNS = ("fetch_id", "run_id", "search_id", "page_no", "card_pos", "started_at")


def run_order() -> Column:
    """Order of runs in a replay: start time, ties by run id."""
    return F.struct(F.col("started_at"), F.col("run_id"))


class Crawl:
    """Stages of the load over one set of snapshot tables."""

    def __init__(self, tables: Tables, mode: str = "historical", base: str = profile.BASE_URL, run_ids: list | None = None):
        self.t = tables
        self.mode = mode
        self.base = base
        self.run_ids = run_ids

    def _pages(self, table: DataFrame) -> DataFrame:
        """Snapshots of the crawl's runs, filtered at the scan.

        Parsing is opaque to the optimizer, so a filter on run_id is applied
        here, before parsing, where it reaches the Parquet reader.
        """
        return table if self.run_ids is None else table.where(F.col("run_id").isin(self.run_ids))

    def for_runs(self, run_ids: list) -> "Crawl":
        """The same crawl restricted to some runs."""
        return Crawl(self.t, self.mode, self.base, run_ids)

    def pin(self) -> "Crawl":
        """Parse the pages once into the shared checkpoint folder.

        Jobs that read the parsed pages from several branches (appended rows,
        counts, rejects) then read the checkpoint instead of parsing again.
        Call before any later stage is used.
        """
        self.__dict__["items"] = materialize(self.items)
        self.__dict__["parsed"] = materialize(self.parsed)
        return self

    # index side ---------------------------------------------------------
    @cached_property
    def index_fetches(self) -> DataFrame:
        return P.fetch_pages(self._pages(self.t.index_pages))

    @cached_property
    def items(self) -> DataFrame:
        return L.parsed_items(self._pages(self.t.index_pages))

    @cached_property
    def links(self) -> DataFrame:
        return L.extract_links(self.items, self.base)

    # detail side ---------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """Chosen detail page per link, parsed."""
        return D.parse_chosen_details(self._pages(self.t.detail_pages))

    @cached_property
    def raw(self) -> DataFrame:
        """Raw listings of every chosen detail page."""
        return D.extract_listings(self.parsed)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean listings of every chosen detail page, with positions and run start."""
        return C.clean_listings(self.raw, self.t.crawl_runs, self.mode, keep=WORK_COLUMNS)

    # the load ------------------------------------------------------------
    @cached_property
    def linked_pages(self) -> DataFrame:
        """Chosen detail pages reached from an extracted link of the same run."""
        if "link_urls" in self.parsed.columns:
            return self.parsed.where("link_urls is not null")
        return self.parsed.join(self.links.select(*POSITION_COLUMNS).distinct(), list(POSITION_COLUMNS), "left_semi")

    @cached_property
    def linked_clean(self) -> DataFrame:
        raw = D.extract_listings(self.linked_pages)
        return C.clean_listings(raw, self.t.crawl_runs, self.mode, keep=WORK_COLUMNS)

    @cached_property
    def deduped(self) -> DataFrame:
        """Per run, the first listing in crawl order of every business key."""
        return dedupe_first(self.linked_clean)

    def appended(self, history: DataFrame | None) -> DataFrame:
        """Rows a replay of every run, in start order, appends to `history`."""
        return replay(self.deduped, None if history is None else known_ids(history))


def replay(deduped: DataFrame, known: DataFrame | None, order: Column | None = None) -> DataFrame:
    """The rows a run-by-run load appends, computed for all runs at once.

    Loading runs one after another, each dropping ids that history or an
    earlier run already holds, appends a row exactly when its id is not in
    the starting history and its run is the first run whose deduplicated rows
    carry that id. Every row of that id in that run is appended (one run can
    hold an id under two prices). It equals the sequential replay because
    deduplication is scoped to a run and never looks at history.

    The first run per id is a combinable minimum, reduced map-side, so an id
    that fills a large share of the rows never lands whole in one task; rows
    are then kept by a semi-join on (id, run).
    """
    order = run_order() if order is None else order
    keyed = deduped.withColumn("_order", order)
    firsts = keyed.groupBy("listing_id").agg(F.min("_order").alias("_order"))
    rows = keyed.join(firsts, ["listing_id", "_order"], "left_semi").drop("_order")
    if known is not None:
        rows = rows.join(known, "listing_id", "left_anti")
    return rows


def tag_tried(deduped: DataFrame, known: DataFrame, reasons: Column) -> DataFrame:
    """deduped with reasons, and whether a run-by-run load that checks each row last tries to append it.

    reasons is empty for the rows that are appended. A refused row does not
    make its id known, so later runs try the id again: an id is tried up to
    the first run with an accepted row, whose refused rows are tried as well.
    """
    rows = deduped.withColumns({"_order": run_order(), "reasons": reasons})
    firsts = rows.where(F.size("reasons") == 0).groupBy("listing_id").agg(F.min("_order").alias("_first"))
    rows = tag_known(rows.join(firsts, "listing_id", "left"), known)
    in_time = F.col("_first").isNull() | (F.col("_order") <= F.col("_first"))
    return rows.withColumn("tried", in_time & ~F.col("known")).drop("_order", "_first", "known")


def clean_only(rows: DataFrame) -> DataFrame:
    """The 37 clean columns in their fixed order."""
    return rows.select(*CLEAN_COLUMNS)
