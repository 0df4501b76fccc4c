"""Load jobs and the reports built on the crawl plan.

The jobs write: new listings are appended to the history table partitioned
by load date, rejected pages and links go to a rejects table beside it, and
row counts per run and stage to a counts table. A table of loads records which
runs are finished: a repeated load appends nothing, and one that was stopped
parses only the runs it did not finish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions.text import listing_id
from casafeed.operators import detail as D
from casafeed.operators.clean import area_columns, count_value, price_columns
from casafeed.operators.dedupe import dedupe_first
from casafeed.operators.digest import meets
from casafeed.operators.known import known_among
from casafeed.plans.crawl import Crawl, clean_only, run_order, tag_tried
from casafeed.plans.progress import COUNTS_SCHEMA, Load, StageCounts, next_load, read_counts, record
from casafeed.schemas import CLEAN_SCHEMA, DIGEST_COLUMNS, POSITION_COLUMNS
from casafeed.session import materialize, spread
from casafeed.sources import pages as P
from casafeed.sources import sinks
from casafeed.sources.history import read_history
from casafeed.sources.tables import read_or_empty

STAGES = ("links", "fetched", "extracted", "deduped", "new")


def latest_run_with_pages(crawl: Crawl):
    """The run_id with the latest start among runs that have index pages, or None."""
    runs = crawl.t.crawl_runs.join(crawl.t.index_pages.select("run_id").distinct(), "run_id", "left_semi")
    row = runs.agg(F.max_by("run_id", run_order()).alias("run_id")).first()
    return None if row is None else row["run_id"]


def run_rows(crawl: Crawl, run_id) -> DataFrame:
    """Deduplicated clean rows of one run, before the known-id check; only its pages are read."""
    return crawl.for_runs([run_id]).deduped


def load_run_rows(crawl: Crawl, history: DataFrame, run_id=None) -> DataFrame:
    """New clean rows of one run: deduplicated, minus ids history holds."""
    run_id = latest_run_with_pages(crawl) if run_id is None else run_id
    rows = materialize(run_rows(crawl, run_id))
    return rows.join(known_among(history, rows), "listing_id", "left_anti")


def stage_counts(crawl: Crawl, history: DataFrame | None) -> DataFrame:
    """Rows at each stage of every run, zero included."""
    links = crawl.links
    fetched = crawl.parsed.join(links.select(*P.DETAIL_LINK_KEY), list(P.DETAIL_LINK_KEY), "left_semi")
    extracted = D.kept_pages(fetched)
    deduped = dedupe_first(crawl.linked_clean)
    new = crawl.appended(history)
    parts = [
        links.select("run_id", F.lit("links").alias("stage")),
        fetched.select("run_id", F.lit("fetched").alias("stage")),
        extracted.select("run_id", F.lit("extracted").alias("stage")),
        deduped.select("run_id", F.lit("deduped").alias("stage")),
        new.select("run_id", F.lit("new").alias("stage")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("run_id", "stage").agg(F.count(F.lit(1)).alias("row_count"))
    grid = crawl.t.crawl_runs.select("run_id", F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage"))
    return grid.join(counts, ["run_id", "stage"], "left").select(
        "run_id", "stage", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def quarantine_rejects(crawl: Crawl) -> DataFrame:
    """Every page and link the load cannot use, with its stage and reasons."""
    index = P.rejected_index_pages(crawl.index_fetches)
    link = crawl.items.where(F.col("link_state") != "ok").select(
        "run_id", F.lit("link").alias("stage"), F.lit(None).cast("string").alias("url"), F.array("link_state").alias("reasons")
    )
    failed = P.rejected_detail_links(crawl._pages(crawl.t.detail_pages))
    required = D.rejected_pages(crawl.parsed)
    return index.unionByName(link).unionByName(failed).unionByName(required)


def ignored_price_changes(crawl: Crawl, history: DataFrame) -> DataFrame:
    """Known listings whose displayed price in a run differs from the price history holds."""
    hist_price = history.groupBy(F.col("listing_id").cast("string").alias("listing_id")).agg(
        F.min_by("listing_price", F.struct(F.negative(F.unix_micros("process_dttm")), F.col("listing_price"))).alias("history_price")
    )
    first_seen = crawl.clean.groupBy("run_id", "listing_id").agg(
        F.min_by("listing_price", F.struct("search_id", "page_no", "card_pos", "fetch_id")).alias("page_price")
    )
    joined = first_seen.join(hist_price, "listing_id", "inner")
    return joined.where(~F.col("page_price").eqNullSafe(F.col("history_price"))).select(
        "run_id", "listing_id", "history_price", "page_price"
    )


def cross_run_reposts(appended: DataFrame, history: DataFrame) -> DataFrame:
    """Appended rows whose title, address and displayed price another id already had.

    The other id counts when it is in history, or was appended by an earlier
    run of the replay. Each (key, other id) is reduced to the earliest point
    it became available before the join, so the join emits at most one row per
    appended row and distinct other id.
    """
    key = ["title_desc_short", "title_address", "listing_price"]

    def since(source: int, started_at, run_id):
        # source 0 (history) sorts before 1 (a run of the replay), so history precedes every run.
        return F.struct(F.lit(source).alias("source"), started_at.alias("started_at"), run_id.alias("run_id"))

    from_history = since(0, F.lit(None).cast("timestamp"), F.lit(None).cast("long"))
    old = history.select(*key, F.col("listing_id").cast("string").alias("old_id"), from_history.alias("since")).unionByName(
        appended.select(*key, F.col("listing_id").alias("old_id"), since(1, F.col("started_at"), F.col("run_id")).alias("since"))
    )
    old = old.groupBy(*key, "old_id").agg(F.min("since").alias("since"))
    new = appended.select(*key, F.col("listing_id").alias("new_id"), "run_id", since(1, F.col("started_at"), F.col("run_id")).alias("at"))
    cond = [new[c].eqNullSafe(old[c]) for c in key] + [new["new_id"] != old["old_id"], old["since"] < new["at"]]
    return new.join(old, cond, "inner").select("run_id", "new_id", "old_id").distinct()


@dataclass
class LoadResult:
    appended: DataFrame
    rejects: DataFrame
    counts: DataFrame


#: What the table of refused rows holds.
REFUSED_SCHEMA = "fetch_id long, run_id long, process_dt date, listing_id string, listing_url string, reasons array<string>, load_id long"


@dataclass
class LoadPaths:
    """Tables that a load writes; those not given are kept beside history."""

    history: str
    rejects: str | None = None
    counts: str | None = None
    refused: str | None = None
    accepted: str | None = None  # what digests show of the new rows, with their run; written only if given

    def __post_init__(self):
        base = self.history.rstrip("/")
        self.loads = f"{base}_loads"
        self.rejects = self.rejects or f"{base}_rejects"
        self.counts = self.counts or f"{base}_stage_counts"
        self.refused = self.refused or f"{base}_refused"


def _with_links(crawl: Crawl) -> DataFrame:
    """Parsed pages with the URLs that the index pages of their run show at their position."""
    links = crawl.links.groupBy(*POSITION_COLUMNS).agg(F.collect_set("url").alias("link_urls"))
    return crawl.parsed.join(links, list(POSITION_COLUMNS), "left")


def run_load(crawl: Crawl, load: Load, paths: LoadPaths, seed_history: DataFrame | None, limits: DataFrame | None) -> DataFrame:
    """Load the runs of one load into history and return the new rows.

    Every stage is written once, and counted as it is written. Rejects,
    refused rows and counts come before the append: a load that was stopped
    after it may find its own rows in history, so what it wrote then stays.
    """
    spark = crawl.t.spark
    counts = StageCounts(list(load.pages))
    crawl = crawl.for_runs(list(load.pages))
    crawl.items = counts.write(crawl.items, "items", links=F.col("link_state") == "ok")
    linked = F.array_contains("link_urls", F.col("url"))
    crawl.parsed = counts.write(_with_links(crawl), "pages", fetched=linked, extracted=linked & (F.size(D.missing_required()) == 0))

    history = read_history(spark, paths.history)
    if seed_history is not None:
        history = history.unionByName(seed_history.select(*CLEAN_SCHEMA.names))
    why = F.array().cast("array<string>") if limits is None else sinks.reasons(sinks.load_checks() + sinks.limit_checks(limits))
    known = known_among(history, crawl.linked_pages.select(listing_id("url").alias("listing_id")))
    new = F.col("tried") & (F.size("reasons") == 0)
    # The check reads the rows twice, so they are cleaned once before it.
    rows = counts.write(tag_tried(materialize(crawl.deduped, "deduped"), known, why), "rows", deduped=F.lit(True), new=new)

    if read_or_empty(spark, paths.counts, COUNTS_SCHEMA).where(F.col("load_id") == load.load_id).isEmpty():
        sinks.write_rejects(quarantine_rejects(crawl), paths.rejects, load.load_id)
        if limits is not None:
            refused = rows.where(F.col("tried") & (F.size("reasons") > 0)).withColumn("load_id", F.lit(load.load_id).cast("long"))
            sinks.replace_partitions(refused.select(*[c.split()[0] for c in REFUSED_SCHEMA.split(", ")]), paths.refused, "load_id")
        if paths.accepted is not None:
            accepted = rows.where(new).select("run_id", "started_at", "process_dt", *DIGEST_COLUMNS, F.lit(load.load_id).cast("long").alias("load_id"))
            sinks.replace_partitions(accepted, paths.accepted, "load_id")
        counts.save(spark, paths.counts, load.load_id, STAGES)
    rows = rows.where(new).drop("tried", "reasons")
    sinks.for_write(clean_only(rows)).write.mode("append").partitionBy(sinks.PARTITION_COLUMN).parquet(paths.history)
    record(spark, paths.loads, load, done=True)
    return rows


def load_runs(crawl: Crawl, paths: LoadPaths, seed_history: DataFrame | None = None, limits: DataFrame | None = None,
              run_id=None, at_once: int | None = None) -> DataFrame:
    """Load every run that is not loaded yet, in start order, and return the appended rows.

    Known ids are read from history (and seed_history, an existing history kept
    elsewhere) before anything is appended. With limits, rows are checked last,
    against the checks of every load and the target's limits, and refused ones
    are kept with their reasons. ``at_once`` runs are loaded and recorded
    together (default: all), so a load that is stopped goes on from there.
    With run_id, only that run is loaded.
    """
    sinks.check_types(clean_only(crawl.deduped), paths.history)
    appended = crawl.t.spark.createDataFrame([], crawl.deduped.schema)
    while (load := next_load(crawl.t, paths.loads, run_id, at_once)) is not None:
        appended = appended.unionByName(run_load(crawl, load, paths, seed_history, limits))
        if load.last:
            break
    return appended


def load_listings_job(crawl: Crawl, history_path: str, rejects_path: str | None = None, counts_path: str | None = None,
                      seed_history: DataFrame | None = None, limits: DataFrame | None = None, at_once: int | None = None) -> LoadResult:
    """Load all runs that are not loaded yet; see load_runs. Rejects and counts are those of all loads so far."""
    paths = LoadPaths(history_path, rejects_path, counts_path)
    appended = load_runs(crawl, paths, seed_history, limits, at_once=at_once)
    return LoadResult(appended, sinks.read_rejects(crawl.t.spark, paths.rejects), read_counts(crawl.t.spark, paths.counts))


def load_checked_job(crawl: Crawl, limits: DataFrame, history_path: str, refused_path: str | None = None,
                     seed_history: DataFrame | None = None) -> DataFrame:
    """Load all runs, appending only rows that the target table takes; returns the refused ones of all loads so far."""
    paths = LoadPaths(history_path, refused=refused_path)
    load_runs(crawl, paths, seed_history, limits)
    return read_or_empty(crawl.t.spark, paths.refused, REFUSED_SCHEMA)


def load_run_job(crawl: Crawl, run_id, history_path: str, rejects_path: str | None = None,
                 seed_history: DataFrame | None = None, limits: DataFrame | None = None) -> DataFrame:
    """Load one run: its new rows are appended to history under the run's load date, and returned."""
    return load_runs(crawl, LoadPaths(history_path, rejects_path), seed_history, limits, run_id=run_id)


def new_matches(raw: DataFrame, known: DataFrame, minimums=None, order=("seq",)) -> DataFrame:
    """New listings of one crawl that meet the minimums.

    raw carries listing_id, title_address, title_desc_short, listing_price,
    features and the crawl-order columns. Counts, built area and price are
    parsed, the first listing per business key is kept, known ids are
    dropped, then the minimums are applied.
    """
    minimums = profile.STANDARD_PREFERENCES if minimums is None else minimums
    informs, price, units = price_columns()
    built, _ = area_columns("area_built")
    rows = spread(raw).select(
        "listing_id", *profile.BUSINESS_KEY, *order,
        count_value("dorms_qty").alias("dorms_qty"),
        count_value("baths_qty").alias("baths_qty"),
        built.alias("area_built"),
        price.alias("price_amt"),
        units.alias("price_amt_units"),
    ).withColumn("_crawl", F.lit(0))
    first = dedupe_first(rows, scope="_crawl", order=order)
    fresh = first.join(known.select(F.col("listing_id").cast("string").alias("listing_id")).distinct(), "listing_id", "left_anti")
    return fresh.where(meets(minimums)).select(
        "listing_id", "dorms_qty", "baths_qty", "area_built", "price_amt", "price_amt_units"
    )


def listing_price_history(crawl: Crawl) -> DataFrame:
    """Every listing's displayed price per run, with the price of its previous run.

    The price of a run is that of the run's first page of the listing in crawl
    order (a combinable minimum, so a hot listing reduces map-side). Runs follow
    their start times; changed is true when a previous run showed another
    price (NULL and text differ). The window sees one row per listing and run.
    """
    per_run = crawl.clean.groupBy("listing_id", "run_id").agg(
        F.min(F.struct("started_at", "search_id", "page_no", "card_pos", "fetch_id", "listing_price", "process_dt")).alias("_f")
    )
    w = Window.partitionBy("listing_id").orderBy(F.col("_f.started_at"), F.col("run_id"))
    prev = F.lag(F.col("_f.listing_price")).over(w)
    first = F.row_number().over(w) == 1
    return per_run.select(
        "listing_id",
        "run_id",
        F.col("_f.process_dt").alias("process_dt"),
        F.col("_f.listing_price").alias("listing_price"),
        F.when(~first, prev).alias("previous_price"),
        (~first & ~prev.eqNullSafe(F.col("_f.listing_price"))).alias("changed"),
    )
