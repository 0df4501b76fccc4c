"""Page snapshots: the planned frontier, the fetch chosen per page, the status split.

Fetching is done elsewhere; these jobs read the stored snapshot tables
(index_pages, detail_pages) that the fetcher writes, one row per attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casafeed import profile

INDEX_PAGE_KEY = ("run_id", "search_id", "page_no")
DETAIL_LINK_KEY = ("run_id", "search_id", "page_no", "card_pos", "url")


def is_ok(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A fetch is parseable exactly when its status is 200 and it has a body."""
    status = F.col(status) if isinstance(status, str) else status
    html = F.col(html) if isinstance(html, str) else html
    return F.coalesce((status == 200) & html.isNotNull(), F.lit(False))


def page_urls(
    runs: DataFrame,
    searches: DataFrame,
    base: str = profile.BASE_URL,
    prefix: str = profile.INDEX_PATH_PREFIX,
    infix: str = profile.INDEX_PATH_INFIX,
) -> DataFrame:
    """Numbered result-page URLs for every run, saved search and planned page.

    runs carries run_id, first_page, last_page; searches carries search_id.
    The page range is expanded with sequence(), so no page table is needed; a
    run whose first page is above its last gives no rows. The search list is
    one row per saved search and is broadcast.
    """
    pages = runs.where(F.col("first_page") <= F.col("last_page")).select(
        "run_id", F.explode(F.sequence("first_page", "last_page")).alias("page_no")
    )
    out = pages.crossJoin(F.broadcast(searches.select("search_id").distinct()))
    url = F.concat(
        F.lit(base + prefix), F.col("search_id").cast("string"), F.lit(infix), F.col("page_no").cast("string")
    )
    return out.select("run_id", "search_id", F.col("page_no").cast("int").alias("page_no"), url.alias("url"))


def fetch_pages(index_pages: DataFrame) -> DataFrame:
    """The chosen fetch of every index page (run, search, page number).

    The latest successful fetch wins, ties by smaller page_fetch_id; a page with
    no successful fetch keeps its latest attempt, marked ok false. fetches is
    the number of attempts stored for the page.
    """
    ok = is_ok()
    w = Window.partitionBy(*INDEX_PAGE_KEY)
    order = w.orderBy(ok.desc(), F.col("fetched_at").desc(), F.col("page_fetch_id").asc())
    return (
        index_pages.withColumn("ok", ok)
        .withColumn("fetches", F.count(F.lit(1)).over(w))
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select(*INDEX_PAGE_KEY, "page_fetch_id", "url", "status", "html", "error", "ok", "fetches")
    )


def ok_filter() -> Column:
    """is_ok as a filter: without the coalesce, so it reaches the Parquet reader."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def ok_fetches(detail_pages: DataFrame) -> DataFrame:
    """Detail fetches that can be parsed."""
    return detail_pages.where(ok_filter())


def choose_latest(df: DataFrame, key=DETAIL_LINK_KEY) -> DataFrame:
    """One row per link: the latest fetch, ties by smaller fetch_id.

    Exact copies of a fetch tie on both and collapse to one. The filter on
    row_number lets Spark cut each group to one row before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("fetch_id").asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fetch_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """The stored snapshot to parse for every followed link with a successful fetch."""
    cols = ["fetch_id", "run_id", "search_id", "page_no", "card_pos", "url", "fetched_at", "landed_at", "status", "html"]
    return choose_latest(ok_fetches(detail_pages).select(*cols))


def failed_detail_links(detail_pages: DataFrame) -> DataFrame:
    """Links whose every fetch failed, with the status or error of the last attempt."""
    narrow = detail_pages.select(*DETAIL_LINK_KEY, "fetch_id", "fetched_at", "status", "error", is_ok().alias("ok"))
    per_link = narrow.groupBy(*DETAIL_LINK_KEY).agg(
        F.max("ok").alias("any_ok"),
        F.max_by(F.struct("status", "error"), F.struct("fetched_at", F.negative("fetch_id"))).alias("last"),
    )
    return per_link.where(~F.col("any_ok")).select(
        *DETAIL_LINK_KEY, F.col("last.status").alias("status"), F.col("last.error").alias("error")
    )


def failure_reason(status: Column, error: Column) -> Column:
    """A one-element reason list for a failed fetch."""
    text = (
        F.when(status.isNull(), F.concat(F.lit("no response: "), F.coalesce(error, F.lit("unknown error"))))
        .when(status != 200, F.concat(F.lit("status "), status.cast("string")))
        .otherwise(F.lit("empty body"))
    )
    return F.array(text)


def rejected_index_pages(fetches: DataFrame) -> DataFrame:
    """Index pages of fetch_pages without a successful fetch, with the status or error of the last one."""
    reasons = failure_reason(F.col("status"), F.col("error")).alias("reasons")
    return fetches.where(~F.col("ok")).select("run_id", F.lit("index").alias("stage"), "url", reasons)


def rejected_detail_links(detail_pages: DataFrame) -> DataFrame:
    """Links that fetch_detail_pages leaves out, with the status or error of the last fetch."""
    reasons = failure_reason(F.col("status"), F.col("error")).alias("reasons")
    return failed_detail_links(detail_pages).select("run_id", F.lit("detail").alias("stage"), "url", reasons)


def ok_pages(index_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Every distinct stored fetch, index and detail, with its parseable flag."""
    index = index_pages.select(
        F.lit("index").alias("kind"), F.col("page_fetch_id").alias("fetch_id"), "url", "status", is_ok().alias("ok")
    )
    detail = (
        detail_pages.select(F.lit("detail").alias("kind"), "fetch_id", "url", "status", is_ok().alias("ok"))
        .dropDuplicates(["fetch_id"])
    )
    return index.unionByName(detail)


# DuckDB SQL stating what the page jobs return, over views named after the
# input tables; used to test the jobs above.
PAGE_URLS_SQL = f"""
SELECT r.run_id, s.search_id, CAST(g.page_no AS INTEGER) AS page_no,
       '{profile.BASE_URL}{profile.INDEX_PATH_PREFIX}' || CAST(s.search_id AS VARCHAR) || '{profile.INDEX_PATH_INFIX}' || CAST(g.page_no AS VARCHAR) AS url
FROM crawl_runs r
CROSS JOIN (SELECT DISTINCT search_id FROM index_pages) s
CROSS JOIN LATERAL (SELECT unnest(generate_series(r.first_page, r.last_page)) AS page_no) g
WHERE r.first_page <= r.last_page
"""

FETCH_PAGES_SQL = """
WITH f AS (
  SELECT *, coalesce(status = 200 AND html IS NOT NULL, false) AS ok,
         count(*) OVER (PARTITION BY run_id, search_id, page_no) AS fetches,
         row_number() OVER (PARTITION BY run_id, search_id, page_no
                            ORDER BY coalesce(status = 200 AND html IS NOT NULL, false) DESC, fetched_at DESC, page_fetch_id) AS rn
  FROM index_pages
)
SELECT run_id, search_id, page_no, page_fetch_id, url, status, html, error, ok, fetches FROM f WHERE rn = 1
"""

FETCH_DETAIL_PAGES_SQL = """
WITH f AS (
  SELECT DISTINCT fetch_id, run_id, search_id, page_no, card_pos, url, fetched_at, landed_at, status, html
  FROM detail_pages WHERE status = 200 AND html IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, search_id, page_no, card_pos, url
                               ORDER BY fetched_at DESC, fetch_id) AS rn
  FROM f
)
SELECT fetch_id, run_id, search_id, page_no, card_pos, url, fetched_at, landed_at, status, html FROM r WHERE rn = 1
"""

OK_PAGES_SQL = """
SELECT 'index' AS kind, page_fetch_id AS fetch_id, url, status, coalesce(status = 200 AND html IS NOT NULL, false) AS ok
FROM index_pages
UNION ALL
SELECT DISTINCT 'detail' AS kind, fetch_id, url, status, coalesce(status = 200 AND html IS NOT NULL, false) AS ok
FROM detail_pages
"""

LISTING_ID_FROM_URL_SQL = """
SELECT url, string_split(url, '--')[-1] AS listing_id FROM (SELECT DISTINCT url FROM detail_pages)
"""
