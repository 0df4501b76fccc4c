"""Crawls of a stored and of a made-up site, and publication windows against plain Python."""

import os
from collections import defaultdict

import pytest

from casafeed import profile
from casafeed.plans import queries as Q
from casafeed.plans import site as ST
from casafeed.plans.crawl import Crawl
from casafeed.sources.tables import Tables
from tests.helpers import card, detail_html, index_html


def best_answers(table, fetch_id):
    best = {}
    for r in table.collect():
        rank = (r.status == 200 and r.html is not None, r.fetched_at, -r[fetch_id])
        if (r.run_id, r.url) not in best or rank > best[r.run_id, r.url][0]:
            best[r.run_id, r.url] = rank, r.status, r.html
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_site(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    t = Tables(spark, folder)
    index, details = best_answers(t.index_pages, "page_fetch_id"), best_answers(t.detail_pages, "fetch_id")
    rows = Q.site_crawl(spark, folder).collect()
    planned = [r for r in rows if r.card_pos is None]
    assert sorted(r[:3] + (r.url,) for r in planned) == sorted(tuple(r) for r in Q.frontier_urls(spark, folder).collect())
    for r in rows:
        good, status, html = (index if r.card_pos is None else details).get((r.run_id, r.url), ((False,), None, None))
        assert (r.ok, r.status, r.html) == (good[0], status, html)
    read = {r[:3] for r in planned if r.ok}
    links = {tuple(r) for r in Q.absolute_links(spark, folder).collect() if r[:3] in read}
    assert {r[:5] for r in rows if r.card_pos is not None} == links
    assert len({r[:4] for r in rows}) == len(rows)


def test_other_site_can_be_loaded(spark, scratch):
    # A made-up site: one index page with two cards, one of which leads nowhere.
    pages = {
        "https://a.example/1": (200, index_html([card("/x--1"), card("/x--2")]), None),
        profile.BASE_URL + "/x--1": (200, detail_html("Calle 1", "Depto", "$ 1.000", ["Cant. Baños: 1"]), None),
    }
    site = ST.live_site(lambda url: pages.get(url, (404, None, "not found")), partitions=2)
    frontier = spark.createDataFrame([(1, 1, n, f"https://a.example/{n}") for n in (1, 2)], "run_id long, search_id long, page_no int, url string")
    rows = ST.crawl_site(frontier, site, site, scratch).collect()
    assert sorted((r.page_no, -1 if r.card_pos is None else r.card_pos, r.status, r.ok) for r in rows) == [
        (1, -1, 200, True), (1, 0, 200, True), (1, 1, 404, False), (2, -1, 404, False)]
    loaded = Crawl(Tables(spark, scratch))
    assert [r.listing_id for r in loaded.raw.collect()] == ["1"]
    assert loaded.t.detail_pages.where("status = 404").first().error == "not found"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publication_windows(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    t = Tables(spark, folder)
    start = {r.run_id: r.started_at for r in t.crawl_runs.collect()}
    read = {(r.run_id, r.search_id) for r in t.index_pages.where("status = 200 and html is not null").collect()}
    seen, loaded = defaultdict(set), {}
    for r in Q.listing_links(spark, folder).collect():
        seen[r.url.split("--")[-1]].add((start[r.run_id], r.run_id, r.search_id))
    for r in t.listing_history.collect():
        loaded[str(r.listing_id)] = min(loaded.get(str(r.listing_id), r.process_dttm), r.process_dttm)
    want = {}
    for listing, sights in seen.items():
        first = min(sights)[:2]
        searches = {s for *run, s in sights if tuple(run) == first}
        earlier = [start[run] for run, search in read if search in searches and start[run] < first[0]]
        after = None if listing in loaded else max(earlier, default=None)
        want[listing] = (after, min(first[0], loaded.get(listing, first[0])), max(sights)[0], len({run for _, run, _ in sights}))
    assert {r[0]: r[1:] for r in Q.publication_windows(spark, folder).collect()} == want
