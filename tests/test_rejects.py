"""Jobs that write what they leave out: kept and rejected rows make up the input."""

import os

import pytest
from pyspark.sql import functions as F
from casafeed.plans import queries as Q
from casafeed.sources import sinks
from casafeed.sources.pages import DETAIL_LINK_KEY, INDEX_PAGE_KEY
from casafeed.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kept_and_rejected_make_up_the_input(spark, data_dir, scratch, scale):
    folder = os.path.join(data_dir, scale)
    t = Tables(spark, folder)

    def run(job):
        path = os.path.join(scratch, job.__name__)
        kept = job(spark, folder, path)
        rejects = sinks.read_rejects(spark, path).collect()
        assert all(r.reasons and all(r.reasons) for r in rejects)
        return kept, rejects

    pages, rejects = run(Q.chosen_index_pages)
    assert pages.where("ok").count() + len(rejects) == t.index_pages.select(*INDEX_PAGE_KEY).distinct().count()
    assert sorted(r.url for r in rejects) == sorted(r.url for r in pages.where("not ok").collect())

    links, rejects = run(Q.chosen_detail_pages)
    assert links.count() + len(rejects) == t.detail_pages.select(*DETAIL_LINK_KEY).distinct().count()

    checked, rejects = run(Q.required_fields)
    rows = checked.collect()
    assert len(rows) == links.count() and sum(not r.kept for r in rows) == len(rejects)
    assert sorted(r.reasons for r in rejects) == sorted([f"missing {m}" for m in r.missing] for r in rows if not r.kept)

    listings, same = run(Q.raw_listings)
    assert sorted(r.fetch_id for r in listings.collect()) == sorted(r.fetch_id for r in rows if r.kept)
    assert sorted(map(repr, same)) == sorted(map(repr, rejects))


def test_run_stamps(spark, sf01):
    """Every listing carries the UTC day and second at which its run started."""
    runs = {r.run_id: r for r in Tables(spark, sf01).crawl_runs.select("run_id", F.unix_micros("started_at").alias("at")).collect()}
    rows = Q.run_stamps(spark, sf01)
    rows = rows.withColumns({"second": F.unix_micros("process_dttm"), "day": F.unix_date("process_dt")}).collect()
    pages = {r.fetch_id: r.run_id for r in Tables(spark, sf01).detail_pages.select("fetch_id", "run_id").collect()}
    assert rows
    for r in rows:
        at = runs[pages[r.fetch_id]].at
        assert r.second == at // 1_000_000 * 1_000_000 and r.day == at // 86_400_000_000
