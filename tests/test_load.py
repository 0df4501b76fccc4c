"""The load: a small multi-run scenario, the replay against a run-by-run loop, laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.operators.dedupe import dedupe_first, dropped_duplicates
from casafeed.operators.known import known_ids
from casafeed.plans import load as LD
from casafeed.plans.crawl import Crawl
from casafeed.schemas import CLEAN_SCHEMA
from casafeed.sources import sinks
from casafeed.sources.tables import Tables
from tests.helpers import DETAIL_SCHEMA, INDEX_SCHEMA, RUNS_SCHEMA, card, detail_html, index_html

# (run, card position, id, business key letter, displayed price); made up for the test.
SCENARIO = [
    (1, 0, "101", "A", "100"), (1, 1, "102", "A", "100"), (1, 2, "103", "A", "120"), (1, 3, "104", "B", "200"),
    (2, 0, "101", "A", "100"), (2, 1, "105", "A", "100"), (2, 2, "104", "B", "250"), (2, 3, "106", "B", "200"),
    (3, 0, "106", "B", "200"),
]


def write_scenario(spark, folder, rows=SCENARIO, history_ids=()):
    start = dt.datetime(2026, 3, 2, 8, 0, 17, 520000)
    runs = sorted({r[0] for r in rows})
    spark.createDataFrame(
        [(r, start + dt.timedelta(days=r), "scheduled", 1, 1) for r in runs], RUNS_SCHEMA
    ).write.parquet(os.path.join(folder, "crawl_runs.parquet"))
    index, detail = [], []
    for r in runs:
        mine = [x for x in rows if x[0] == r]
        html = index_html([card(f"/depto-{key.lower()}--{lid}") for _, _, lid, key, _ in mine])
        index.append((r * 10, r, 1, 1, "u", start + dt.timedelta(days=r), 200, html, None))
        for _, pos, lid, key, price in mine:
            page = detail_html(f"Calle {key}", f"Depto {key}", f"$ {price}.000",
                               ["Cant. Dormitorios: 2", "Cant. Baños: 2", "Sup. Cubierta: 120 m2", f"Precio: $ {price}.000"])
            url = f"{profile.BASE_URL}/depto-{key.lower()}--{lid}"
            t = start + dt.timedelta(days=r, minutes=pos)
            detail.append((r * 100 + pos, r, 1, 1, pos, url, t, t, 200, page, None))
    spark.createDataFrame(index, INDEX_SCHEMA).write.parquet(os.path.join(folder, "index_pages.parquet"))
    spark.createDataFrame(detail, DETAIL_SCHEMA).write.parquet(os.path.join(folder, "detail_pages.parquet"))
    hist = spark.createDataFrame([], CLEAN_SCHEMA)
    if history_ids:
        hist = spark.createDataFrame([(i,) for i in history_ids], "listing_id string").select(
            *[F.col("listing_id") if f.name == "listing_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields]
        )
    hist.write.parquet(os.path.join(folder, "listing_history.parquet"))
    return Tables(spark, folder)


def test_scenario_loads_expected_ids(spark, scratch):
    t = write_scenario(spark, os.path.join(scratch, "in"))
    crawl = Crawl(t)
    appended = crawl.appended(t.listing_history)
    got = sorted((r["run_id"], r["listing_id"]) for r in appended.collect())
    assert got == [(1, "101"), (1, "103"), (1, "104"), (2, "106")]


def test_dedupe_before_known_check_does_not_commute(spark, scratch):
    t = write_scenario(spark, os.path.join(scratch, "in"))
    crawl = Crawl(t)
    ids = {r["listing_id"] for r in crawl.appended(t.listing_history).collect()}
    assert "105" not in ids


def test_load_job_is_idempotent(spark, scratch):
    t = write_scenario(spark, os.path.join(scratch, "in"))
    paths = [os.path.join(scratch, p) for p in ("history", "rejects", "counts")]
    first = LD.load_listings_job(Crawl(t), *paths)
    assert first.appended.count() == 4
    again = LD.load_listings_job(Crawl(t), *paths)
    assert again.appended.count() == 0
    assert spark.read.parquet(paths[0]).count() == 4
    assert "process_dt=" in "".join(os.listdir(paths[0]))
    counts = {(r["run_id"], r["stage"]): r["row_count"] for r in again.counts.collect()}
    assert counts[(1, "links")] == 4 and counts[(1, "deduped")] == 3 and counts[(1, "new")] == 3
    assert counts[(3, "new")] == 0


def sequential_replay(deduped_rows, runs_order, known):
    """The load as a loop over runs, each dropping ids known before it."""
    known = set(known)
    out = []
    for run in runs_order:
        batch = [r for r in deduped_rows if r["run_id"] == run]
        new = [r for r in batch if r["listing_id"] not in known]
        out += [(r["run_id"], r["fetch_id"]) for r in new]
        known |= {r["listing_id"] for r in new}
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_run_by_run_loop(spark, data_dir, scale):
    t = Tables(spark, os.path.join(data_dir, scale))
    crawl = Crawl(t)
    deduped = crawl.deduped.select("run_id", "fetch_id", "listing_id").collect()
    order = [r["run_id"] for r in t.crawl_runs.orderBy("started_at", "run_id").collect()]
    history = [r["listing_id"] for r in known_ids(t.listing_history).collect()]
    want = sequential_replay(deduped, order, history)
    got = sorted((r["run_id"], r["fetch_id"]) for r in crawl.appended(t.listing_history).collect())
    assert got == want


def test_dropped_plus_kept_is_everything(spark, sf01):
    clean = Crawl(Tables(spark, sf01)).clean
    kept = {r["fetch_id"] for r in dedupe_first(clean).collect()}
    dropped = dropped_duplicates(clean).collect()
    assert kept.isdisjoint({r["fetch_id"] for r in dropped})
    assert len(kept) + len(dropped) == clean.count()
    assert all(r["kept_fetch_id"] in kept for r in dropped)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    t = Tables(spark, sf01)
    base = sorted(r["fetch_id"] for r in Crawl(t).deduped.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(r["fetch_id"] for r in Crawl(Tables(spark, sf01)).deduped.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_stage_counts_never_grow(spark, sf01):
    t = Tables(spark, sf01)
    rows = LD.stage_counts(Crawl(t), t.listing_history).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], {})[r["stage"]] = r["row_count"]
    assert len(rows) == t.crawl_runs.count() * len(LD.STAGES)
    for stages in by_run.values():
        values = [stages[s] for s in LD.STAGES]
        assert values == sorted(values, reverse=True)


def test_rejects_cover_every_unusable_link(spark, sf01):
    t = Tables(spark, sf01)
    crawl = Crawl(t)
    rejects = LD.quarantine_rejects(crawl)
    link_rejects = rejects.where("stage = 'link'").count()
    items = crawl.items
    assert items.count() == crawl.links.count() + link_rejects
    assert rejects.where(F.size("reasons") == 0).count() == 0


def test_reposts_point_to_another_id(spark, sf01):
    t = Tables(spark, sf01)
    crawl = Crawl(t)
    rows = LD.cross_run_reposts(crawl.appended(t.listing_history), t.listing_history).collect()
    assert rows and all(r["new_id"] != r["old_id"] for r in rows)


def test_known_among_equals_all_known_ids(spark, sf01):
    from casafeed.operators.known import known_among

    t = Tables(spark, sf01)
    rows = Crawl(t).deduped
    small = {r["listing_id"] for r in rows.join(known_among(t.listing_history, rows), "listing_id", "left_anti").collect()}
    large = {r["listing_id"] for r in rows.join(known_among(t.listing_history, rows, max_ids=0), "listing_id", "left_anti").collect()}
    assert small == large and small


def test_price_history_against_a_loop(spark, sf01):
    t = Tables(spark, sf01)
    crawl = Crawl(t)
    got = sorted((r["listing_id"], r["run_id"], r["listing_price"], r["previous_price"], r["changed"])
                 for r in LD.listing_price_history(crawl).collect())
    rows = crawl.clean.select("listing_id", "run_id", "started_at", "search_id", "page_no", "card_pos", "fetch_id",
                              "listing_price").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["started_at"], r["run_id"], r["search_id"], r["page_no"], r["card_pos"], r["fetch_id"])):
        first.setdefault((r["listing_id"], r["run_id"]), r)
    want = []
    by_id = {}
    for (lid, run), r in first.items():
        by_id.setdefault(lid, []).append(r)
    for lid, runs in by_id.items():
        runs.sort(key=lambda r: (r["started_at"], r["run_id"]))
        prev = None
        for i, r in enumerate(runs):
            p = prev if i else None
            want.append((lid, r["run_id"], r["listing_price"], p, bool(i) and p != r["listing_price"]))
            prev = r["listing_price"]
    assert got == sorted(want)


def test_odd_rows_load_and_quarantine(spark, scratch):
    # Made-up crawl of one run with odd rows: a re-delivered copy, a failed fetch and its retry,
    # a link without href, a page missing its price, a link whose fetches all failed, a repeated key.
    start = dt.datetime(2026, 3, 2, 8, 0, 17)
    folder = os.path.join(scratch, "odd-in")
    spark.createDataFrame([(1, start, "scheduled", 1, 1)], RUNS_SCHEMA).write.parquet(os.path.join(folder, "crawl_runs.parquet"))
    hrefs = ["/d--201", "/d--202", None, "/d--203", "/d--204", "/d--205", "/d--206"]
    html = index_html([card(h) for h in hrefs])
    spark.createDataFrame([(10, 1, 1, 1, "u", start, 200, html, None)], INDEX_SCHEMA).write.parquet(
        os.path.join(folder, "index_pages.parquet"))
    feats = ["Cant. Baños: 2", "Precio: $ 100.000"]
    page_a = detail_html("Calle A", "Depto A", "$ 100.000", feats)
    page_b = detail_html("Calle B", "Depto B", "$ 200.000", feats)
    no_price = page_b.replace('<p class="titlebar__price">$ 200.000</p>', "")
    url = lambda h: profile.BASE_URL + h
    t = lambda m: start + dt.timedelta(minutes=m)
    detail = [
        (1, 1, 1, 1, 0, url("/d--201"), t(1), t(1), 200, page_a, None),
        (1, 1, 1, 1, 0, url("/d--201"), t(1), t(1), 200, page_a, None),
        (2, 1, 1, 1, 1, url("/d--202"), t(2), t(2), 200, page_b, None),
        (3, 1, 1, 1, 3, url("/d--203"), t(3), t(3), 500, "<p>error</p>", None),
        (4, 1, 1, 1, 3, url("/d--203"), t(4), t(4), 200, page_b.replace("Calle B", "Calle C"), None),
        (5, 1, 1, 1, 4, url("/d--204"), t(5), t(5), 200, no_price, None),
        (6, 1, 1, 1, 5, url("/d--205"), t(6), t(6), None, None, "timeout"),
        (7, 1, 1, 1, 6, url("/d--206"), t(7), t(7), 200, page_a, None),
    ]
    spark.createDataFrame(detail, DETAIL_SCHEMA).write.parquet(os.path.join(folder, "detail_pages.parquet"))
    spark.createDataFrame([], CLEAN_SCHEMA).write.parquet(os.path.join(folder, "listing_history.parquet"))
    crawl = Crawl(Tables(spark, folder))
    appended = sorted(r["listing_id"] for r in crawl.appended(None).collect())
    assert appended == ["201", "202", "203"]
    rejects = sorted((r["stage"], r["url"]) for r in LD.quarantine_rejects(crawl).collect())
    assert rejects == [("detail", url("/d--205")), ("link", None), ("required", url("/d--204"))]
    counts = {r["stage"]: r["row_count"] for r in LD.stage_counts(crawl, None).collect()}
    assert counts == {"links": 6, "fetched": 5, "extracted": 4, "deduped": 3, "new": 3}


def test_repeated_load_changes_nothing(spark, sf01, scratch):
    paths = [os.path.join(scratch, p) for p in ("history", "rejects", "counts")]

    def load(mode="historical"):
        LD.load_listings_job(Crawl(Tables(spark, sf01), mode), *paths)
        return [sorted(map(tuple, spark.read.parquet(p).select(sorted(spark.read.parquet(p).columns)).collect()), key=repr) for p in paths]

    first = load()
    assert all(first) and load() == first
    with pytest.raises(sinks.ColumnTypeError):
        load("corrected")
    assert spark.read.parquet(paths[0]).count() == len(first[0])


def test_counts_of_a_load_equal_stage_counts(spark, sf01, scratch):
    t = Tables(spark, sf01)
    result = LD.load_listings_job(Crawl(t), os.path.join(scratch, "history"), seed_history=t.listing_history)
    want = sorted(map(tuple, LD.stage_counts(Crawl(t), t.listing_history).collect()))
    assert sorted(map(tuple, result.counts.collect())) == want
    rejects = LD.quarantine_rejects(Crawl(t)).collect()
    assert sorted(map(repr, result.rejects.drop("batch").collect())) == sorted(map(repr, rejects))


def test_pages_that_arrive_later_are_loaded(spark, scratch):
    folder = os.path.join(scratch, "in")
    t = write_scenario(spark, folder)
    late = t.detail_pages.where("fetch_id = 200")
    early = Tables(spark, folder)
    early._cache["detail_pages"] = t.detail_pages.join(late, "fetch_id", "left_anti").select(t.detail_pages.columns)
    path = os.path.join(scratch, "history")
    LD.load_listings_job(Crawl(early), path)
    again = LD.load_listings_job(Crawl(t), path)
    loads = spark.read.parquet(f"{path}_loads").where("load_id = 1 and done").collect()
    assert [r.run_id for r in loads] == [2]
    assert again.appended.count() == 0  # its listing is known from the first run


def test_repeated_checked_load_keeps_refusals(spark, sf01, scratch):
    t = Tables(spark, sf01)

    def refused():
        rows = LD.load_checked_job(Crawl(t), t.target_limits, os.path.join(scratch, "history"), seed_history=t.listing_history)
        return sorted(map(repr, rows.collect()))

    first = refused()
    assert first and refused() == first


def test_one_run_equals_a_step_of_the_replay(spark, sf01, scratch):
    t = Tables(spark, sf01)
    crawl = Crawl(t)
    run = LD.latest_run_with_pages(crawl)
    known = {str(r.listing_id) for r in t.listing_history.select("listing_id").collect()}
    want = sorted(r.listing_url for r in crawl.deduped.where(F.col("run_id") == run).collect() if r.listing_id not in known)
    path = os.path.join(scratch, "history")
    rows = LD.load_run_job(crawl, run, path, seed_history=t.listing_history)
    assert sorted(r.listing_url for r in rows.collect()) == want and want
    assert spark.read.parquet(path).count() == len(want)
    assert LD.load_run_job(crawl, run, path, seed_history=t.listing_history).count() == 0
