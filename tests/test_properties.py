"""Properties: parsers never fail, the walker survives any markup, pages round-trip."""

import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions import numbers as N
from casafeed.operators import clean as C
from casafeed.operators import detail as D
from casafeed.operators.html import walk_detail, walk_index
from casafeed.schemas import CLEAN_COLUMNS
from tests.helpers import DETAIL_SCHEMA, detail_html

FIRSTS = list(profile.REQUIRED_CLASSES) + [profile.DESCRIPTION_CLASS]
PIECES = st.sampled_from(list("0123456789.,$ USDm² +-_aé:<>/&;\u00a0") + ["U$S", "Desde", "m2", "٣"])
TEXTS = st.lists(PIECES, max_size=12).map("".join)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXTS, min_size=200, max_size=200))
def test_parsers_never_fail(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    s = F.col("s")
    out = df.select(
        N.parse_count(s).alias("a"), N.parse_area(s).alias("b"), N.parse_area_corrected(s).alias("c"),
        N.parse_money(s).alias("d"), N.parse_money_corrected(s).alias("e"),
        N.normalize_currency(s).alias("f"), N.normalize_currency_corrected(s).alias("g"),
        N.parse_local_number(s).alias("h"),
    )
    assert len(out.collect()) == len(texts) + 1


TAGS = st.sampled_from(["<p>", "</p>", "<li>", "</li>", "<div class='location-container'>", "</div>",
                        "<ul class='property-features'>", "</ul>", "<script>", "</script>", "<!--", "-->",
                        "<br>", "<b>", "&amp;", "&nbsp;", "<a class='card' href='/x--1'>", "</a>",
                        "<div class='listing__item'>", "<h2 class='titlebar__title'>", "</h2>", "x", " ", "<"])


@settings(max_examples=200, deadline=None)
@given(st.lists(TAGS, max_size=40))
def test_walker_never_fails(parts):
    html = "".join(parts)
    firsts, _, children, members = walk_detail(html, FIRSTS, profile.LOCATION_CLASS, "p", profile.FEATURES_CLASS, "li")
    assert len(firsts) == len(FIRSTS)
    assert all(isinstance(m, str) for m in members)
    walk_index(html, profile.ITEM_CLASS, profile.LINK_CLASS)


def test_walker_reads_every_stored_page(data_dir):
    # Raw pages of other sites: malformed markup, entities, scripts holding tags.
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "pages.parquet"), columns=["html"])
    for html in table.column("html").to_pylist():
        if html is not None:
            walk_detail(html, FIRSTS, profile.LOCATION_CLASS, "p", profile.FEATURES_CLASS, "li")
            walk_index(html, "ad", "ad")


WORDS = st.text(st.sampled_from(list("abcdeé ñÁ0123456789.,")), min_size=1, max_size=20).map(str.strip).filter(bool)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS, st.integers(0, 9), st.integers(1, 9), st.integers(10, 999), st.integers(1, 9999)),
                min_size=30, max_size=30))
def test_rendered_listings_round_trip(spark, listings):
    import datetime as dt

    rows = []
    for i, (address, title, dorms, baths, area, price) in enumerate(listings):
        # Made-up listings rendered into the site's markup for the test.
        html = detail_html(address, title, f"$ {price}", [
            f"Cant. Dormitorios: <strong>{dorms}</strong>", f"Cant. Baños: {baths}",
            f"Sup. Cubierta: {area} m2", f"Precio: $ {price}",
        ], location=[address, "Centro"])
        t = dt.datetime(2026, 3, 2, 8, 0, 0)
        rows.append((i, 1, 1, 1, i, f"{profile.BASE_URL}/x--{i}", t, t, 200, html, None))
    pages = spark.createDataFrame(rows, DETAIL_SCHEMA)
    runs = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 8, 0, 0))], "run_id long, started_at timestamp")
    clean = C.clean_listings(D.extract_listings(D.parse_chosen_details(pages)), runs).collect()
    got = sorted((r["fetch_id"], r["title_address"], r["title_desc_short"], r["dorms_qty"], r["baths_qty"],
                  r["area_built"], r["price_amt"], r["address_detail"]) for r in clean)
    want = [(i, a, t, d, b, ar, p, a) for i, (a, t, d, b, ar, p) in enumerate(listings)]
    assert got == want
    assert len(CLEAN_COLUMNS) == 37
