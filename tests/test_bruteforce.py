"""Spark jobs against plain Python versions of the same rules, on real snapshots."""

import os
import re

import pyarrow.parquet as pq
import pytest

from casafeed import profile
from casafeed.operators import clean as C
from casafeed.operators import features as FT
from casafeed.operators.html import walk_detail, walk_index
from casafeed.plans.crawl import Crawl
from casafeed.sources.tables import Tables

FIRSTS = list(profile.REQUIRED_CLASSES) + [profile.DESCRIPTION_CLASS]


def chosen_details(folder):
    rows = pq.read_table(os.path.join(folder, "detail_pages.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["status"] != 200 or r["html"] is None:
            continue
        key = (r["run_id"], r["search_id"], r["page_no"], r["card_pos"], r["url"])
        cur = best.get(key)
        if cur is None or (r["fetched_at"], -r["fetch_id"]) > (cur["fetched_at"], -cur["fetch_id"]):
            best[key] = r
    return list(best.values())


def bag(members):
    out = {}
    for text in members:
        if text.count(":") == 1:
            k, v = text.split(":")
            out[k.strip()] = v.strip()
        else:
            out[text] = None
    return out


def count(features, label, bare_value=1):
    if label not in features:
        return None
    v = features[label]
    if v is None:
        return bare_value
    v = v.strip()
    if re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31:
        return int(v)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_features_and_counts_match_python(spark, data_dir, scale):
    sf01 = os.path.join(data_dir, scale)
    expected_pivot, expected_counts = {}, {}
    for r in chosen_details(sf01):
        firsts, _, _, members = walk_detail(r["html"], FIRSTS, profile.LOCATION_CLASS, "p", profile.FEATURES_CLASS, "li")
        if any(f is None for f in firsts[:4]):
            continue
        f = bag(members)
        expected_pivot[r["fetch_id"]] = (
            tuple(f.get(label) for _, label in profile.FEATURE_LABELS),
            tuple(label for _, label in profile.FEATURE_LABELS if label in f and f[label] is None),
        )
        expected_counts[r["fetch_id"]] = tuple(count(f, dict(profile.FEATURE_LABELS)[c]) for c in profile.COUNT_COLUMNS)
    raw = Crawl(Tables(spark, sf01)).raw
    got_pivot = {
        r["fetch_id"]: (tuple(r[c] for c, _ in profile.FEATURE_LABELS), tuple(r["bare_labels"]))
        for r in FT.pivot_features(raw).collect()
    }
    got_counts = {r["fetch_id"]: tuple(r[c] for c in profile.COUNT_COLUMNS) for r in C.parse_counts(raw).collect()}
    assert got_pivot == expected_pivot
    assert got_counts == expected_counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_links_match_python(spark, data_dir, scale):
    sf01 = os.path.join(data_dir, scale)
    rows = pq.read_table(os.path.join(sf01, "index_pages.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["status"] != 200 or r["html"] is None:
            continue
        key = (r["run_id"], r["search_id"], r["page_no"])
        cur = best.get(key)
        if cur is None or (r["fetched_at"], -r["page_fetch_id"]) > (cur["fetched_at"], -cur["page_fetch_id"]):
            best[key] = r
    want = []
    for (run, search, page), r in best.items():
        for pos, (_, state, href) in enumerate(walk_index(r["html"], profile.ITEM_CLASS, profile.LINK_CLASS)):
            if state == "ok":
                want.append((run, search, page, pos, href, profile.BASE_URL + href, page * profile.PAGE_STRIDE + pos))
    got = [tuple(r) for r in Crawl(Tables(spark, sf01)).links.collect()]
    assert sorted(got) == sorted(want)


def leading(text, accept):
    """How many characters from the start are accepted."""
    return next((i for i, c in enumerate(text) if not accept(c)), len(text))


def scan_area(text):
    """Whole area and unit: digits, dots and commas, then a unit, for which the number gives its last character up."""
    text = text or ""
    size = leading(text, lambda c: c.isdecimal() or c in ",.")
    rest = text[size:].lstrip()
    if not rest:
        size, rest = size - 1, text[size - 1 : size]
    if size < 1:
        return None, None
    whole, *decimals = text[:size].translate({ord("."): None}).split(",")
    if len(decimals) > 1 or not "".join([whole, *decimals]):
        return None, None
    return int(whole or "0"), rest[: leading(rest, lambda c: not c.isspace())]


def scan_money(text):
    """Amount and currency: a prefix, digits, and after one separator more digits."""
    text = text or ""
    start = leading(text, lambda c: not c.isdecimal())
    if start in (0, len(text)):
        return None, None
    number = text[start:]
    size = leading(number, str.isdecimal)
    amount = number[:size]
    if number[size : size + 1] in (",", "."):
        amount += number[size + 1 :][: leading(number[size + 1 :], str.isdecimal)]
    return int(amount), "ARS".join(text[:start].strip().split("$"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_areas_and_money_match_scans(spark, data_dir, scale):
    raw = Crawl(Tables(spark, os.path.join(data_dir, scale))).raw
    texts = {r["fetch_id"]: r for r in FT.pivot_features(raw).collect()}
    areas = {r["fetch_id"]: r for r in C.parse_areas(raw).collect()}
    expenses = {r["fetch_id"]: r for r in C.expense_fields(raw).collect()}
    prices = {r["fetch_id"]: r for r in C.price_fields(raw).collect()}
    shown = {r["fetch_id"]: r["listing_price"] for r in raw.select("fetch_id", "listing_price").collect()}
    for fid, t in texts.items():
        amount, units = scan_money(t["price_amt"])
        if shown[fid] == profile.HIDDEN_PRICE_TEXT:
            amount, units = None, None
        assert (prices[fid]["price_amt"], prices[fid]["price_amt_units"], prices[fid]["informs_price_ind"]) == (
            amount, units, amount is not None), t["price_amt"]
        for c in ("area_built", "area_not_built"):
            assert (areas[fid][c], areas[fid][f"{c}_units"]) == scan_area(t[c]), t[c]
        amount, units = scan_money(t["expenses_amt"])
        assert (expenses[fid]["expenses_amt"], expenses[fid]["expenses_amt_units"]) == (amount, units), t["expenses_amt"]
        assert expenses[fid]["expenses_ind"] == (amount is not None)
