"""Jobs on small tables, compared with the rows they should return."""

import datetime as dt

from casafeed.operators import detail as D
from casafeed.operators import features as FT
from casafeed.operators.known import known_ids, new_listings, tag_known
from casafeed.operators.links import first_n
from tests.helpers import DETAIL_SCHEMA, detail_html

AT = dt.datetime(2026, 3, 2, 8)


def pages(spark, *html):
    rows = [(i, 1, 1, 1, i, f"https://a.example/x--{i}", AT, AT, 200, h, None) for i, h in enumerate(html)]
    return D.parse_chosen_details(spark.createDataFrame(rows, DETAIL_SCHEMA))


def test_amenities_in_both_modes(spark):
    listings = D.extract_listings(pages(
        spark,
        detail_html("Calle 1", "Depto", "$ 1", ["Ascensor", "Gimnasio: No", "Pileta: Si", "Terraza:  No "]),
        detail_html("Calle 2", "Depto", "$ 1", []),
    ))

    def true_flags(corrected):
        rows = FT.amenity_flags(listings, corrected).orderBy("fetch_id").collect()
        assert all(v is not None for r in rows for v in r)
        return [{c for c, v in r.asDict().items() if v is True} for r in rows]

    assert true_flags(False) == [{"elevator_ind", "gym_ind", "pool_ind", "rooftop_ind"}, set()]
    assert true_flags(True) == [{"elevator_ind", "pool_ind"}, set()]


def test_optional_fields(spark):
    found = D.optional_fields(pages(
        spark,
        detail_html("Calle 1", "Depto", "$ 1", [], content="Luz.", location=["Esquina", "Centro", "Norte"]),
        detail_html("Calle 2", "Depto", "$ 1", [], content=None, location=["Esquina"]),
        detail_html("Calle 3", "Depto", "$ 1", []),
        "<p>no listing</p>",
    ))
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, "Luz.", "Esquina", "Centro"), (1, None, "Esquina", None), (2, "Frente.", None, None)]


def test_known_and_new_listings(spark):
    rows = spark.createDataFrame([("1",), ("01",), ("2",), ("2",)], "listing_id string")
    ids = known_ids(spark.createDataFrame([(1,), (1,), (3,)], "listing_id long"))
    assert sorted((r.listing_id, r.known) for r in tag_known(rows, ids).collect()) == [("01", False), ("1", True), ("2", False), ("2", False)]
    assert sorted(r.listing_id for r in new_listings(rows, ids).collect()) == ["01", "2", "2"]


def test_first_links_follow_the_crawl(spark):
    links = [(run, search, page, pos, "u") for run in (1, 2) for search in (2, 1) for page in (10, 9) for pos in range(run * 2)]
    table = spark.createDataFrame(links, "run_id long, search_id long, page_no int, card_pos int, url string")
    got = sorted(tuple(r) for r in first_n(table, 5).collect())
    want = [(run, i + 1, *r[1:]) for run in (1, 2) for i, r in enumerate(sorted(r for r in links if r[0] == run)[:5])]
    assert got == want
