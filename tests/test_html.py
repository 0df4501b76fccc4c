"""The page walker on small pages, including broken markup."""

import time
import tracemalloc

import pytest
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.operators.html import DETAIL_FIELDS, PageWalker, _map_pages, parse_detail_pages, walk_detail, walk_index

FIRSTS = [
    "titlebar__address", "titlebar__title", "section-description--title", "titlebar__price",
    "section-description--content",
]


def detail(html):
    return walk_detail(html, FIRSTS, profile.LOCATION_CLASS, "p", profile.FEATURES_CLASS, "li")


INDEX = """
<div class="listing__item"><a class="card" href="/depto-centro--101">A</a></div>
<div class="listing__item featured"><a href="/ad">x</a><a class="card big" href="/depto-norte--102">B</a></div>
<div class="listing__item"><a class="card">no href</a><a class="card" href="/ignored--103">C</a></div>
<div class="listing__item">no link</div>
"""

DETAIL = """
<h2 class="titlebar__address">Calle Uno 100</h2>
<h2 class="titlebar__title">Departamento en Centro</h2>
<h3 class="section-description--title">Luminoso</h3>
<p class="titlebar__price"> $ 250.000 </p>
<div class="section-description--content">Frente. <br> Con balcón.</div>
<div class="location-container"><p>Calle Uno 100, piso 3</p><p>Centro</p></div>
<ul class="property-features">
  <li>Cant. Dormitorios: <strong>2</strong></li>
  <li>Cant. Baños: <strong>1</strong></li>
  <li>Sup. Cubierta: <strong>105,5 m2</strong></li>
  <li>Precio: <strong>$ 250.000</strong></li>
</ul>
<ul class="property-features"><li>Ascensor</li><li>Cant. Baños: 2</li></ul>
"""


def test_index_items():
    items = walk_index(INDEX, "listing__item", "card")
    assert [(s, h) for _, s, h in items] == [
        ("ok", "/depto-centro--101"),
        ("ok", "/depto-norte--102"),
        ("no_href", None),
        ("no_card", None),
    ]
    assert items[0][0] == "A"


def test_detail_fields():
    firsts, loc, children, members = detail(DETAIL)
    assert firsts == ["Calle Uno 100", "Departamento en Centro", "Luminoso", "$ 250.000", "Frente.Con balcón."]
    assert loc == "Calle Uno 100, piso 3Centro"
    assert children == ["Calle Uno 100, piso 3", "Centro"]
    assert members == [
        "Cant. Dormitorios:2", "Cant. Baños:1", "Sup. Cubierta:105,5 m2", "Precio:$ 250.000", "Ascensor", "Cant. Baños: 2",
    ]


def test_comments_scripts_and_entities():
    html = (
        "<script>var s = '<p class=\"titlebar__price\">$ 1</p>';</script>"
        "<!-- <h2 class='titlebar__address'>hidden</h2> -->"
        "<h2 class='titlebar__address'>A &amp; B&nbsp;</h2><style>.titlebar__title{}</style>"
    )
    firsts, loc, children, members = detail(html)
    assert firsts[0] == "A & B"
    assert firsts[1] is None and firsts[3] is None
    assert loc is None and children is None and members == []


def test_unclosed_paragraphs_and_items():
    html = (
        "<div class='location-container'><p>Calle 1<p>Centro</div><p>outside"
        "<ul class='property-features'><li>Pileta<li>Estado: Bueno</ul>"
    )
    _, loc, children, members = detail(html)
    assert children == ["Calle 1", "Centro"]
    assert loc == "Calle 1Centro"
    assert members == ["Pileta", "Estado: Bueno"]


def test_empty_element_counts_as_present():
    firsts, *_ = detail("<p class='titlebar__price'></p><br class='titlebar__title'>")
    assert firsts[3] == "" and firsts[1] == ""


def test_nested_items_each_count():
    html = "<div class='listing__item'><div class='listing__item'><a class='card' href=''>x</a></div></div>"
    items = walk_index(html, "listing__item", "card")
    assert [(s, h) for _, s, h in items] == [("ok", ""), ("ok", "")]


def test_nested_feature_blocks_list_items_once():
    html = "<div class='property-features'><ul class='property-features'><li>a</li></ul><li>b</li></div>"
    *_, members = detail(html)
    assert members == ["a", "b"]


def test_unknown_sections_are_comments():
    page = '<div class="x">a<![x y]>b<![CDATA[c]]>d<![</div>'
    firsts, *_ = walk_detail(page, ("x",), "c", "p", "g", "li")
    assert firsts[0].startswith("ab")


@pytest.mark.parametrize("page", [
    "<div>" * 16_000 + "<p>a" * 16_000,
    "<p><button>" + "<div>" * 16_000 + "</i>" * 16_000,
    "<ul><li>" + "<b>" * 16_000 + "<ol><li>" * 8_000,
])
def test_deep_pages_take_linear_time(page):
    start = time.process_time()
    walk_detail(page, ("x",), "c", "p", "g", "li")
    assert time.process_time() - start < 2


def peak_memory(html):
    """Fields of a page that hold the most memory its Python process used since it read its first page."""
    if not tracemalloc.is_tracing():
        tracemalloc.start()
    peak = tracemalloc.get_traced_memory()[1]
    if html.startswith("last"):
        tracemalloc.stop()
    return [str(peak)], None, None, []


def test_memory_does_not_grow_with_the_batch(spark):
    peaks = []
    for n in (400, 4000):
        place = F.when(F.col("id") == n - 1, "last").otherwise(F.lpad(F.col("id").cast("string"), 4, "0"))
        pages = spark.range(n, numPartitions=1).select("id", F.repeat(place, F.lit(10_000)).alias("html"))
        parsed = _map_pages(pages, "html", DETAIL_FIELDS, peak_memory)
        rows, peak = parsed.agg(F.count("id"), F.max(F.col("firsts")[0].cast("long"))).first()
        assert rows == n
        peaks.append(peak)
    assert peaks[1] < 1.5 * peaks[0], peaks


def test_pages_are_parsed_once_and_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, DETAIL, "a"), (2, None, "b"), (3, "<p>", None)], "id int, html string, url string")
    parsed = parse_detail_pages(pages, FIRSTS, profile.LOCATION_CLASS, "p", profile.FEATURES_CLASS, "li")
    assert parsed.columns == ["id", "url", "firsts", "container_text", "container_children", "members"]
    rows = {r.id: tuple(r)[1:] for r in parsed.where("url is null or size(members) > 0 or firsts is null").collect()}
    assert rows == {1: ("a", *detail(DETAIL)), 2: ("b", None, None, None, None), 3: (None, *detail("<p>"))}
    plan = parsed.where("size(members) > 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 1


@pytest.mark.parametrize("odd", [
    "", "<b title='x'>", "<b title=x>", '<b title="&amp;">', "<B>", "<br/>", "<!-- a -- b -->", "<!-->", "< b", "</ b>", "<title>a<b></title>",
    "<script>a</SCRIPT>", "<script>'</p>'</script>", "<style><!-- </style>", "<?pi?>", "<![x]>", "&lt", "<p", '<p class="a',
])
def test_plain_markup_reads_like_any_other(odd):
    """Pages give the same fields whether the pattern or the tokenizer reads them."""
    for html in (DETAIL + odd + DETAIL, odd + DETAIL, DETAIL.replace("Calle", odd + "Calle")):
        w = PageWalker(first_classes=FIRSTS, container_class=profile.LOCATION_CLASS, child_tag="p",
                       group_class=profile.FEATURES_CLASS, member_tag="li")
        w._read_plain = lambda html: 0
        w.read(html)
        children = None if w.children is None else [b.text() for b in w.children]
        location = None if w.container is None else w.container.text()
        assert detail(html) == ([None if b is None else b.text() for b in w.firsts], location, children, [b.text() for b in w.members])
