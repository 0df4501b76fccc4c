"""Sources compared by their terms, against a plain count of every term."""

import re
from collections import Counter, defaultdict

import pytest

from casafeed.llm import source_divergence as D

UPPER = {a: a + 32 for a in range(65, 91)}
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compared_plainly(rows, least=10, top=10):
    """Made from (text, lang, source) rows, one term after the other."""
    texts, held, used = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(UPPER))
        held[lang or ""].update(set(terms))
        texts[lang or "", source or ""].update(terms)
        used[lang or ""].update(terms)

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, source in texts:
        kept = [t for t, n in held[lang].items() if n >= least]
        mine, usual = shares(texts[lang, source], kept), shares(used[lang], kept)
        pairs = []
        for other_lang, other in texts:
            if other_lang == lang and other != source:
                theirs = shares(texts[lang, other], kept)
                pairs.append((-sum(apart(mine[t], theirs[t]) for t in kept), other.encode()))
        terms = [(-apart(mine[t], usual[t]), t.encode()) for t in kept if texts[lang, source][t] and mine[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            for rank, (value, item) in enumerate(found, 1):
                yield lang, source, part, item.decode(), -value, rank


#: Texts made up for the test.
ODD = [("Ein Wort ein WORT, naïve ÉCOLE \U0001f600 x_y", lang, source) for lang in ("de", "", None, "a b") for source in ("s", "S", None, "é") for _ in range(4)]
ODD += [(None, "de", "silent"), ("", "fr", "only"), ("few words", "en", "a"), ("few", "en", "b"), ("wort " * 3000 + "x\0y", "de", "s")]


@pytest.mark.parametrize("blocks", [(64, 4096), (7, 300)])
def test_equals_a_plain_count(spark, odd, monkeypatch, blocks):
    monkeypatch.setattr(D, "SOURCES", blocks[0])
    monkeypatch.setattr(D, "TERMS", blocks[1])
    columns = ["text", "lang", "source"]
    real = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select(columns).collect()]
    for rows in (real, ODD):
        docs = spark.createDataFrame(rows, "text string, lang string, source string")
        assert sorted(map(tuple, D.source_divergence(docs).collect())) == sorted(compared_plainly(rows))


def test_empty_table_and_clashing_columns(spark):
    rows = [(text, lang, source, 1, "x") for text, lang, source in ODD]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, kept int, terms string")
    assert D.source_divergence(docs).count() == len(list(compared_plainly(ODD)))
    assert D.source_divergence(docs.limit(0)).count() == 0
