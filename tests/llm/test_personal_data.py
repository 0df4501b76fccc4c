"""Personal data: rules against plain regular expressions, the model's gradient and its held-out accuracy.

All addresses, numbers and tokens in these tests are made up.
"""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import example, given, settings
from hypothesis import strategies as st

from casafeed.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            numbers = re.findall("[0-9]", m[0])
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(numbers)))
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(numbers) <= 19 and total % 10 == 0, "phone": 10 <= len(numbers) <= 15,
            }[kind]
            if good:
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], list(PLAIN).index(s[2])))


@given(st.text(st.sampled_from("aZ0159.@%+- ()_é\n"), max_size=60))
@example("a@b.c%x@e.f @@a.b x@y.z@q.r")
@example("0255.1.2.3.4 1000.1.1.1")
@example("4111 1111 1111 1111 +1 (212) 555-0100.")
@settings(max_examples=1500, deadline=None)
def test_rules_equal_plain_patterns(text):
    assert P.rule_spans(text) == plain(text)


def test_gradient():
    random, tagger = np.random.default_rng(0), P.Tagger.fresh()
    tagger.weights = {name: w.astype(float) for name, w in tagger.weights.items()}
    x, y = random.integers(0, 96, (3, 7)), random.integers(0, len(P.TAGS), (3, 7))
    _, slope = tagger.slopes(x, y)
    for name, w in tagger.weights.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), w.shape)
        kept, losses = w[at], []
        for change in (1e-5, -1e-5):
            w[at] = kept + change
            losses.append(tagger.slopes(x, y)[0])
        w[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-5 - slope[name][at]) < 1e-4, name


def test_model_finds_held_out_spans(data_dir):
    texts = [t for t in pq.read_table(f"{data_dir}/sf0.1/documents.parquet")["text"].to_pylist() if t and re.search("[0-9@]", t)]
    half = len(texts) // 2
    tagger = P.train(texts[:half], [P.labelled_spans(t) for t in texts[:half]])
    right = wrong = missed = 0
    for text, got in zip(texts[half:], P.model_spans(texts[half:], tagger), strict=True):
        wanted, got = set(P.labelled_spans(text)), set(got)
        right, wrong, missed = right + len(wanted & got), wrong + len(got - wanted), missed + len(wanted - got)
    print("right", right, "wrong", wrong, "missed", missed)
    assert 2 * right / (2 * right + wrong + missed) > 0.9


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, "mail x.y@example.com now"), (None, "10.0.0.1 " * 3000), (3, "9" * 200_000), (4, "a" * 200_000 + "@")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = P.personal_data(docs, P.train([], [])).collect()
    assert [r.doc_id for r in got] == [i for i, _ in rows]
    for (_, text), r in zip(rows, got, strict=True):
        spans = ",".join(f"{k}:{a}:{b}" for a, b, k in plain(text or "")) if len(text or "") < 100_000 else ""
        assert (r.spans, r.base_sha256) == (spans, hashlib.sha256(spans.encode()).hexdigest())
    hidden = [r.text for r in P.redact(docs, None).collect()]
    assert hidden[:3] == [None, "", "mail <email> now"] and hidden[3] == "<ip> " * 3000 and hidden[4:] == [t for _, t in rows[4:]]
    assert P.personal_data(docs.limit(0), None).count() == 0


def test_query_covers_odd_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    got = P.document_personal_data(spark, odd).collect()
    assert sorted((repr(r.doc_id), r.base_sha256) for r in got) == sorted(
        (repr(d.doc_id), hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in plain(d.text or "")).encode()).hexdigest()) for d in docs
    )
