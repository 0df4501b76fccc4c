"""Licence notices: accuracy on documents that the model was not trained on, close families, odd rows."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

from casafeed.llm import licenses as L

PATTERNS = {"apache-2.0": "Apache License", "mit": "MIT License", "gpl": "GNU General Public License", "cc-by-nc": "CC BY-NC"}


def test_held_out_documents(data_dir):
    texts = pq.read_table(f"{data_dir}/sf0.1/documents.parquet")["text"].to_pylist()
    model = L.train(texts[:500])
    found = L.notices(pa.array(texts[500:]), model)
    wanted = [{f for f, p in PATTERNS.items() if re.search(p, t)} for t in texts[500:]]
    right = sum(len(set(f) & w) for f, w in zip(found, wanted, strict=True))
    missed = [w - set(f) for f, w in zip(found, wanted, strict=True) if w - set(f)]
    wrong = [set(f) - w for f, w in zip(found, wanted, strict=True) if set(f) - w]
    print("right", right, "missed", missed[:9], "wrong", wrong[:9], "threshold", model.threshold)
    assert right > 150 and len(missed) + len(wrong) <= 0.02 * right


def test_families_and_unknown():
    model = L.train(["Some words of a plain text that goes on.\nAnother line with other words, and more of them."] * 5)
    texts = [t for templates in L.TEMPLATES.values() for t in templates]
    wanted = [f for f, templates in L.TEMPLATES.items() for _ in templates]
    assert [next(iter(f), None) for f in L.notices(pa.array(texts), model)] == wanted
    long = "other words here " * 40 + "Released under the MIT License. " + "and more words " * 40
    assert [list(f) for f in L.notices(pa.array([long, "the license of the driver was under the seat", None, "", "\n\n"]), model)] == [["mit"], [], [], [], []]


PLAIN = ["Some words of a plain text that goes on.\nAnother line with other words, and more of them."] * 5


def test_wrapped_notices():
    gpl = "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"
    mpl = " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this"
    code = "\nprint each of the names in the list\n" * 9
    texts = [gpl, mpl, code + gpl + code, code + mpl + code, code + "Released under the MIT License" + code]
    assert [list(f) for f in L.notices(pa.array(texts), L.train(PLAIN))] == [["gpl"], ["mpl-2.0"], ["gpl"], ["mpl-2.0"], ["mit"]]


def test_two_licenses_in_one_piece():
    texts = ["Licensed under the Apache License, Version 2.0 or the MIT License", "Licensed under CC BY-NC 4.0", "Licensed under CC BY 4.0. Data: licensed under CC BY-NC 4.0"]
    assert [sorted(f) for f in L.notices(pa.array(texts), L.train(PLAIN))] == [["apache-2.0", "mit"], ["cc-by-nc"], ["cc-by", "cc-by-nc"]]


def test_other_licenses_are_unknown():
    texts = [
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted",
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications",
        "under the terms of the GNU Affero General Public License as published by\nthe Free Software Foundation",
        "Licensed under CC BY-NC-SA 4.0",
        "words before it " * 9 + "Licensed under the Apache License, Version 2.0" + " and words after" * 9,
        "The film was released under another title.",
    ]
    assert [list(f) for f in L.notices(pa.array(texts), L.train(PLAIN))] == [["unknown"]] * 5 + [["apache-2.0"], []]


def test_odd_table(spark, odd):
    assert L.document_licenses(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    empty = spark.createDataFrame([], "doc_id long, text string, licenses int")
    assert L.scan_licenses(empty, L.fit_licenses(empty)).count() == 0
