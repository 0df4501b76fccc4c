"""Packing: every id in one piece, sequences full and gapless, ids as the tokenizers library gives them."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casafeed.llm import packing as P

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)


@given(st.lists(st.one_of(st.integers(1, 60), st.integers(1, 3000)), max_size=40))
@settings(max_examples=200, deadline=None)
def test_assign_covers_all(lengths):
    rows = P.assign(np.array(lengths, np.int64))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in rows.tolist():
        assert length > 0
        by_doc[doc].append((start, length))
        by_sequence[sequence].append((offset, length))
    assert sorted(by_doc) == list(range(len(lengths)))
    for parts, total in [(by_doc[i], n) for i, n in enumerate(lengths)] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        if total is None:  # no sequence needs padding
            assert at == P.LENGTH or at < P.LENGTH and at & (at - 1) == 0
        else:
            assert at == total


@given(st.text(max_size=60))
@settings(max_examples=300, deadline=None)
def test_ids_equal_the_library(text):
    text = text.encode("utf-8", "ignore").decode()
    ids = P.encoding(PATH).encode(text, allowed_special="all")
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids


def check(rows, pieces):
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append(np.array([*LIBRARY.encode(t or "", add_special_tokens=False).ids, 0], "<u4"))
    got = []
    for p in pieces:
        fits = [x for x in texts[p.doc_id] if len(x) == p.doc_tokens and zlib.crc32(x[p.start : p.start + p.length].tobytes()) == p.ids_crc32]
        assert fits
        if p.start == 0:
            got.append(p.doc_id)
    assert sorted(got, key=repr) == sorted((i for i, _ in rows), key=repr)
    assert sum(p.length for p in pieces) == sum(len(x) for xs in texts.values() for x in xs)


def test_odd_texts(spark):
    rows = [(1, None), (1, ""), (2, "a <|endoftext|> b  <|endoftext|>"), (None, " \n\n x"), (3, "word " * 9000), (4, "a" * 20000), (4, "a" * 20000)]
    check(rows, P.pack(spark.createDataFrame(rows, "doc_id long, text string"), PATH).collect())


def test_millions_of_spaces(spark):
    rows = [(1, "one" + " " * 3_000_000 + "two"), (2, "\n" * 3_000_000), (3, "short")]
    check(rows, P.pack(spark.createDataFrame(rows, "doc_id long, text string"), PATH).collect())


def test_empty_table(spark):
    assert P.pack(spark.createDataFrame([], "doc_id long, text string, length int"), PATH).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    pieces = P.packed_documents(spark, f"{data_dir}/{folder}").collect()
    check([tuple(r) for r in docs.select("doc_id", "text").collect()], pieces)
    sequences = defaultdict(int)
    for p in pieces:
        sequences[p.sequence_id] += p.length
    assert all(n == 1024 or n & (n - 1) == 0 for n in sequences.values())
