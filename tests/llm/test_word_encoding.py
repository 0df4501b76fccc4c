"""Word BPE: ids and decoded texts equal those of the tokenizers library; the automaton is minimal and exact."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casafeed.llm import word_encoding as E

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
VOCABULARY = E.Vocabulary(PATH)
LEXICON = E.Lexicon(E.compile_lexicon({w.encode(): VOCABULARY.merge(w) for w in ("the", "then", "a", "été", "!!", "'s")}))


@given(st.one_of(st.text(max_size=50), st.text(st.sampled_from("abtheé'sTÉΣİ́ \x1c\x85 \n12½!<|>"), max_size=50)))
@example("The<|endoftext|>THEN <|startoftext|> 's ΣΑΣ")
@settings(max_examples=1500, deadline=None)
def test_equals_the_library(text):
    text = text.encode("utf-8", "ignore").decode()
    want = LIBRARY.encode(text, add_special_tokens=False).ids
    (got,) = E.Encoder(VOCABULARY, LEXICON).encode([text])
    assert got.tolist() == want
    assert VOCABULARY.decode(got).decode() == LIBRARY.decode(want, skip_special_tokens=False)


def test_every_character():
    """All characters, each between two letters."""
    every = [f"a{chr(c)}b" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(every), 20_000):
        part = every[start : start + 20_000]
        want = [e.ids for e in LIBRARY.encode_batch_fast(part, add_special_tokens=False)]
        got = [ids.tolist() for ids in E.Encoder(VOCABULARY, LEXICON).encode(part)]
        assert [hex(start + i) for i, (a, b) in enumerate(zip(got, want, strict=True)) if a != b] == []


@given(st.dictionaries(st.binary(min_size=1, max_size=6), st.lists(st.integers(0, 9), min_size=1, max_size=4), max_size=30), st.lists(st.binary(max_size=7)))
@settings(max_examples=300, deadline=None)
def test_lexicon_finds_its_words_only(entries, others):
    lexicon = E.Lexicon(E.compile_lexicon(entries))
    words = [*entries, *others]
    for word, at in zip(words, lexicon.find(words), strict=True):
        assert (at >= 0) == (word in entries)
        if at >= 0:
            assert lexicon.ids[lexicon.bounds[at] : lexicon.bounds[at + 1]].tolist() == entries[word]


def test_endings_share_states():
    lexicon = E.Lexicon(E.compile_lexicon({w: [1] for w in (b"walking", b"talking", b"walked", b"talked")}))
    assert len(lexicon.ends) == 9  # w and t lead to one state, g and d to another


def expected(rows):
    for i, text in rows:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        yield i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, data_dir, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, E.encoded_documents(spark, f"{data_dir}/{folder}").collect()), key=repr) == sorted(expected(rows), key=repr)


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "a b"), (2, "xy" * 40_000), (2, "xy" * 40_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, word int")
    assert sorted(map(tuple, E.encode_documents(docs, PATH, 1).collect()), key=repr) == sorted(expected(rows), key=repr)
    assert E.encode_documents(docs.limit(0), PATH).count() == 0
