"""Licence notices in texts: a trained paragraph classifier, confirmed against templates.

A paragraph ends at a line without words, so a notice may run over several lines. A paragraph, or a piece of a long one,
is a bag of hashed one- to three-word sequences. Logistic regression gives each licence family and "none" a score. The model learns from the templates below, set in paragraphs of the corpus, and
from paragraphs without a notice. On others with a notice, a threshold is set that nearly all of them pass; pieces below
it are not looked at further. Of the others, every family stands of which the piece holds most of a template, so a text
under two licences has both. Where none stands but the words are those of a notice, the licence is "unknown".
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casafeed.llm import words as W
from casafeed.llm.sampling import sample_documents
from casafeed.session import spread

#: Usual notices of each family.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation", "SPDX-License-Identifier: GPL-3.0"],
    "lgpl": ["licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License 2.0"],
}
FAMILIES = list(TEMPLATES)
#: Notices of licences outside of the families, to learn from.
OTHERS = [
    "made available under the terms of the Eclipse Public License 2.0",
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications",
    "Licensed under the ISC License",
    "SPDX-License-Identifier: Zlib",
]
NOTICES = [*TEMPLATES.values(), OTHERS]
UNKNOWN = "unknown"
BUCKETS = 1 << 15
#: Words of a piece of a long paragraph; the next piece starts halfway.
PIECE = 40
#: Documents that the model is trained on at most.
SAMPLE = 600
#: Share of a template's word pairs that a piece must hold.
CONFIRMED = 0.75
#: Of pieces with a notice, the share that the classifier may miss.
MISSED = 1e-3

_LETTERS = np.zeros(256, bool)
_LETTERS[48:58] = _LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
BREAKS = ~_LETTERS
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: What notices of any licence say, in small letters with one space between words.
_ANY_NOTICE = re.compile(rb"\b(licen[cs]ed under|(released|available|under the terms) .{0,60}\blicen[cs]e|spdx license identifier|permission .{0,60}\bthis software)\b")


def pieces(texts: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts; first word, end and text of each piece of a paragraph."""
    words = W.find_words(texts, lower=True, breaks=BREAKS)
    lines = np.searchsorted(words.starts, np.flatnonzero(words.data == 10))
    blank = lines[1:][lines[1:] == lines[:-1]]  # two line ends before the same word
    edges = np.unique(np.concatenate([words.bounds, blank]))
    start, length = edges[:-1], np.diff(edges)
    counts = np.maximum(-(-(length - PIECE) // (PIECE // 2)), 0) + 1
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.repeat(start, counts) + nth * (PIECE // 2)
    end = np.minimum(first + PIECE, np.repeat(edges[1:], counts))
    return words, first, end, np.searchsorted(words.bounds, first, "right") - 1


def bags(words: W.Words, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word sequences of each piece, and where each piece starts in them."""
    names = words.names()
    size = end - first
    starts = np.cumsum(3 * size) - 3 * size
    at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
    left = np.repeat(end, size) - at
    out = np.empty((len(at), 3), np.int64)
    name = np.zeros(len(at), np.uint64)
    for k in range(3):
        name = W.mix(name * np.uint64(3) + names[np.minimum(at + k, len(names) - 1)]) if len(names) else name
        out[:, k] = np.where(left > k, (name >> np.uint64(49)).astype(np.int64), BUCKETS)  # the last bucket weighs nothing
    return out.ravel(), starts


@dataclass
class Model:
    weights: np.ndarray  # by bucket, and a last one of zeros; "none" first, then the families and "unknown"
    bias: np.ndarray
    threshold: float

    def chances(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of none, of each family and of an unknown licence for every piece."""
        if not len(starts):
            return np.zeros((0, len(self.bias)))
        sizes = np.diff(np.append(starts, len(buckets)))
        raw = np.add.reduceat(self.weights[buckets], starts) / np.sqrt(sizes)[:, None] + self.bias
        raw = np.exp(raw - raw.max(1, keepdims=True))
        return raw / raw.sum(1, keepdims=True)


def _pairs(text: bytes) -> set[tuple[bytes, bytes]]:
    found = _WORD.findall(text.lower())
    return set(zip(found[:-1], found[1:], strict=True))


TEMPLATE_PAIRS = {family: [_pairs(t.encode()) for t in templates] for family, templates in TEMPLATES.items()}


def _own(family: str, template: set[tuple[bytes, bytes]]) -> set[tuple[bytes, bytes]]:
    """Word pairs of a template that no other family has; they tell CC BY from CC BY-NC, and GPL from LGPL."""
    return template.difference(*(t for f, templates in TEMPLATE_PAIRS.items() if f != family for t in templates))


OWN_PAIRS = {family: [_own(family, t) for t in templates] for family, templates in TEMPLATE_PAIRS.items()}


def held(text: bytes) -> float:
    """Largest share of any template that a piece holds."""
    own = _pairs(text)
    return max(len(own & t) / len(t) for templates in TEMPLATE_PAIRS.values() for t in templates)


def confirmed(text: bytes) -> list[str]:
    """Families of which a piece holds most of a template, and more than half of what only that family has."""
    pairs = _pairs(text)

    def stands(template: set[tuple[bytes, bytes]], own: set[tuple[bytes, bytes]]) -> bool:
        return len(pairs & template) >= CONFIRMED * len(template) and 2 * len(pairs & own) > len(own)

    return [f for f in FAMILIES if any(map(stands, TEMPLATE_PAIRS[f], OWN_PAIRS[f]))]


def is_notice(text: bytes) -> bool:
    """Whether a piece has the words of a licence notice, of whatever licence."""
    return _ANY_NOTICE.search(b" ".join(_WORD.findall(text.lower()))) is not None


def _plain(text: str) -> Iterator[list[str]]:
    """Words of the pieces of a text that hold no notice."""
    words, first, end, _ = pieces(pa.array([text]))
    for a, b in zip(first, end, strict=True):
        if b > a:
            piece = words.data[words.starts[a] : words.ends[b - 1]].tobytes()
            if held(piece) < 0.5 and not is_notice(piece):
                yield [w.decode() for w in _WORD.findall(piece)]


def train(texts: list[str]) -> Model:
    """Train on pieces of some texts, half of them plain and half with a notice put in."""
    random = np.random.default_rng(12)
    plain = [piece for t in texts for piece in _plain(t)] or [["no", "notice", "here"]]
    plain = [plain[i] for i in random.permutation(len(plain))]
    rows, labels = [" ".join(words) for words in plain[:3000]], [0] * len(plain[:3000])
    noticed = []
    for i in range(6000):
        usual = NOTICES[i % len(NOTICES)]
        notice = usual[random.integers(len(usual))]
        room = PIECE - len(_WORD.findall(notice.encode()))
        words = plain[random.integers(len(plain))][: random.integers(0, room + 1)]
        place = random.integers(0, len(words) + 1)
        noticed.append(" ".join([*words[:place], notice, *words[place:]]))
    rows += noticed[:3000]
    labels += [i % len(NOTICES) + 1 for i in range(3000)]
    words, first, end, owner = pieces(pa.array(rows))
    buckets, starts = bags(words, first, end)
    labels = np.array(labels)[owner]
    sizes = np.diff(np.append(starts, len(buckets)))
    holder, values = np.repeat(np.arange(len(starts)), sizes), np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    model = Model(np.zeros((BUCKETS + 1, len(NOTICES) + 1)), np.zeros(len(NOTICES) + 1), 0.5)
    speed = np.full_like(model.weights, 1e-6)
    full = sizes > 0
    wanted = np.eye(len(model.bias))[labels]
    for _ in range(40):
        error = (model.chances(buckets, starts) - wanted) * full[:, None] / len(starts)
        slope = np.stack([np.bincount(buckets, error[holder, k] * values, BUCKETS + 1) for k in range(len(model.bias))], 1)
        speed += slope**2
        model.weights -= 0.5 * slope / np.sqrt(speed)
        model.weights[-1] = 0
        model.bias -= error.sum(0)
    words, first, end, _ = pieces(pa.array(noticed[3000:]))
    model.threshold = min(0.5, float(np.quantile(1 - model.chances(*bags(words, first, end))[:, 0], MISSED)))
    return model


def notices(texts: pa.Array, model: Model) -> list[dict[str, int]]:
    """Families found in each text, and the number of the first word of each's first notice.

    A notice that belongs to no family counts as "unknown", unless its piece overlaps one with a family.
    """
    words, first, end, owner = pieces(texts)
    chances = model.chances(*bags(words, first, end))
    out: list[dict[str, int]] = [{} for _ in texts]
    known, unknown = np.zeros(len(first) + 1, bool), []
    for i in np.flatnonzero(1 - chances[:, 0] > model.threshold) if len(chances) else ():
        if end[i] > first[i]:
            piece = words.data[words.starts[first[i]] : words.ends[end[i] - 1]].tobytes()
            found = confirmed(piece)
            for family in found:
                out[owner[i]].setdefault(family, int(first[i] - words.bounds[owner[i]]))
            known[i] = bool(found)
            if not found and is_notice(piece):
                unknown.append(i)
    for i in unknown:
        before = i > 0 and known[i - 1] and end[i - 1] > first[i]
        after = known[i + 1] and first[i + 1] < end[i]
        if not before and not after:
            out[owner[i]].setdefault(UNKNOWN, int(first[i] - words.bounds[owner[i]]))
    return out


def _scan(model: Model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in W.chunks(batch["text"]):
                found = notices(batch["text"].slice(start, stop - start), model)
                families = pa.array([sorted(f) for f in found], pa.list_(pa.string()))
                first = pa.array([min(f.values(), default=None) for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, stop - start), families, first], ["doc_id", "licenses", "first_word"])

    return run


def fit_licenses(docs: DataFrame, most: int = SAMPLE) -> Model:
    """Train on the paragraphs of at most ``most`` documents."""
    rows = sample_documents(docs.select("doc_id", F.col("text").cast("string")), docs.select("doc_id").distinct(), most)
    return train([r.text or "" for r in rows.select("text").collect()])


def scan_licenses(docs: DataFrame, model: Model) -> DataFrame:
    """Licence families of every row of ``docs`` (doc_id, text), and where the first notice's piece starts, in words.

    A notice of any other licence gives "unknown". Texts that are null or hold no notice have an empty list. Rows that repeat a doc_id are scanned each; other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return spread(docs).mapInArrow(_scan(model), "doc_id long, licenses array<string>, first_word long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licenses(docs, fit_licenses(docs))
