"""Encode texts with a word-level BPE through a compiled lexicon of frequent words, and decode them.

The corpus's frequent words are compiled into a minimal acyclic automaton: words with equal endings share states.
Its edges carry numbers that add up, along a word, to the word's place in a table of ids. All arrays lie in one file
that Spark sends to each executor and that tasks map into memory. Words that the lexicon lacks are merged one by one.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from casafeed.llm import words as W
from casafeed.llm.packing import byte_letters
from casafeed.session import spread

#: Frequent words that are compiled, and the longest of them in bytes. Neither changes any id.
LEXICON_WORDS = 100_000
LONGEST = 40
#: Merged words that a task remembers.
REMEMBERED = 500_000
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Below this character, all versions of Unicode agree on what is a letter.
SETTLED = "\u0558"
_UNSETTLED = re.compile(f"[{SETTLED}-\U0010ffff]")
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@cache
def exact_word() -> regex.Pattern:
    """WORD with the letters and digits that the tokenizers library knows; the regex module knows newer ones too."""
    every = "".join(map(chr, [*range(ord(SETTLED), 0xD800), *range(0xE000, 0x110000)]))
    unsure = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    known = {c for c, _ in Split(Regex(r"[\p{L}\p{N}]"), "removed", invert=True).pre_tokenize_str("".join(unsure))}
    codes = np.array([ord(c) for c in unsure if c not in known] or [0x10FFFF])
    cuts = np.flatnonzero(np.diff(codes) > 1)
    new = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(codes[[0, *(cuts + 1)]], codes[[*cuts, -1]], strict=True))
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{new}]]+|[\p{{N}}--[{new}]]|(?:[^\s\p{{L}}\p{{N}}]|[{new}])+")


@cache
def new_capitals() -> dict[int, str]:
    """Small letters of the capitals that the tokenizers library knows and Python's Unicode tables do not."""
    unknown = [c for c in map(chr, chain(range(ord(SETTLED), 0xD800), range(0xE000, 0x110000))) if unicodedata.category(c) == "Cn"]
    small = Lowercase().normalize_str("\n".join(unknown)).split("\n")
    return {ord(a): b for a, b in zip(unknown, small, strict=True) if a != b}


class Vocabulary:
    """Tokens and merges of a tokenizers file with word ends."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model = saved["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in saved["added_tokens"]}
        self.merges = {tuple(pair): i for i, pair in enumerate(model["merges"])}

    @cached_property
    def letters(self) -> list[str]:
        """The character of each byte."""
        by_byte = {b: c for c, b in byte_letters().items()}
        return [by_byte[b] for b in range(256)]

    @cached_property
    def tokens(self) -> list[bytes]:
        """Token of each id, in UTF-8."""
        both = self.ids | self.special
        out = [b""] * (max(both.values()) + 1)
        for token, i in both.items():
            out[i] = token.encode()
        return out

    @cached_property
    def _special(self) -> regex.Pattern | None:
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def words(self, text: str) -> list[str]:
        """Normalised words of a text; a special token that stands in it is one word."""
        if self._special and self._special.search(text):
            parts = self._special.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        # Characters are lowered one at a time: a final capital sigma is no exception.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if text.isascii() or not _UNSETTLED.search(text):
            return WORD.findall(text)
        return exact_word().findall(text.translate(new_capitals()))

    def merge(self, word: str) -> list[int]:
        """Ids of one word: of all adjacent pairs, the first merge of the vocabulary is made first, from the left."""
        if word in self.special:
            return [self.special[word]]
        parts: list[str | None] = [self.letters[b] for b in word.encode()]
        parts[-1] += self.end
        return self._merge_long(parts) if len(parts) > 200 else self._merge_short(parts)

    def _merge_short(self, parts: list[str]) -> list[int]:
        """Look for the first merge among all pairs each time, which is fastest for a few parts."""
        rank, none = self.merges.get, len(self.merges)
        ranks = [rank(pair, none) for pair in zip(parts[:-1], parts[1:], strict=True)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), none)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), none)
        return [self.ids[p] for p in parts]

    def _merge_long(self, parts: list[str | None]) -> list[int]:
        """Keep the possible merges in a heap, so that very long words take little more than linear time."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = self.merges.get
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)) if (r := rank((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (r := rank((parts[i], parts[k]))) is not None:
                    heapq.heappush(heap, (r, i, parts[i], parts[k]))
            if (h := before[i]) >= 0 and (r := rank((parts[h], parts[i]))) is not None:
                heapq.heappush(heap, (r, h, parts[h], parts[i]))
        return [self.ids[p] for p in parts if p is not None]

    def decode(self, ids: np.ndarray) -> bytes:
        """Tokens of the ids, joined by spaces, in UTF-8."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """Minimal acyclic automaton of the words, with their ids, as one array of 32-bit integers."""
    known: dict[tuple, int] = {}
    below: list[int] = []  # words that can follow from each state, itself included
    edges: list[tuple[int, int, int]] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        state = known.get(key)
        if state is None:
            state = known[key] = len(below)
            skip = node[0]
            for label, target in node[1]:
                edges.append((state << 8 | label, target, skip))
                skip += below[target]
            below.append(skip)
        return state

    path: list[list] = [[0, []]]  # states along the last word, each: is it an end, its edges
    last = b""
    ordered = sorted(entries)
    for word in ordered:
        shared = len(os.path.commonprefix([last, word]))
        for depth in range(len(last), shared, -1):
            path[depth - 1][1].append((last[depth - 1], settle(path.pop())))
        path += [[0, []] for _ in word[shared:]]
        path[-1][0] = 1
        last = word
    for depth in range(len(last), 0, -1):
        path[depth - 1][1].append((last[depth - 1], settle(path.pop())))
    root = settle(path[0])
    ends = np.zeros(len(below), np.int32)
    ends[[state for (end, _), state in known.items() if end]] = 1
    ids = [entries[w] for w in ordered]
    bounds = np.cumsum([0, *map(len, ids)])
    parts = [*np.array(edges, np.int64).reshape(-1, 3).T, ends, bounds, [i for word in ids for i in word]]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int32)


@dataclass
class Lexicon:
    """A compiled lexicon; its arrays may lie in a file mapped into memory."""

    data: np.ndarray

    def __post_init__(self) -> None:
        at = np.cumsum([7, *self.data[1:7]])
        self.keys, self.targets, self.skips, self.ends, self.bounds, self.ids = (self.data[a:b] for a, b in zip(at[:-1], at[1:], strict=True))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the table of ids, or -1; all words are walked together, byte by byte."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=0))
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        state, place = np.full(len(words), self.data[0], np.int32), np.zeros(len(words), np.int64)
        alive = np.full(len(words), len(self.keys) > 0)
        for column in range(width):
            going = np.flatnonzero(alive & (lengths > column))
            key = state[going] << 8 | letters[going, column]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            alive[going[~found]] = False
            going, edge = going[found], edge[found]
            state[going] = self.targets[edge]
            place[going] += self.skips[edge]
        return np.where(alive & (self.ends[state] > 0), place, -1)


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate values[start : start + length] for all parts."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes many texts at once: each distinct word is looked up, or merged, once."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.merged: dict[str, list[int]] = {}

    def _merge(self, word: str) -> list[int]:
        if (ids := self.merged.get(word)) is None:
            ids = self.vocabulary.merge(word)
            if len(self.merged) < REMEMBERED and len(word) <= LONGEST:
                self.merged[word] = ids
        return ids

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        words = [self.vocabulary.words(t) for t in texts]
        distinct = list(dict.fromkeys(chain.from_iterable(words)))
        place = dict(zip(distinct, range(len(distinct)), strict=True))
        raw = [w.encode() for w in distinct]
        at = self.lexicon.find([w if len(w) <= LONGEST else b"" for w in raw])
        new = [self._merge(distinct[i]) for i in np.flatnonzero(at < 0)]
        # The ids of unseen words follow those of the lexicon's words that occur here.
        starts, lengths = self.lexicon.bounds[at], self.lexicon.bounds[at + 1] - self.lexicon.bounds[at]
        known = at >= 0
        table = np.concatenate([ragged(self.lexicon.ids, starts[known], lengths[known]), np.array([i for ids in new for i in ids], np.int32)])
        lengths = lengths.astype(np.int64)
        lengths[~known] = [len(ids) for ids in new]
        order = np.concatenate([np.flatnonzero(known), np.flatnonzero(~known)])
        starts = np.empty(len(order), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        out = []
        for part in words:
            chosen = np.fromiter(map(place.__getitem__, part), np.int64, len(part))
            out.append(ragged(table, starts[chosen], lengths[chosen]).astype("<u4"))
        return out


def _count(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(vocabulary.words(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return run


def build_lexicon(docs: DataFrame, path: str, most: int = LEXICON_WORDS) -> np.ndarray:
    """Compile the ``most`` most frequent words of all texts."""
    counts = spread(docs.select(F.col("text").cast("string"))).mapInArrow(_count(path), "word string, n long")
    common = counts.where(F.octet_length("word") <= LONGEST).groupBy("word").agg(F.sum("n").alias("n"))
    common = common.orderBy(F.desc("n"), "word").limit(most)
    vocabulary = Vocabulary(path)
    return compile_lexicon({r.word.encode(): vocabulary.merge(r.word) for r in common.select("word").toLocalIterator()})


def _encode(path: str, lexicon: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        encoder = Encoder(vocabulary, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))
        for batch in batches:
            for start, stop in W.chunks(batch["text"]):
                ids = encoder.encode(t or "" for t in batch["text"].slice(start, stop - start).to_pylist())
                sums = [hashlib.sha256(i.tobytes()).hexdigest() for i in ids]
                decoded = [hashlib.sha256(vocabulary.decode(i)).hexdigest() for i in ids]
                columns = [batch["doc_id"].slice(start, stop - start), pa.array(map(len, ids), pa.int64()), pa.array(sums), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

    return run


@cache
def _folder() -> tempfile.TemporaryDirectory:
    """Where the driver keeps the files that Spark sends to executors, until the program ends."""
    return tempfile.TemporaryDirectory(prefix="lexicon-")


def encode_documents(docs: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text) and decode it again; digests of both are returned.

    ids_sha256 is of the ids as little-endian 32-bit integers, decoded_sha256 of the decoded text in UTF-8. A null text
    counts as empty. Rows that repeat a doc_id are encoded each; other columns are ignored. ``tokenizer`` is the
    path of the vocabulary file, the same on all executors.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    sent = os.path.join(_folder().name, name)
    np.save(sent, build_lexicon(docs, tokenizer, most))
    docs.sparkSession.sparkContext.addFile(sent)
    return spread(docs).mapInArrow(_encode(tokenizer, name), RESULT)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents with the 49k word BPE of the folder ``tokenizers`` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
