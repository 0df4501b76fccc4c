"""Pack documents into training sequences of even attention cost.

Each text becomes the ids of a byte-level BPE and a closing id 0. The documents of one Arrow batch are packed
together where they are read, so nothing is shuffled and a lost task is simply run again.

A sequence costs its length plus, for attention, the squares of the pieces in it. Whole sequences are cut off long
documents first. What remains of each document goes, longest first, to the cheapest sequence that has room; a
remainder that fits nowhere is cut once more. The batch's last tokens form sequences whose lengths are powers of
two, which need no padding, so no sequence is padded.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casafeed.llm import words as W

LENGTH = 1024
END = 0
#: Cost of attending within a piece, for each pair of its tokens, against 1 for each token.
PAIR_COST = 1 / 512
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers file. Ids follow the order of its merges, so they serve as ranks."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in saved["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def library(path: str) -> Tokenizer:
    """The same file as the tokenizers library reads it, with texts left whole."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, path: str) -> list[int]:
    """Ids of a text. Runs of about a million spaces are too long for the faster encoder and go to the library."""
    try:
        return encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return library(path).encode(text, add_special_tokens=False).ids


def assign(lengths: np.ndarray, size: int = LENGTH) -> np.ndarray:
    """Cut and place documents of the given lengths; rows of (document, start, length, sequence, offset)."""
    if not len(lengths):
        return np.zeros((0, 5), np.int64)
    whole, rest = np.divmod(lengths, size)
    owner = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)) * size
    full = np.stack([owner, start, np.full(len(owner), size), np.arange(len(owner)), np.zeros(len(owner), np.int64)], 1)

    shared, left = divmod(int(rest.sum()), size)
    tails = [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]
    room = np.array([size] * shared + tails, np.int64)
    filled, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    pieces, uncut = [], []

    def place(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, len(owner) + at, filled[at]))
        filled[at] += length
        room[at] -= length
        cost[at] += length + PAIR_COST * length * length
        if not room[at]:
            cost[at] = np.inf

    for doc in np.argsort(-rest, kind="stable"):
        length = int(rest[doc])
        if not length:
            break
        at = int(np.where(room >= length, cost, np.inf).argmin())
        if room[at] >= length:
            place(doc, whole[doc] * size, length, at)
        else:
            uncut.append(doc)
    gaps = list(np.flatnonzero(room)[::-1])
    for doc in uncut:
        start, length = whole[doc] * size, int(rest[doc])
        while length:
            part = min(length, int(room[gaps[-1]]))
            place(doc, start, part, gaps[-1])
            start, length = start + part, length - part
            if not room[gaps[-1]]:
                gaps.pop()
    return np.concatenate([full, np.array(pieces, np.int64).reshape(-1, 5)])


def _pack(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            ids = []
            for start, stop in W.chunks(batch["text"]):
                for text in batch["text"].slice(start, stop - start).to_pylist():
                    ids.append(np.array([*token_ids(text or "", path), END], "<u4"))
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            doc, start, length, sequence, offset = assign(lengths).T
            sums = [zlib.crc32(ids[d][s : s + n]) for d, s, n in zip(doc, start, length, strict=True)]
            columns = [start, length, np.array(sums, np.int64), lengths[doc], sequence + next_id, offset]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), *map(pa.array, columns)], [c.split()[0] for c in PIECES.split(", ")])
            next_id += int(sequence.max(initial=-1)) + 1

    return run


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text); ``tokenizer`` is the path of a byte-level BPE file.

    Returns one row per piece: its document, ``start`` (ids of the document before it), ``length``, the CRC-32 of its
    ids as little-endian 32-bit integers, ``doc_tokens`` (with the closing id), its sequence and its offset there.
    A null text is packed as an empty one, which is just the closing id. Rows that repeat a doc_id are packed each on
    its own; a null doc_id stays null. Strings of special tokens become those tokens. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_pack(tokenizer), PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents with the 50k byte-level BPE of the folder ``tokenizers`` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), path)
