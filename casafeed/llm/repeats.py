"""Repeated passages over all documents, judged for every window of words.

A window of ``window`` words is repeated when the same words also start earlier: in a document of smaller doc_id, or
earlier in the same one. To compare all windows without a row for each, an *anchor* is chosen in every window by the
window's words alone, so equal windows choose equal anchors. Neighbouring windows mostly choose the same one; they form
a run, and a run is one row.

1. Runs are grouped by hashes of their anchor and surrounding words: a run whose surroundings occurred earlier is
   repeated as a whole.
2. Where one anchor has several surroundings, a repeat may begin or end inside a run. Only there, single windows are
   compared, which extends repeats to the left and right up to the last equal word.

Two modules choose anchors: ``recompression`` and ``suffixes``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casafeed.llm import words as W
from casafeed.session import materialize, spread

#: Documents without an id come after all others.
LAST = (1 << 63) - 1


@dataclass
class Runs:
    """Runs of windows: the first and last window of each, and the span of words that is its anchor."""

    first: np.ndarray
    last: np.ndarray
    anchor_start: np.ndarray
    anchor_end: np.ndarray


#: Finds runs in the named words of several texts: choose(names, bounds, window).
Choose = Callable[[np.ndarray, np.ndarray, int], Runs]


def window_starts(bounds: np.ndarray, window: int) -> np.ndarray:
    """Start of every window that lies within one text."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    ends = np.cumsum(counts)
    return np.repeat(bounds[:-1] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def runs_of(starts: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each run of neighbouring windows with one anchor, and that anchor."""
    if not len(starts):
        return starts, starts, anchors
    cut = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1))
    first = np.concatenate([[0], cut + 1])
    return starts[first], starts[np.append(cut, len(starts) - 1)], anchors[first]


_PLACE = "place long, content long, doc long, copy long, start int, n int, later boolean, apart boolean"


def _batch(place: np.ndarray, content: np.ndarray, doc: np.ndarray, copy: np.ndarray, start: np.ndarray, n: np.ndarray, divide: bool = False) -> pa.RecordBatch:
    """Rows to compare. All but the earliest of equal rows are marked here, and spread so that no key grows hot.

    With ``divide``, only two contents stay at their place, which is enough to show that it has several. Further ones are
    put apart: their place is mixed with their content, so a place that many documents share does not grow hot either.
    """
    order = np.lexsort((start, copy, doc, content, place))
    place, content, doc, copy, start, n = (x[order] for x in (place, content, doc, copy, start, n))
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (content[1:] != content[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))
    later = (doc != doc[head]) | (copy != copy[head]) | (start != start[head])
    nth = np.cumsum(new)
    same = np.concatenate([[False], place[1:] == place[:-1]])
    contents = nth - nth[np.maximum.accumulate(np.where(same, 0, np.arange(len(place))))]
    apart = new & (contents >= 2) & divide
    place = np.where(apart, place ^ content, place)
    place = np.where(later, W.mix(doc.view(np.uint64) ^ start.astype(np.uint64) << np.uint64(40)), place)
    columns = [place.view(np.int64), content.view(np.int64), doc, copy, start.astype(np.int32), n.astype(np.int32), later, apart]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [c.split()[0] for c in _PLACE.split(", ")])


def _runs(choose: Choose, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            docs, copies = batch["doc"].to_numpy(), batch["copy"].to_numpy()
            for start, stop in W.chunks(batch["text"]):
                words = W.find_words(batch["text"].slice(start, stop - start))
                names = words.names()
                found, sums = choose(names, words.bounds, window), W.prefix_sums(names)
                owner = np.searchsorted(words.bounds, found.first, "right") - 1
                place = W.span_names(sums, found.anchor_start, found.anchor_end)
                content = W.span_names(sums, found.first, found.last + window)
                rows.append((place, content, docs[start + owner], copies[start + owner], found.first - words.bounds[owner], found.last - found.first + 1))
            if rows:
                yield _batch(*map(np.concatenate, zip(*rows, strict=True)), divide=True)

    return run


def _windows(window: int) -> Callable:
    """Single windows of the runs that are listed beside each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            docs, copies, lists = batch["doc"].to_numpy(), batch["copy"].to_numpy(), batch["runs"]
            for start, stop in W.chunks(batch["text"]):
                words = W.find_words(batch["text"].slice(start, stop - start))
                sums, listed = W.prefix_sums(words.names()), lists.slice(start, stop - start)
                runs = listed.flatten()
                owner = np.repeat(np.arange(stop - start), listed.value_lengths().to_numpy())
                place, first, n = (runs.field(k).to_numpy() for k in ("place", "start", "n"))
                n = n.astype(np.int64)
                each = np.repeat(np.arange(len(n)), n)
                at = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                whole = words.bounds[owner[each]] + at
                rows.append((place.view(np.uint64)[each], W.span_names(sums, whole, whole + window), docs[start + owner[each]], copies[start + owner[each]], at, np.ones(len(at))))
            if rows:
                yield _batch(*map(np.concatenate, zip(*rows, strict=True)))

    return run


def _identified(docs: DataFrame) -> DataFrame:
    """Add what tells documents apart and orders them: doc_id, then a hash of the text where an id repeats."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "copy": F.xxhash64("text")})


def repeated_windows(docs: DataFrame, window: int, choose: Choose) -> DataFrame:
    """Return (doc, copy, start, n): n repeated windows from word ``start`` on, for each run of them."""
    texts = _identified(docs.select("doc_id", F.col("text").cast("string")))
    earliest = F.rank().over(Window.partitionBy("place", "content").orderBy("doc", "copy", "start"))
    same = Window.partitionBy("place")
    runs = spread(texts.select("doc", "copy", "text")).mapInArrow(_runs(choose, window), _PLACE)
    runs = runs.withColumns({"nth": earliest, "several": F.col("apart") | (F.min("content").over(same) != F.max("content").over(same))})
    runs = runs.withColumn("place", F.when(F.col("apart"), F.col("place").bitwiseXOR(F.col("content"))).otherwise(F.col("place")))
    runs = runs.withColumn("later", F.col("later") | (F.col("nth") > 1)).where("later or several")
    runs = materialize(runs.select("place", "doc", "copy", "start", "n", "later"), "runs")

    unsure = runs.where("not later").groupBy("doc", "copy").agg(F.collect_list(F.struct("place", "start", "n")).alias("runs"))
    # Rows that repeat both id and text are one document here.
    single = texts.select("doc", "copy", "text").join(unsure.hint("merge"), ["doc", "copy"]).mapInArrow(_windows(window), _PLACE)
    single = single.withColumn("nth", earliest).where("later or nth > 1")
    columns = ["doc", "copy", "start", "n"]
    return runs.where("later").select(columns).union(single.select(columns))


def _covered(starts: pa.ListScalar, counts: pa.ListScalar, n_words: int, window: int) -> np.ndarray:
    """Which words of a text lie in the listed windows."""
    change = np.zeros(n_words + 1, np.int64)
    first = starts.values.to_numpy()
    np.add.at(change, first, 1)
    np.add.at(change, first + counts.values.to_numpy() + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _with_repeats(docs: DataFrame, window: int, choose: Choose) -> DataFrame:
    found = repeated_windows(docs, window, choose).groupBy("doc", "copy").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))
    return _identified(docs).join(found.hint("merge"), ["doc", "copy"], "left")


def _digest(window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, sums = [], [], []
            for text, starts, n in zip(batch["text"], batch["starts"], batch["counts"], strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if starts.is_valid:
                    gone = _covered(starts, n, len(words), window)
                    words = [w for w, out in zip(words, gone.tolist(), strict=True) if not out]
                removed.append(counts[-1] - len(words))
                sums.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return run


def repeat_report(docs: DataFrame, window: int, choose: Choose) -> DataFrame:
    """Words and repeated words of every row of ``docs`` (doc_id, text), and the SHA-256 of the words left.

    The words left are joined by one space. Null texts have no words. Rows that repeat a doc_id with the same text are
    one document; with other texts, they are ordered by a hash of the text. Documents without an id come last.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = _with_repeats(docs, window, choose).select("doc_id", "text", "starts", "counts")
    return rows.mapInArrow(_digest(window), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _cut(window: int) -> Callable:
    def left(text: str, starts: pa.ListScalar, counts: pa.ListScalar) -> str:
        words = W.find_words(pa.array([text]))
        gone = _covered(starts, counts, len(words), window)
        keep = np.ones(len(words.data), bool)
        ends = np.append(words.starts[1:], len(words.data))
        for a, b in zip(words.starts[gone], ends[gone], strict=True):
            keep[a:b] = False
        return words.data[keep].tobytes().decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["text"], batch["starts"], batch["counts"], strict=True)
            new = pa.array([left(t.as_py(), s, n) if s.is_valid else t.as_py() for t, s, n in rows], batch["text"].type)
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", new)
            yield batch.drop_columns(["starts", "counts"])

    return run


def cut_repeats(docs: DataFrame, window: int, choose: Choose) -> DataFrame:
    """Take repeated windows out of ``text``, with the space after their words; all else stays as it is.

    Documents are told apart as in ``repeat_report``. Columns named doc, copy, starts or counts are kept too.
    """
    clash = {c: f"kept {c}" for c in ("doc", "copy", "starts", "counts") if c in docs.columns}
    rows = _with_repeats(docs.withColumnsRenamed(clash), window, choose).drop("doc", "copy")
    schema = T.StructType([f for f in rows.schema.fields if f.name not in ("starts", "counts")])
    return rows.mapInArrow(_cut(window), schema).withColumnsRenamed({new: old for old, new in clash.items()}).select(docs.columns)
