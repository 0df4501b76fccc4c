"""Text quality by a factorisation machine over hashed words and the structure of a text.

A text is a sparse vector: its hashed words, scaled to length one, and one mark per structure statistic for the
interval that it falls in. The score adds a weight for each entry and a product of low-rank factors for each pair
of entries. The sum over pairs is half of (sum of v*x)**2 - sum of (v*x)**2, so it takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casafeed.llm import words as W
from casafeed.llm.sampling import sample_documents
from casafeed.session import spread

BUCKETS = 2048
BINS = 12
FACTORS = 8
#: Labelled documents that the model is fitted on at most.
SAMPLE = 8000
EPOCHS = 25
THRESHOLD = 0.7
STATISTICS = (
    "words", "word length", "capitals", "symbols", "digits", "short words", "words with several symbols",
    "words equal to the one before", "distinct words", "distinct word triples", "words a line",
)

_CAPITAL, _LETTER, _DIGIT, _LINE = np.zeros((4, 256), bool)
_CAPITAL[65:91] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT[48:58] = _LINE[10] = True
_SYMBOL = ~(_LETTER | _DIGIT | W.SPACES)


def _distinct(names: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Distinct names of each of n texts."""
    order = np.argsort(names ^ W.mix(owners.astype(np.uint64) + np.uint64(1)))
    names, owners = names[order], owners[order]
    first = np.ones(len(names), bool)
    first[1:] = (names[1:] != names[:-1]) | (owners[1:] != owners[:-1])
    return np.bincount(owners[first], minlength=n)


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Structure statistics of each text (rows); bucket and value of each hashed word; bounds of each text's words."""
    words = W.find_words(texts)
    names, owners, n = words.names(), words.owners(), len(texts)
    counts = np.diff(words.bounds)

    def of_bytes(kind: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(words.data) + 1, np.int64)
        np.cumsum(kind[words.data], out=sums[1:])
        return sums

    def by_text(sums: np.ndarray) -> np.ndarray:
        return np.diff(sums[words.texts])

    def share(of: np.ndarray) -> np.ndarray:
        return np.bincount(owners[: len(of)], of, n) / np.maximum(counts, 1)

    symbols, lengths = of_bytes(_SYMBOL), words.ends - words.starts
    size = np.maximum(np.diff(words.texts), 1)
    same = np.zeros(len(names), bool)
    same[1:] = (names[1:] == names[:-1]) & (owners[1:] == owners[:-1])
    triples = W.ngram_names(names, 3)
    whole = owners[: len(triples)] == owners[2:] if len(triples) else np.zeros(0, bool)
    statistics = np.stack([
        np.log1p(counts), share(lengths), by_text(of_bytes(_CAPITAL)) / np.maximum(by_text(of_bytes(_LETTER)), 1),
        by_text(symbols) / size, by_text(of_bytes(_DIGIT)) / size, share(lengths <= 1), share(symbols[words.ends] - symbols[words.starts] > 1),
        share(same), _distinct(names, owners, n) / np.maximum(counts, 1) ** 0.8,
        _distinct(triples[whole], owners[: len(triples)][whole], n) / np.maximum(counts - 2, 1),
        counts / (by_text(of_bytes(_LINE)) + 1),
    ], 1)
    keys, times = np.unique(owners * BUCKETS + (names >> np.uint64(53)).astype(np.int64), return_counts=True)
    holder = keys // BUCKETS
    values = np.sqrt(times / np.maximum(counts, 1)[holder])
    return statistics, keys % BUCKETS, values, np.searchsorted(holder, np.arange(n + 1))


@dataclass
class Model:
    edges: np.ndarray  # inner bounds of each statistic's intervals
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @property
    def fitted(self) -> bool:
        """Whether there were texts to fit on."""
        return bool(self.factors.any())

    def marks(self, statistics: np.ndarray) -> np.ndarray:
        """Entries of the structure statistics, one for each."""
        bins = np.stack([np.searchsorted(e, s, "right") for e, s in zip(self.edges, statistics.T, strict=True)], 1)
        return BUCKETS + np.arange(len(STATISTICS)) * BINS + bins

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        statistics, buckets, values, bounds = describe(texts)
        marks = self.marks(statistics)
        linear = self.bias + self.weights[marks].sum(1)
        sums, squares = self.factors[marks].sum(1), (self.factors[marks] ** 2).sum(1)
        full = np.diff(bounds) > 0
        if full.any():
            at = bounds[:-1][full]
            terms = self.factors[buckets] * values[:, None]
            linear[full] += np.add.reduceat(self.weights[buckets] * values, at)
            sums[full] += np.add.reduceat(terms, at)
            squares[full] += np.add.reduceat(terms * terms, at)
        return 1 / (1 + np.exp(-np.clip(linear + (sums**2 - squares).sum(1) / 2, -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray) -> Model:
    """Fit the machine by Adam on logistic loss; without texts it scores every text 0.5."""
    size = BUCKETS + BINS * len(STATISTICS)
    random = np.random.default_rng(7)
    model = Model(np.zeros((len(STATISTICS), BINS - 1)), 0.0, np.zeros(size), np.zeros((size, FACTORS)))
    if not len(texts):
        return model
    dense, statistics = np.zeros((len(texts), size), np.float32), []
    for start, stop in W.chunks(texts):
        found, buckets, values, bounds = describe(texts.slice(start, stop - start))
        statistics.append(found)
        dense[start + np.repeat(np.arange(stop - start), np.diff(bounds)), buckets] = values
    statistics = np.concatenate(statistics)
    model.edges = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0).T
    np.put_along_axis(dense, model.marks(statistics), 1, 1)

    both = np.concatenate([np.zeros((size, 1)), random.normal(0, 0.02, (size, FACTORS))], 1).astype(np.float32)
    bias, mean, second, step = 0.0, np.zeros_like(both), np.zeros_like(both), 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(texts))
        for part in np.array_split(order, -(-len(order) // 256)):
            x, y, step = dense[part], labels[part], step + 1
            sums = x @ both[:, 1:]
            squares = x * x
            raw = bias + x @ both[:, 0] + (sums**2 - squares @ both[:, 1:] ** 2).sum(1) / 2
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) / len(part)).astype(np.float32)
            slope = np.concatenate([(x.T @ error)[:, None], x.T @ (sums * error[:, None]) - (squares.T @ error)[:, None] * both[:, 1:]], 1)
            slope += 1e-4 * both
            mean, second = 0.9 * mean + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
            rate = 0.02 * (1 - epoch / EPOCHS)
            both -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
            bias -= rate * float(error.sum())
    model.bias, model.weights, model.factors = bias, both[:, 0].astype(float), both[:, 1:].astype(float)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model:
    """Fit on at most ``most`` documents whose quality (0 or 1) is in ``labels`` (doc_id, quality).

    Labels of a repeated doc_id are averaged; null labels are left out.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    rows = sample_documents(docs.select("doc_id", F.col("text").cast("string")), labels, most).select("text", "quality").toArrow()
    return fit(rows["text"].combine_chunks().cast(pa.string()), rows["quality"].to_numpy())


def _scores(model: Model, column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            found = [model.score(texts.slice(a, b - a)) for a, b in W.chunks(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*found, np.zeros(0)]))], [*batch.schema.names, column])

    return run


def with_quality(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Add the score of ``text`` (0 to 1) to every row, in place of any column of that name.

    Null and empty texts are scored by their structure alone. Nothing is shuffled.
    """
    docs = docs.drop(column)
    return spread(docs).mapInArrow(_scores(model, column), T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; those whose doc_id has a CRC-32 of 2 modulo 4 are held out from fitting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = with_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
