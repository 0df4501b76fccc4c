"""Near-duplicate documents: a forest of sorted MinHash orders, confirmed on full shingle sets.

1. Every text becomes its set of distinct 5-word shingles and a MinHash signature. Texts with equal sets are
   one class, so thousands of copies cost as much as one.
2. The signature is cut into several orders (trees). In each, classes are sorted by their hashes; those that
   share the first ``DEPTH`` hashes form a region. A region's members are compared by signature; a very large
   region is not: there, neighbours in the order, which share the longest prefixes, are joined outright.
   The result are neighbourhoods, which can only be too large, never too small.
3. The shingle sets of a neighbourhood meet in one task (or, if large, block by block), where links are
   confirmed on full sets with a prefix filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casafeed.llm import words as W
from casafeed.llm.components import connected_components
from casafeed.llm.groups import grouped, linked_roots
from casafeed.session import materialize, spread

SHINGLE = 5
TREES = 12
HASHES = 6  # in each tree
DEPTH = 3  # hashes that the members of a region share
#: Members of a region that are compared by signature, each with each.
REGION = 2048
#: Shingles of a neighbourhood that are held in one task; larger ones are compared block by block.
BLOCK_SHINGLES = 3_000_000

_random = np.random.default_rng(20_11)
_MULTIPLIERS = _random.integers(1, 1 << 31, TREES * HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIPS = _random.integers(0, 1 << 32, TREES * HASHES, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and the bounds of each text's part.

    A text of one to four words has one shingle, all its words; one without words has none.
    """
    words = W.find_words(texts, lower=True)
    names, counts = words.names(), np.diff(words.bounds)
    grams = W.ngram_names(names, SHINGLE)
    owners = words.owners()
    whole = owners[: len(grams)] == owners[SHINGLE - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    sums = W.prefix_sums(names)
    # The length is mixed in so that a short text never equals part of another.
    alone = W.span_names(sums, words.bounds[short], words.bounds[short + 1]) ^ W.mix(counts[short].astype(np.uint64))
    shingles = np.concatenate([grams[whole], alone])
    owner = np.concatenate([owners[: len(grams)][whole], short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[first], owner[first]
    return shingles, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash signature of each nonempty set: 16 bits of the smallest hash in every order."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), len(_MULTIPLIERS)), np.uint16)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for k, (multiplier, flip) in enumerate(zip(_MULTIPLIERS, _FLIPS, strict=True)):
        least = np.minimum.reduceat((low ^ flip) * multiplier, starts)
        out[:, k] = (least * np.uint32(0x85EBCA6B)) >> np.uint32(16)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to doc_id, set size, two sums that name the set, signature."""
    for batch in batches:
        for start, stop in W.chunks(batch["text"]):
            shingles, bounds = shingle_sets(batch["text"].slice(start, stop - start))
            sizes = np.diff(bounds)
            full = sizes > 0
            a, b, marks = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64), np.full(len(sizes), None, object)
            if full.any():
                at = bounds[:-1][full]
                a[full], b[full] = np.add.reduceat(shingles, at), np.add.reduceat(W.mix(shingles), at)
                marks[full] = [row.tobytes() for row in signatures(shingles, bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(start, stop - start), pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _neighbourhoods(similarity: float, limit: int) -> Callable:
    """Join the members of each region whose signatures may belong to similar sets."""
    hashes = TREES * HASHES
    # Over four standard deviations below the wanted similarity: a true link is missed once in 100,000 times.
    needed = int(hashes * (similarity - 4.3 * (similarity * (1 - similarity) / hashes) ** 0.5))

    def join(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return linked_roots(lambda i, rest: (marks[rest] == marks[i]).sum(1) >= needed, len(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, opened in grouped(batches, ["region"], limit, least=2):
            ids = table["rep"].to_numpy()
            if opened is not None:  # part of a region beyond the limit: join neighbours in the sorted order
                a, b = ids[1:], ids[:-1]
                if opened:
                    a, b = np.append(a, ids[0]), np.append(b, opened["rep"])
            else:
                marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(ids), -1)
                a, b = ids, ids[join(ids, marks)]
            keep = a != b
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    return run


def _links_within(shingles: np.ndarray, bounds: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Root of each set among sets linked by at least ``similarity``, counted on all their shingles."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    values, token, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(values))
    token = rank[token]  # rare shingles first
    owner = np.repeat(np.arange(n), sizes)
    token = token[np.lexsort((token, owner))]
    # Sets that are similar enough share one of their rarest shingles, as many as may differ and one more.
    up, down = similarity.numerator, similarity.denominator
    lead = sizes - (sizes * up + down - 1) // down + 1
    leading = np.arange(len(token)) - bounds[:-1][owner] < lead[owner]
    order = np.argsort(token[leading], kind="stable")
    listed, posted = owner[leading][order], token[leading][order]
    held = np.zeros(len(values), bool)

    def linked(i: int, rest: np.ndarray) -> np.ndarray:
        own = token[bounds[i] : bounds[i + 1]]
        low, high = np.searchsorted(posted, own[: lead[i]]), np.searchsorted(posted, own[: lead[i]], "right")
        near = np.zeros(n, bool)
        for x, y in zip(low, high, strict=True):
            near[listed[x:y]] = True
        hit = near[rest] & (sizes[rest] * down >= up * sizes[i]) & (sizes[rest] * up <= down * sizes[i])
        held[own] = True
        for at in np.flatnonzero(hit):
            j = rest[at]
            both = int(held[token[bounds[j] : bounds[j + 1]]].sum())
            hit[at] = down * both >= up * (sizes[i] + sizes[j] - both)
        held[own] = False
        return hit

    return linked_roots(linked, n)


def _confirm(similarity: Fraction) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, _ in grouped(batches, ["place", "pair"]):
            ids = table["doc_id"].to_numpy()
            shingles, bounds = shingle_sets(table["text"].combine_chunks())
            roots = ids[_links_within(shingles, bounds, similarity)]
            keep = roots != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(roots[keep])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when the share of distinct 5-word shingles (A-Z as a-z) that they have in common
    is at least ``similarity``; component_id is the smallest doc_id reachable by links, and kept marks it.
    Texts that are null or without words link with nothing. Rows that repeat a doc_id are one document: all
    their links count as its own. Rows without doc_id are returned with a null component and kept. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = spread(docs).mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")
    described = materialize(described, "described")
    sets = ["n_shingles", "set_a", "set_b"]
    present = described.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(present.groupBy(*sets).agg(F.min("doc_id").alias("rep"), F.max("signature").alias("signature")), "classes")

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    paths = classes.select("rep", "signature", trees).withColumn("path", F.expr(f"substring(signature, tree * {2 * HASHES} + 1, {2 * HASHES})"))
    paths = paths.select("rep", "signature", "path", F.xxhash64("tree", F.expr(f"substring(path, 1, {2 * DEPTH})")).alias("region"))
    near = paths.repartition("region").sortWithinPartitions("region", "path", "rep")
    near = near.select("region", "rep", "signature").mapInArrow(_neighbourhoods(float(similarity), REGION), "a long, b long")
    places = connected_components(near).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "place")

    # A neighbourhood of k blocks is compared in k * (k + 1) / 2 tasks, each with two blocks; most have one.
    placed = materialize(places.join(classes.select(F.col("rep").alias("doc_id"), "n_shingles"), "doc_id"), "placed")
    blocks = placed.groupBy("place").agg(F.ceil(F.sum("n_shingles") / (BLOCK_SHINGLES // 2)).alias("k"))
    blocks = blocks.withColumn("k", F.when(F.col("k") <= 2, 1).otherwise(F.col("k")))
    placed = placed.select("doc_id", "place").distinct().join(blocks, "place").withColumn("own", F.pmod(F.xxhash64("doc_id"), "k"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda j: F.least("own", j) * F.col("k") + F.greatest("own", j))
    placed = placed.select("doc_id", "place", F.explode(pairs).alias("pair"))
    # The same join at every size: a broadcast that is dropped as ids grow would make the plan hard to foresee.
    texts = docs.join(placed.hint("merge"), "doc_id").repartition("place", "pair").sortWithinPartitions("place", "pair", "doc_id")
    links = texts.mapInArrow(_confirm(similarity), "a long, b long")

    copies = present.join(classes.select(*sets, "rep"), sets).where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    found = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    return (
        described.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose shingle sets agree to at least 85 percent."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Fraction(17, 20))
