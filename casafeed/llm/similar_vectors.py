"""Near-duplicate embeddings: lattice hashing, then exact cosines within each neighbourhood.

1. Equal vectors of one label are one class, however many there are.
2. A random rotation turns each vector into 64 coordinates. Each table takes 16 of them and rounds both halves to the
   nearest point of the E8 lattice, the densest packing in eight dimensions. A vector visits its own cell and, in
   either half, the neighbouring cell that is next nearest. Vectors that meet in a cell and look similar by
   a coarse copy are joined. At a cosine of 0.93 two vectors meet with a chance of 98 percent, and above 0.95 of
   over 99.9 percent.
3. All vectors that are joined, directly or not, form a neighbourhood. There every cosine is computed in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casafeed.llm import words as W
from casafeed.llm.components import connected_components
from casafeed.llm.groups import grouped, linked_roots
from casafeed.llm.vectors import finite, matrix
from casafeed.session import materialize

ROTATED = 64
TABLES = 4
#: Width of a lattice cell, for vectors of length one.
CELL = 0.3
#: Vectors of one cell that are compared each with each; in a fuller cell, neighbours in the order are joined outright.
FULL = 2048
#: Vectors of a neighbourhood that are compared in one task; larger ones are compared block by block.
BLOCK = 4096


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs, strict=True):
        row[i], row[j] = a, b
    halves = np.array([[0.5 - (code >> k & 1) for k in range(8)] for code in range(256) if code.bit_count() % 2 == 0])
    return np.concatenate([whole, halves])


NEIGHBOURS = _neighbours()


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    out = np.rint(x)
    odd = np.flatnonzero(out.sum(1) % 2)
    away = (x - out)[odd]
    worst = np.abs(away).argmax(1)
    out[odd, worst] += np.where(away[np.arange(len(odd)), worst] >= 0, 1, -1)
    return out


def nearest(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row of eight coordinates."""
    a, b = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None], a, b)


def next_nearest(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Of the lattice points around the nearest one, the one closest to each row."""
    return point + NEIGHBOURS[((x - point) @ NEIGHBOURS.T - (NEIGHBOURS**2).sum(1) / 2).argmax(1)]


def rotation(width: int) -> np.ndarray:
    """A fixed random projection of vectors of ``width`` components that keeps lengths, on average or exactly."""
    random = np.random.default_rng(8).normal(size=(max(width, ROTATED), ROTATED))
    return np.linalg.qr(random)[0][:width] * (max(width, ROTATED) / ROTATED) ** 0.5


def cells(unit: np.ndarray) -> np.ndarray:
    """Names of the four cells that each vector visits in each table."""
    turned = unit @ rotation(unit.shape[1]) / CELL
    out = []
    for table in range(TABLES):
        halves = []
        for side in range(2):
            x = turned[:, 16 * table + 8 * side :][:, :8]
            home = nearest(x)
            halves.append([W.ngram_names((2 * p).astype(np.int64).view(np.uint64).ravel(), 8)[::8] for p in (home, next_nearest(x, home))])
        out += [W.mix(a * np.uint64(3) + b + np.uint64(table)) for a in halves[0] for b in halves[1]]
    return np.stack(out, 1)


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, labels = batch["width"].to_numpy(), batch["label"].to_numpy()
        for width in np.unique(lengths):
            own = np.flatnonzero(lengths == width)
            unit = matrix(batch["vector"].take(pa.array(own)), width)
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            names = cells(unit) ^ W.mix(labels[own].astype(np.int64).view(np.uint64) * np.uint64(1 << 20) + np.uint64(width))[:, None]
            coarse = np.rint(unit * (127 / np.abs(unit).max(1))[:, None]).astype(np.int8)
            each = np.repeat(np.arange(len(own)), names.shape[1])
            marks = np.array([row.tobytes() for row in coarse], object)
            yield pa.RecordBatch.from_arrays([pa.array(names.ravel().view(np.int64)), batch["rep"].take(pa.array(own[each])), pa.array(marks[each], pa.binary())], ["cell", "rep", "coarse"])


def _join(cosine: float, limit: int) -> Callable:
    """Join vectors of one cell whose coarse copies are nearly as similar as wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table, opened in grouped(batches, ["cell"], limit, least=2):
            ids = table["rep"].to_numpy()
            if opened is not None:
                a, b = np.append(ids[1:], ids[0]), np.append(ids[:-1], opened.get("rep", ids[0]))
            elif len(ids) == 1:
                continue
            else:
                marks = table["coarse"].to_pylist()
                width = min(map(len, marks))
                unit = np.frombuffer(b"".join(m[:width] for m in marks), np.int8).reshape(len(ids), -1).astype(np.float32)
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                a, b = ids, ids[linked_roots(lambda i, rest, unit=unit: unit[rest] @ unit[i] >= cosine - 0.03, len(ids))]
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return run


def _confirm(cosine: float) -> Callable:
    """Links between the vectors of each neighbourhood: how many each has, and one of them to follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high, _, width), table, _ in grouped(batches, ["place", "low", "high", "label", "width"]):
            ids, own, copies = (table[c].to_numpy() for c in ("rep", "own", "copies"))
            unit = matrix(table["vector"], width)
            unit /= np.linalg.norm(unit, axis=1)[:, None]
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for at in range(0, len(ids), 512):
                near = unit[at : at + 512] @ unit.T >= cosine
                near[np.arange(len(near)), at + np.arange(len(near))] = False
                if low != high:  # two blocks: pairs within either are counted elsewhere
                    near &= own[at : at + 512, None] != own
                links[at : at + 512] = near @ copies
                root[at : at + 512] = np.where(near.any(1), near.argmax(1), root[at : at + 512])
            yield pa.RecordBatch.from_arrays([table["rep"].combine_chunks(), pa.array(ids[root]), pa.array(links)], ["a", "b", "links"])
            # The first link of each vector does not always lead through its whole component.
            seen = np.zeros(len(ids), bool)
            more_a, more_b = [], []
            for start in range(len(ids)):
                queue = [] if seen[start] else [start]
                seen[start] = True
                while queue:
                    i = queue.pop()
                    rest = np.flatnonzero(~seen)
                    hit = rest[unit[rest] @ unit[i] >= cosine] if len(rest) else rest
                    seen[hit] = True
                    queue += hit.tolist()
                    more_a += ids[hit].tolist()
                    more_b += [ids[i]] * len(hit)
            yield pa.RecordBatch.from_arrays([pa.array(more_a, pa.int64()), pa.array(more_b, pa.int64()), pa.array([0] * len(more_a), pa.int64())], ["a", "b", "links"])

    return run


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of ``embeddings`` (vec_id, embedding, label).

    Two vectors of one label and length are linked when their cosine is at least ``cosine``. component_id is the smallest
    vec_id reachable by links, and kept marks it. Rows without a label, and vectors that are null, zero or not
    finite throughout, link with nothing. Rows that repeat a vec_id are counted as links of each other when their
    vectors are similar, and share a component. Rows without vec_id are not compared. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    same = ["label", "width", "name_a", "name_b"]
    rows = rows.withColumns({"width": F.size("vector"), "name_a": F.xxhash64("vector"), "name_b": F.xxhash64(F.reverse("vector"))})
    good = rows.where(finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    classes = materialize(good.groupBy(*same).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.min("vector").alias("vector")), "classes")

    visits = classes.select("rep", "label", "width", "vector").mapInArrow(_visits, "cell long, rep long, coarse binary")
    near = visits.repartition("cell").sortWithinPartitions("cell", "rep").mapInArrow(_join(cosine, FULL), "a long, b long")
    places = connected_components(near).select(F.col("node").alias("rep"), F.col("component").alias("place"))

    blocks = places.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("k"))
    placed = places.join(blocks, "place").withColumn("own", F.pmod(F.xxhash64("rep"), "k")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    placed = placed.select("rep", "place", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    key = ["place", "low", "high", "label", "width"]
    members = classes.join(placed, "rep").select(*key, "rep", "own", "copies", "vector").repartition(*key[:3]).sortWithinPartitions(*key, "rep")
    links = materialize(members.mapInArrow(_confirm(cosine), "a long, b long, links long"), "cosines")

    counts = links.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    counts = classes.select(*same, "rep", "copies").join(counts, "rep", "left")
    counted = good.select("vec_id", *same).distinct().join(counts, same).select("vec_id", *same, "rep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = connected_components(links.select("a", "b").union(counted.select(F.col("vec_id"), F.col("rep")))).withColumnRenamed("node", "vec_id")
    return (
        rows.select("vec_id", *same)
        .join(counted.drop("rep"), ["vec_id", *same], "left")
        .join(found, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.93."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
