"""Exact top-k search by a Voronoi join: data is grouped around pivots, and queries go only where answers can be.

Each vector belongs to the nearest of some pivots. A group's summary is its size and radius. Each query first meets
part of its own group; the k-th best score found there is a lower bound. No member of a group can score more than the
query's score with the pivot plus the query's length times the radius, so groups below the bound are left out. In the
others, cut into blocks of limited size, the query is compared with every member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casafeed.llm.groups import grouped
from casafeed.llm.vectors import finite, matrix
from casafeed.session import materialize

PIVOTS = 64
#: Vectors of a group that are held in one task, and queries compared with them at once.
BLOCK, QUERIES = 8192, 1024
#: Scores below this are exact in double precision.
EXACT = 2.0**53


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact also where doubles are not."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return a @ b.T


def _assign(pivots: np.ndarray) -> Callable:
    """Nearest pivot of each vector and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], pivots.shape[1])
            group = ((pivots**2).sum(1) - 2 * x @ pivots.T).argmin(1)
            far = np.linalg.norm(x - pivots[group], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group), pa.array(far)], [*batch.schema.names, "cell", "far"])

    return run


def _solve(k: int, width: int, bounds_only: bool) -> Callable:
    """Compare each block's queries, which follow its data, with all its data."""

    def best(ids: np.ndarray, row: np.ndarray, least: float) -> np.ndarray:
        at = np.flatnonzero(row >= least)
        if len(at) > k:
            at = at[row[at] >= np.partition(row[at], -k)[-k]]
        return at[np.lexsort((ids[at], -row[at]))][:k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for (cell, part, asks), table, _ in grouped(batches, ["cell", "part", "asks"], max(BLOCK * 4, QUERIES)):
            if not asks:
                new = table["vec_id"].to_numpy(), matrix(table["vector"], width)
                held = (cell, part), *(new if held is None or held[0] != (cell, part) else [np.concatenate(x) for x in zip(held[1:], new, strict=True)])
                continue
            if held is None or held[0] != (cell, part):
                continue
            _, ids, data = held
            for start in range(0, len(table), QUERIES):
                some = table.slice(start, QUERIES)
                queries, copies, least = (some[c].to_numpy() for c in ("vec_id", "copy", "least"))
                found = scores(matrix(some["vector"], width), data)
                out = []
                for i, row in enumerate(found):
                    row = np.where(ids == queries[i], -np.inf, row) if (ids == queries[i]).any() else row
                    at = best(ids, row, max(least[i], np.finfo(float).min))
                    if bounds_only:
                        at = at[k - 1 : k]
                    out.append((np.full(len(at), i), ids[at], row[at]))
                i, vec, score = (np.concatenate(x) for x in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(queries[i]), pa.array(copies[i]), pa.array(vec), pa.array(score.astype(np.int64))], ["query_id", "copy", "vec_id", "score"])

    return run


def _reach(pivots: np.ndarray, radius: np.ndarray) -> Callable:
    """Groups that may hold a vector that scores at least the query's lower bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, least = matrix(batch["vector"], pivots.shape[1]), batch["least"].to_numpy()
            most = x @ pivots.T + np.linalg.norm(x, axis=1)[:, None] * radius
            # A little more than the bound, for rounding.
            query, cell = np.nonzero((radius >= 0) & (most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= least[:, None]))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return run


def nearest_vectors(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the k best rows of ``data`` for each row of ``queries`` (both: vec_id, vector) by inner product.

    Vectors hold whole numbers; shorter ones count as filled with zeros. A query is not compared with rows of its own
    vec_id. Columns: query_id, rank from 1, vec_id, score; equal scores are ordered by vec_id. Equal rows count once;
    queries that repeat an id with another vector are answered each. Null vec_ids take no part.
    """
    data = data.where("vec_id is not null").dropDuplicates(["vec_id", "vector"])
    queries = queries.where("vec_id is not null").withColumn("copy", F.xxhash64("vector")).dropDuplicates(["vec_id", "copy"])
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()["vector"]
    width = data.unionByName(queries.select("vec_id", "vector")).agg(F.max(F.size("vector"))).first()[0] or 0
    pivots = matrix(sample, width) if len(sample) else np.zeros((1, width))

    fields = "vec_id long, vector array<double>"
    grouped_data = materialize(data.select("vec_id", "vector").mapInArrow(_assign(pivots), f"{fields}, cell long, far double"), "cells")
    summary = grouped_data.groupBy("cell").agg(F.max("far").alias("radius"), F.ceil(F.count("*") / BLOCK).alias("parts")).collect()
    radius = np.full(len(pivots), -1.0)
    radius[[r.cell for r in summary]] = [r.radius for r in summary]
    parts = F.broadcast(data.sparkSession.createDataFrame([(r.cell, r.parts) for r in summary], "cell long, parts long"))  # one row for each pivot
    blocks = grouped_data.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    columns = ["cell", "part", "asks", "vec_id", "copy", "least", "vector"]
    blocks = blocks.withColumns({"asks": F.lit(0), "copy": F.lit(0).cast("long"), "least": F.lit(0.0)}).select(columns)

    def solve(asked: DataFrame, held: DataFrame, bounds_only: bool) -> DataFrame:
        both = held.unionByName(asked.withColumn("asks", F.lit(1)).select(columns))
        both = both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks", "vec_id")
        return both.mapInArrow(_solve(k, width, bounds_only), "query_id long, copy long, vec_id long, score long")

    own = queries.select("vec_id", "vector", "copy").mapInArrow(_assign(pivots), f"{fields}, copy long, cell long, far double")
    first = solve(own.withColumns({"part": F.lit(0).cast("long"), "least": F.lit(float("-inf"))}), blocks.where("part = 0"), True)
    first = first.select(F.col("query_id").alias("vec_id"), "copy", F.col("score").cast("double").alias("least"))
    asked = queries.join(first, ["vec_id", "copy"], "left").select("vec_id", "vector", "copy", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    asked = asked.mapInArrow(_reach(pivots, radius), f"{fields}, copy long, least double, cell long").join(parts, "cell")
    found = solve(asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))), blocks, False)
    rank = F.row_number().over(Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vec_id among all embeddings, whose components are scaled to whole numbers."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite("embedding"))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"), 20)
