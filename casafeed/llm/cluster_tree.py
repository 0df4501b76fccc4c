"""Approximate nearest vectors through a tree of clusters.

1. A tree is fitted on a bounded sample: k-means divides the sample into branches, each branch again, and so on. Every
   vector of the table then goes down to a leaf.
2. A query visits leaves best bin first: a priority queue holds all branches seen so far, and the one whose centre is
   nearest is opened next. The query is compared with all vectors of the leaves it visits.
3. How many leaves a query visits is calibrated: for a sample of queries the true neighbours are found by comparing them with
   all vectors, and visits are widened until enough of these neighbours lie in visited leaves.

Of equal vectors only the k + 1 of smallest id can be answers, and equal queries are answered once, so neither makes a leaf or
a key grow hot.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casafeed.llm.groups import grouped
from casafeed.llm.vectors import finite, matrix
from casafeed.session import materialize

#: Vectors that the tree is fitted on, and branches of a node.
SAMPLE, BRANCHES = 32_768, 16
#: A leaf should hold about this many vectors of the table, and at least LEAST of the sample.
LEAF, LEAST = 256, 16
#: Queries that visits are calibrated on, and the share of their true neighbours to be found.
TRIALS, RECALL = 256, 0.97
#: Vectors of a leaf that are held in one task, and queries compared with them at once.
BLOCK, QUERIES = 8192, 1024


def _k_means(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Number the cluster of each row."""
    centres = x[np.random.default_rng(len(x)).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
        used = np.unique(own)
        centres = np.stack([x[own == i].mean(0) for i in used])
    return np.searchsorted(used, own)


@dataclass
class Tree:
    """Nodes of a cluster tree, from the root on; the children of a node follow each other."""

    centres: np.ndarray
    children: list[range]
    leaves: np.ndarray  # number of each leaf, -1 for other nodes

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf that each row reaches by its nearest branch."""
        at, moving = np.zeros(len(x), np.int64), [0]
        while moving:
            node = moving.pop()
            if self.children[node]:
                rows, centres = np.flatnonzero(at == node), self.centres[self.children[node]]
                at[rows] = self.children[node].start + ((centres**2).sum(1) - 2 * x[rows] @ centres.T).argmin(1)
                moving += np.unique(at[rows]).tolist()
        return self.leaves[at]

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most promising one on: the nearest branch seen so far is opened next."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            branches = self.children[node]
            if not branches:
                yield int(self.leaves[node])
                continue
            for near, child in zip(((self.centres[branches] - query) ** 2).sum(1).tolist(), branches, strict=True):
                heapq.heappush(queue, (near, child))


def fit_tree(x: np.ndarray, least: int = LEAST) -> Tree:
    """Divide rows into branches until a leaf holds fewer than ``BRANCHES`` times ``least`` rows, or only equal ones."""
    centres, children, members = [x.mean(0)], [], [np.arange(len(x))]
    for rows in members:  # grows as nodes are divided
        own = np.zeros(len(rows), int)
        branches = min(BRANCHES, len(rows) // least)
        if branches > 1:
            own = _k_means(x[rows], branches)
        groups = [rows[own == i] for i in range(own.max() + 1)] if own.any() else []
        children.append(range(len(members), len(members) + len(groups)))
        members += groups
        centres += [x[g].mean(0) for g in groups]
    leaf = np.array([not c for c in children])
    return Tree(np.stack(centres), children, np.where(leaf, np.cumsum(leaf) - 1, -1))


def _place(tree: Tree) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch["vector"], tree.centres.shape[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    return run


def _near(queries: np.ndarray, data: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a query and a row of data that hold the k nearest of each query, with their distance."""
    lengths = (queries**2).sum(1)[:, None], (data**2).sum(1)
    rough = lengths[0] - 2 * queries @ data.T + lengths[1]
    last = np.partition(rough, k - 1, axis=1)[:, k - 1 : k] if len(data) > k else rough.max(1, keepdims=True)
    # Rough distances are a little off, so a few more rows are measured exactly.
    query, row = np.nonzero(rough <= last + 1e-12 * (lengths[0] + lengths[1].max()))
    far = np.empty(len(query))
    for at in range(0, len(query), BLOCK):
        part = slice(at, at + BLOCK)
        far[part] = np.sqrt(((queries[query[part]] - data[row[part]]) ** 2).sum(1))
    return query, row, far


def _nearest_of(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _true_neighbours(ids: np.ndarray, queries: np.ndarray, k: int) -> Callable:
    """Compare a few queries with every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, row, far = _near(queries, matrix(batch["vector"], queries.shape[1]), k)
                rows = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), rows["vec_id"], pa.array(far), rows["leaf"]], ["query_id", "vec_id", "score", "leaf"])

    return run


def calibrate(tree: Tree, placed: DataFrame, trials: pa.Table, k: int, recall: float = RECALL) -> int:
    """Number of leaves to visit so that ``recall`` of the true neighbours of the trial queries lie in them."""
    ids, queries = trials["vec_id"].to_numpy(), matrix(trials["vector"], tree.centres.shape[1])
    found = placed.mapInArrow(_true_neighbours(ids, queries, k), "query_id long, vec_id long, score double, leaf long")
    wanted: dict[int, list[int]] = {}
    for row in _nearest_of(found, k).select("query_id", "leaf").collect():  # k rows for each trial
        wanted.setdefault(row.query_id, []).append(row.leaf)
    turns = []  # for each true neighbour, after how many visits it is found
    for i, query in zip(ids.tolist(), queries, strict=True):
        open_leaves, turn = set(wanted[i]), {}
        for nth, leaf in enumerate(tree.visits(query), 1):
            if leaf in open_leaves:
                turn[leaf] = nth
                if len(turn) == len(open_leaves):
                    break
        turns += [turn[leaf] for leaf in wanted[i]]
    return int(np.sort(turns)[int(np.ceil(recall * len(turns))) - 1])


def _send(tree: Tree, sizes: np.ndarray, visits: int, k: int) -> Callable:
    """Leaves that each query visits: ``visits`` of them, or more until they hold k vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves = [], []
            for i, query in enumerate(matrix(batch["vector"], tree.centres.shape[1])):
                met = 0
                for nth, leaf in enumerate(tree.visits(query)):
                    if nth >= visits and met >= k:
                        break
                    met += sizes[leaf]
                    rows.append(i)
                    leaves.append(leaf)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows, pa.int64())).columns, pa.array(leaves, pa.int64())], [*batch.schema.names, "leaf"])

    return run


def _compare(k: int, width: int) -> Callable:
    """Compare the queries of each block, which follow its vectors, with all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for (leaf, part, asks), table, _ in grouped(batches, ["leaf", "part", "asks"], 4 * BLOCK):
            if not asks:
                new = table["vec_id"].to_numpy(), matrix(table["vector"], width)
                held = (leaf, part), *(new if held is None or held[0] != (leaf, part) else [np.concatenate(x) for x in zip(held[1:], new, strict=True)])
            elif held is not None and held[0] == (leaf, part):
                for start in range(0, len(table), QUERIES):
                    some = table.slice(start, QUERIES)
                    query, row, far = _near(matrix(some["vector"], width), held[2], k)
                    yield pa.RecordBatch.from_arrays([some["vec_id"].combine_chunks().take(pa.array(query)), pa.array(held[1][row]), pa.array(far)], ["query_id", "vec_id", "score"])

    return run


def near_vectors(data: DataFrame, queries: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """Return about ``recall`` of the k nearest rows of ``data`` for each row of ``queries`` (both: vec_id, vector).

    Columns: query_id, rank from 1, vec_id, score, the Euclidean distance; equal distances are ordered by vec_id. A query
    is not compared with rows of its own vec_id. Shorter vectors count as filled with zeros. Rows that repeat both vec_id and
    vector count once, and rows without vec_id take no part. Fewer than k rows are returned only where data has fewer.
    """
    data = data.select("vec_id", "vector").where("vec_id is not null").distinct()
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    data = materialize(data.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "distinct-vectors")
    queries = queries.select("vec_id", "vector").where("vec_id is not null").distinct()
    asked = materialize(queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector"), "distinct-queries")

    n, width = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    order = F.xxhash64("vec_id", "vector")
    sample = data.orderBy(order).limit(SAMPLE).select("vector").toArrow()["vector"]
    tree = fit_tree(matrix(sample, width) if n else np.zeros((1, width)), max(LEAST, LEAF * len(sample) // max(n, 1)))
    placed = materialize(data.mapInArrow(_place(tree), "vec_id long, vector array<double>, leaf long"), "leaves")
    trials = asked.orderBy(order).limit(TRIALS).toArrow()
    visits = calibrate(tree, placed, trials, k, recall) if n and len(trials) else 1

    sizes = np.zeros(tree.leaves.max() + 1, np.int64)
    for row in placed.groupBy("leaf").count().collect():  # one row for each leaf of the tree
        sizes[row.leaf] = row["count"]
    parts = F.get(F.lit((-(-sizes // BLOCK)).tolist()), F.col("leaf").cast("int")).cast("long")
    columns = ["leaf", "part", "asks", "vec_id", "vector"]
    held = placed.withColumns({"part": F.pmod(F.xxhash64("vec_id"), parts), "asks": F.lit(0)}).select(columns)
    sent = asked.mapInArrow(_send(tree, sizes, visits, k + 1), "vec_id long, vector array<double>, leaf long")
    sent = sent.withColumn("parts", parts).where("parts > 0").withColumns({"part": F.explode(F.expr("sequence(0L, parts - 1)")), "asks": F.lit(1)})
    blocks = held.union(sent.select(columns)).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks", "vec_id")
    found = _nearest_of(blocks.mapInArrow(_compare(k + 1, width), "query_id long, vec_id long, score double"), k + 1)

    answers = asked.withColumnRenamed("vec_id", "asked").join(found.select(F.col("query_id").alias("asked"), "vec_id", "score"), "asked")
    answers = queries.withColumnRenamed("vec_id", "query_id").join(answers, "vector").where("query_id <> vec_id")
    return _nearest_of(answers, k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest found for every hundredth vec_id among all embeddings."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite("embedding") & F.exists("embedding", lambda x: x != 0))
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return near_vectors(rows, rows.where("vec_id % 100 = 0"), 10)
