"""Nearest vectors through a cluster tree, against a comparison with every vector."""

import numpy as np
import pytest

from casafeed.llm import cluster_tree as C
from tests.llm.test_vectors import FIELDS, ODD, clusters, usable


def nearest_plainly(rows, k=10, every=100):
    good = [(i, np.array(v, float)) for i, v, _ in rows if i is not None and usable(v) and any(v)]
    width = max((len(v) for _, v in good), default=0)
    good = {i: np.pad(v, (0, width - len(v))) for i, v in good}
    for i, q in good.items():
        if i % every == 0:
            found = sorted((float(np.sqrt(((q - v) ** 2).sum())), j) for j, v in good.items() if j != i)
            yield from ((i, rank, j, far) for rank, (far, j) in enumerate(found[:k], 1))


def test_visits_reach_every_leaf_once():
    x = np.random.default_rng(2).normal(size=(500, 5))
    tree = C.fit_tree(x, 4)
    leaves = tree.leaf_of(x)
    assert sorted(tree.visits(x[0])) == list(range(leaves.max() + 1))
    assert next(tree.visits(tree.centres[tree.leaves == 7][0])) == 7
    assert len(C.fit_tree(np.ones((100, 3)), 4).centres) == 1


def test_few_vectors_are_found_exactly(spark, tmp_path):
    """Odd rows, fewer vectors than neighbours, ties, and hundreds of copies of one vector."""
    copies = [(i, [1.0, 2.0, 3.0], 1) for i in range(100, 700)] + [(i, [float(i), 2.0, 3.0], 1) for i in range(700, 760)]
    for nth, rows in enumerate((ODD + [(100, [3.0, 1.0], 1), (200, [1.0], 1)], copies, [])):
        path = str(tmp_path / str(nth))
        spark.createDataFrame(rows, FIELDS).write.parquet(f"{path}/embeddings.parquet")
        assert sorted(map(tuple, C.near_embeddings(spark, path).collect())) == sorted(nearest_plainly(rows))


@pytest.mark.parametrize("block", [8192, 50])
def test_recall(spark, data_dir, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    monkeypatch.setattr(C, "LEAF", 32)
    real = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    rows = real + [(1000 + i, v, x) for i, v, x in clusters(n=1500)]
    data = spark.createDataFrame(rows, FIELDS).selectExpr("vec_id", "cast(embedding as array<double>) as vector")
    wanted = {(q, j): far for q, _, j, far in nearest_plainly(rows, every=10)}
    got = C.near_vectors(data, data.where("vec_id % 10 = 0"), 10).collect()
    assert len(got) == len(wanted)
    found = [r for r in got if (r.query_id, r.vec_id) in wanted]
    assert all(r.score == pytest.approx(wanted[r.query_id, r.vec_id], rel=1e-12) for r in found)
    assert len(found) >= 0.93 * len(wanted)
