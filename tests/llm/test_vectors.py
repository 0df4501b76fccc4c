"""Similar and nearest vectors against a comparison of every pair."""

import math

import numpy as np
import pytest

from casafeed.llm import nearest_vectors as K
from casafeed.llm import similar_vectors as S

NAN = float("nan")


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def linked_by_every_pair(rows, cosine=0.93):
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    counts = [0] * len(rows)
    good = [usable(v) and any(v) and label is not None for _, v, label in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if g else None for (_, v, _), g in zip(rows, good, strict=True)]
    for a, (i, _, x) in enumerate(rows):
        for b in range(a):
            j, _, y = rows[b]
            if good[a] and good[b] and x == y and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= cosine:
                counts[a], counts[b] = counts[a] + 1, counts[b] + 1
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return sorted((i, n, find(i), i == find(i)) for (i, _, _), n in zip(rows, counts, strict=True))


def clusters(seed=0, n=300, width=64):
    """Made-up vectors in clusters of mixed tightness."""
    random = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            centre = random.normal(size=width)
        rows.append((i, (centre + random.normal(size=width) * random.uniform(0, 0.35)).astype(np.float32).tolist(), i // 30))
    return rows


ODD = [
    (1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, NAN], 1), (4, [1.0, None], 1), (5, [1.0, 2.0], None), (6, [1.0, 2.0], 1), (7, [2.0, 4.0], 1),
    (8, [1.0, 2.0], 1), (9, [1.0, 2.0], 2), (10, [], 1), (11, [1.0, 2.0, 0.0], 1), (12, [float("inf"), 1.0], 1), (13, [-1.0, -2.0], 1),
]
FIELDS = "vec_id long, embedding array<float>, label int"


def test_nearest_lattice_point_is_the_closest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    point = S.nearest(x)
    around = point[:, None] + np.concatenate([np.zeros((1, 8)), S.NEIGHBOURS])
    far = ((around - x[:, None]) ** 2).sum(2)
    assert (far.argmin(1) == 0).all()
    assert np.allclose(((S.next_nearest(x, point) - x) ** 2).sum(1), far[:, 1:].min(1))


def test_links_equal_every_pair(spark, monkeypatch):
    for rows in (ODD, clusters()):
        wanted = linked_by_every_pair(rows)
        df = spark.createDataFrame(rows, FIELDS)
        got = sorted(map(tuple, S.similar_vectors(df).collect()))
        assert sum(r[1] for r in got) >= 0.97 * sum(r[1] for r in wanted)
        if rows is ODD:
            assert got == wanted
    monkeypatch.setattr(S, "BLOCK", 3)  # neighbourhoods of several blocks
    close = [(i, (np.eye(64)[0] + 0.02 * np.random.default_rng(i).normal(size=64)).tolist(), 1) for i in range(20)]
    assert sorted(map(tuple, S.similar_vectors(spark.createDataFrame(close, FIELDS)).collect())) == linked_by_every_pair(close)
    assert S.similar_vectors(spark.createDataFrame([], FIELDS)).count() == 0


def test_recall_on_embeddings(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    random = np.random.default_rng(4)
    rows += [(10_000 + i, (np.array(v) + random.normal(size=64) * 0.03).tolist(), label) for i, v, label in rows]
    wanted = linked_by_every_pair(rows)
    got = sorted(map(tuple, S.similar_vectors(spark.createDataFrame(rows, FIELDS)).collect()))
    print("links", sum(r[1] for r in got), "of", sum(r[1] for r in wanted))
    assert 0.98 * sum(r[1] for r in wanted) <= sum(r[1] for r in got) <= sum(r[1] for r in wanted)


def best_by_every_pair(rows, k=20):
    good = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if i is not None and usable(v)]
    for i, q in good:
        if i % 20 == 0:
            found = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in good if j != i)
            yield from ((i, rank + 1, j, -score) for rank, (score, j) in enumerate(found[:k]))


@pytest.mark.parametrize("block", [8192, 7])
def test_nearest_equal_every_pair(spark, data_dir, tmp_path, monkeypatch, block):
    monkeypatch.setattr(K, "BLOCK", block)
    real = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    ties = [(1000 + i, real[i % 3][1], 1) for i in range(60)]
    for n, rows in enumerate((real + ties + [(i + 2000, v, x) for i, v, x in ODD], ODD + [(20, [3.0, 1.0], 1)], [])):
        path = str(tmp_path / str(n))
        spark.createDataFrame(rows, FIELDS).write.parquet(f"{path}/embeddings.parquet")
        assert sorted(map(tuple, K.nearest_embeddings(spark, path).collect())) == sorted(best_by_every_pair(rows))
