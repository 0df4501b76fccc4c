"""Near-duplicate components against a comparison of every pair."""

from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from casafeed.llm import near_duplicates as N

SPACE = " \t\n\v\f\r"


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACE[1:]:
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def by_every_pair(rows, similarity):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if i is None or j is None or min(len(a), len(b)) < similarity * max(len(a), len(b), 1):
                continue
            if len(a & b) >= similarity * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return sorted(((i, len(s), find(i), i == find(i) or i is None) for i, s in sets), key=repr)


def found(spark, rows, similarity):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((tuple(r) for r in N.near_duplicates(df, similarity).collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_equal_every_pair(spark, data_dir, folder):
    table = pq.read_table(f"{data_dir}/{folder}/documents.parquet", columns=["doc_id", "text"])
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))
    similarity = Fraction(17, 20)
    assert found(spark, rows, similarity) == by_every_pair(rows, similarity)


def test_odd_rows(spark):
    words = [f"w{i}" for i in range(60)]
    changed = [*words[:59], "other"]
    rows = [
        (5, " ".join(words)), (3, "\n".join(changed).upper()), (9, " ".join(words)), (9, " ".join(words)),
        (7, None), (8, ""), (10, " \t\n"), (11, "one two"), (12, "One  two"), (13, "one"), (None, "one"),
        (20, "x " * 50_000), (21, "x x x x x"), (22, "é b"), (23, "é b"),
    ]
    assert found(spark, rows, Fraction(4, 5)) == by_every_pair(rows, Fraction(4, 5))


def test_empty_table(spark):
    assert found(spark, [], Fraction(4, 5)) == []


def test_extra_columns_are_ignored(spark):
    df = spark.createDataFrame([(1, "a b c d e f", 1, 2)], "doc_id long, text string, component_id long, n_shingles long")
    assert N.near_duplicates(df).collect()[0][:] == (1, 2, 1, True)


def test_large_regions_and_blocks(spark, monkeypatch):
    """With tiny limits, many near copies of one text are joined through their order and compared by blocks."""
    monkeypatch.setattr(N, "REGION", 4)
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 800)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(base[:k] + [f"new{i}"] + base[k + 1 :])) for i, k in ((i, i * 7 % 80) for i in range(60))]
    rows += [(100 + i, " ".join(f"v{i}x{j}" for j in range(30))) for i in range(5)]
    assert found(spark, rows, Fraction(17, 20)) == by_every_pair(rows, Fraction(17, 20))
