"""The quality model: the pair identity, held-out accuracy and odd rows."""

import itertools

import numpy as np
import pyarrow as pa

from casafeed.llm import quality as Q


def test_score_sums_every_pair():
    random = np.random.default_rng(1)
    size = Q.BUCKETS + Q.BINS * len(Q.STATISTICS)
    model = Q.Model(np.sort(random.random((len(Q.STATISTICS), Q.BINS - 1)), 1), 0.1, random.normal(0, 0.1, size), random.normal(0, 0.1, (size, Q.FACTORS)))
    texts = pa.array(["one two  two three!", None, "", "ÉA b\nc 12", "x " * 50])
    statistics, buckets, values, bounds = Q.describe(texts)
    for i, got in enumerate(model.score(texts)):
        entries = [(b, v) for b, v in zip(buckets[bounds[i] : bounds[i + 1]], values[bounds[i] : bounds[i + 1]], strict=True)]
        entries += [(m, 1.0) for m in model.marks(statistics)[i]]
        raw = model.bias + sum(model.weights[b] * v for b, v in entries)
        raw += sum(model.factors[a] @ model.factors[b] * x * y for (a, x), (b, y) in itertools.combinations(entries, 2))
        assert abs(got - 1 / (1 + np.exp(-raw))) < 1e-9


def test_held_out_accuracy(spark, data_dir):
    rows = Q.document_quality(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    rows = rows.where("held_out and quality is not null").select("score", "predicted", "quality").toPandas()
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    area = np.mean([(good > s).mean() + (good == s).mean() / 2 for s in bad])
    print("area under the curve", area, "accuracy", (rows.predicted == rows.quality).mean(), "kept good", (good >= Q.THRESHOLD).mean(), "kept bad", (bad >= Q.THRESHOLD).mean())
    assert area > 0.95
    assert (rows.predicted == rows.quality).mean() > 0.95


def test_odd_rows(spark, odd):
    assert Q.document_quality(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    docs = spark.createDataFrame([(1, None, 5.0), (None, "", 5.0), (2, "w" * 100_000, 5.0), (2, "a b", None)], "doc_id long, text string, score double")
    none = Q.fit_quality(docs, spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int"))
    assert [r.score for r in Q.with_quality(docs, none).collect()] == [0.5] * 4
    assert Q.with_quality(docs.limit(0), none).count() == 0
