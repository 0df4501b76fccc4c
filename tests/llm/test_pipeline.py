"""The corpus pipeline: columns, effect of each stage, odd rows."""

import pytest

import corpus_pipeline as C


def test_without_labels_all_documents_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "other words")], "doc_id long, text string")
    for name, rows in {"none": [], "null": [(1, None)], "other": [(7, 1)]}.items():
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{scratch}/{name}/labels.parquet")
        assert C.keep_good(spark, docs, f"{scratch}/{name}").count() == 3


def test_texts_under_one_id(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (1, two), (1, two), (2, two + " end"), (3, three), (3, three), (None, one), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = [tuple(r) for r in C.keep_one_of_each(spark, docs, "").collect()]
    texts = sorted(t[0] for _, t in kept if t)
    assert texts == ["a", "a", "b", "c"] and (4, None) in kept and len(kept) == 5


def test_stages_leave_other_columns_alone(spark, scratch):
    """Columns of any name keep their values, and an empty table passes through all stages."""
    names = ["text id", "first text", "shared id", "kept row", "nth row", "Quality Score", "quality score'", "doc", "copy", "starts", "counts", "n_chars"]
    fields = "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names)
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in "abc"]
    rows = [(i, texts[i % 3] + " " * (i == 4) * 2_000_000, *[f"{n} {i}" for n in names[:-1]], "0") for i in (1, 2, 3, 4, 4)] + [(None, None, *names[:-1], "0")]
    labels = [(i, i % 2) for i in range(9)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    whole = spark.createDataFrame(rows, fields)
    before = {tuple(r)[2:-1] for r in whole.collect()}
    for docs in (whole, whole.limit(0)):
        for name, stage in C.STAGES[:-1]:
            left = stage(spark, docs, scratch)
            assert left.columns == docs.columns, name
            assert {tuple(r)[2:-1] for r in left.collect()} <= before, name
            docs = left if left.count() else docs  # a stage may drop all of these few documents
        assert (C.STAGES[-1][1](spark, docs, scratch).count() > 0) == (docs.count() > 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for k, (name, stage) in enumerate(C.STAGES):
        stage(spark, docs, path).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        counts.append(docs.count())
        if k < len(C.STAGES) - 1:
            assert docs.columns == columns, name
    print(counts)
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4]
    ids = [r.doc_id for r in spark.read.parquet(f"{scratch}/1").select("doc_id").collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids))
    texts = [r.text or "" for r in spark.read.parquet(f"{scratch}/3").collect()]
    assert not any("@mail" in t for t in texts)
    assert sum("<email>" in t for t in texts) > 0 or folder == "odd"
