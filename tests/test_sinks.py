"""History reads, conforming to the target, appends and row-level quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from casafeed.schemas import CLEAN_SCHEMA
from casafeed.sources import sinks


def test_append_keeps_old_rows(spark, sf01, scratch):
    history = spark.read.parquet(os.path.join(sf01, "listing_history.parquet"))
    path = os.path.join(scratch, "history")
    sinks.append_rows(history, path)
    sinks.append_rows(history.limit(5), path)
    assert spark.read.parquet(path).count() == history.count() + 5


def test_bad_rows_are_quarantined_one_by_one(spark, sf01, scratch):
    good = spark.read.parquet(os.path.join(sf01, "listing_history.parquet")).limit(4)
    bad_title = good.limit(1).withColumn("title_address", F.lit("x" * 151))
    bad_null = good.limit(1).withColumn("listing_url", F.lit(None).cast("string"))
    bad_neg = good.limit(1).withColumn("price_amt", F.lit(-5).cast("long"))
    rows = good.unionByName(bad_title).unionByName(bad_null).unionByName(bad_neg)
    path, rejects = os.path.join(scratch, "history"), os.path.join(scratch, "rejects")
    out = sinks.append_with_rejects(rows.select(*CLEAN_SCHEMA.names), path, rejects).collect()
    assert sum(r["loaded"] for r in out) == 4
    reasons = sorted(r for row in out if not row["loaded"] for r in row["reasons"])
    assert reasons == ["listing_url:required", "price_amt:min_value", "title_address:max_chars"]
    assert spark.read.parquet(path).count() == 4
    assert spark.read.parquet(rejects).count() == 3
