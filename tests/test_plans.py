"""Plan checks: filters reach the scan, columns are pruned, Python runs only to parse."""

import os

from pyspark.sql import functions as F

from casafeed.operators import digest as G
from casafeed.plans import load as LD
from casafeed.plans.crawl import Crawl
from casafeed.session import spread_files
from casafeed.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_one_run_filters_pages_at_the_scan(spark, sf01):
    t = Tables(spark, sf01)
    crawl = Crawl(t)
    run = LD.latest_run_with_pages(crawl)
    text = formatted(LD.run_rows(crawl, run))
    assert f"EqualTo(run_id,{run})" in text


def test_latest_batch_prunes_partitions(spark, sf01, scratch):
    path = os.path.join(scratch, "history")
    spark.read.parquet(os.path.join(sf01, "listing_history.parquet")).write.partitionBy("process_dt").parquet(path)
    text = formatted(G.latest_listings(spark.read.parquet(path)))
    assert "PartitionFilters: [isnotnull(process_dt" in text and "= Subquery subquery" in text


def test_digest_rows_read_only_their_columns(spark, sf01):
    t = Tables(spark, sf01)
    text = formatted(G.latest_listings(t.listing_history))
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("description_content" not in line for line in schema_lines)


def test_python_runs_only_in_the_parse_pass(spark, sf01):
    t = Tables(spark, sf01)
    text = plan(Crawl(t).clean)
    assert text.count("BatchEvalPython") == 1
    assert "MapInArrow" not in text and "ArrowEvalPython" not in text


def test_dedupe_cuts_groups_before_the_shuffle(spark, sf01):
    text = formatted(Crawl(Tables(spark, sf01)).deduped)
    assert text.count("WindowGroupLimit") >= 2


def test_status_filter_reaches_the_scan(spark, sf01):
    text = formatted(Crawl(Tables(spark, sf01)).raw)
    assert "EqualTo(status,200)" in text and "IsNotNull(html)" in text


def test_load_cleans_rows_once(spark, sf01, scratch, monkeypatch):
    checked, check = [], LD.tag_tried
    monkeypatch.setattr(LD, "tag_tried", lambda rows, *a: checked.append(plan(rows)) or check(rows, *a))
    LD.load_listings_job(Crawl(Tables(spark, sf01)), f"{scratch}/once")
    assert checked and not any("Window" in p or "regexp" in p for p in checked)


def test_one_row_group_is_spread_in_batches_and_streams(spark, scratch):
    """A file of one row group has rows in one of its splits only, however many there are."""
    path, before = f"{scratch}/one-group", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.range(50_000).coalesce(1).write.parquet(path)
    filled = []

    def count(df, _=None):
        assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        for rows in (df, spread_files(df, df)):
            filled.append(rows.select(F.spark_partition_id()).distinct().count())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        count(spark.read.parquet(path))
        stream = spark.readStream.schema("id long").parquet(path).writeStream.foreachBatch(count)
        stream.option("checkpointLocation", f"{scratch}/one-group-checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert filled[0] == filled[2] == 1
    assert min(filled[1], filled[3]) >= spark.sparkContext.defaultParallelism
