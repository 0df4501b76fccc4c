"""Command line: run the daily jobs with spark-submit or python -m casafeed.

  load    replay every crawl run into the history table
  run     load one crawl run (default: the latest with index pages)
  digest  write today's digest of every active subscriber
  ingest  stream new detail snapshots into history, with digests

The input folder holds the snapshot tables (crawl_runs, alert_prefs,
index_pages, detail_pages) as Parquet; history, rejects and digests are
Parquet tables at the paths given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="casafeed")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("load", "run", "digest", "ingest"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True, help="folder of the input Parquet tables")
        s.add_argument("--history", required=True, help="history table path")
        s.add_argument("--rejects", help="rejects table path (default: beside history)")
        if name in ("load", "run"):
            s.add_argument("--mode", default="historical", choices=("historical", "corrected"))
            s.add_argument("--limits", help="table of the target's limits; rows that break them are refused")
        if name == "run":
            s.add_argument("--run-id", type=int)
        if name in ("digest", "ingest"):
            s.add_argument("--digest", required=True, help="digest table path")
        if name == "ingest":
            s.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
            s.add_argument("--last-day-complete", action="store_true", help="load the latest landing day too: all its files have arrived")
            s.add_argument("--log", help="batch log table path (default: beside history)")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"casafeed-{a.command}").getOrCreate()
    rejects = a.rejects or a.history.rstrip("/") + "_rejects"

    from casafeed.plans import load as LD
    from casafeed.plans.crawl import Crawl
    from casafeed.sources.history import read_history
    from casafeed.sources.tables import Tables

    tables = Tables(spark, a.tables)
    limits = spark.read.parquet(a.limits) if getattr(a, "limits", None) else None
    if a.command == "load":
        LD.load_listings_job(Crawl(tables, a.mode), a.history, rejects, limits=limits)
    elif a.command == "run":
        crawl = Crawl(tables, a.mode)
        run_id = a.run_id if a.run_id is not None else LD.latest_run_with_pages(crawl)
        if run_id is not None:
            LD.load_run_job(crawl, run_id, a.history, rejects, limits=limits)
    elif a.command == "digest":
        from casafeed.operators.digest import daily_digest

        daily_digest(read_history(spark, a.history), tables.alert_prefs).write.mode("overwrite").parquet(a.digest)
    else:
        from casafeed.streaming.ingest import IngestPaths, run_ingest

        log = a.log or a.history.rstrip("/") + "_ingest_log"
        paths = IngestPaths(a.history, log, rejects, a.checkpoint, a.digest)
        run_ingest(spark, a.tables, "detail_pages*", tables.crawl_runs, paths, prefs=tables.alert_prefs,
                   last_day_complete=a.last_day_complete)


if __name__ == "__main__":
    main()
