"""Stamps in a session time zone with daylight saving."""

import datetime as dt

from casafeed.functions import time as M


def test_repeated_autumn_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [dt.datetime(2026, 11, 1, h, 30, 5, 999_999, dt.UTC) for h in range(3, 9)] + [dt.datetime(2026, 3, 8, 7, 0, tzinfo=dt.UTC), dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.UTC)]
        df = spark.createDataFrame([(i, int(t.timestamp()) * 1_000_000 + t.microsecond) for i, t in enumerate(times)], "i int, us long").selectExpr("i", "timestamp_micros(us) ts")
        rows = df.select("i", M.run_time_text("ts").alias("text"), M.utc_date("ts").alias("day")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["text"] for r in rows] == [t.strftime("%Y-%m-%d %H:%M:%S UTC") for t in times]
    assert [r["day"] for r in rows] == [t.date() for t in times]
