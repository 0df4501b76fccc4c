"""Run-time stamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casafeed.functions.text import _col


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without time zone."""
    # From the epoch, not from local time, which repeats an hour when daylight saving ends.
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def whole_seconds(ts: Column | str) -> Column:
    """The instant truncated to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(_col(ts)))


def run_date_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of the UTC date."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd")


def run_time_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC', seconds truncated."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss 'UTC'")


# DuckDB SQL stating the run-time texts of every run (session time zone UTC).
FORMAT_RUN_TIME_SQL = """
SELECT run_id, strftime(started_at, '%Y-%m-%d') AS run_date_text,
       strftime(started_at, '%Y-%m-%d %H:%M:%S') || ' UTC' AS run_time_text
FROM crawl_runs
"""
