"""The latest batch of history and the digest built from it.

A digest describes a batch of history rows (usually one load date) for one
subscriber: how many distinct digest rows there are, how many meet the
subscriber's minimums, and an HTML list of the matching links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casafeed import profile
from casafeed.functions.text import link_line
from casafeed.schemas import DIGEST_COLUMNS

# Columns compared with a subscriber's minimums, as (listing column, preference column).
CRITERIA = (("baths_qty", "min_baths"), ("dorms_qty", "min_dorms"), ("area_built", "min_area_m2"))

# Largest number of distinct preference combinations that is broadcast.
MAX_BROADCAST_CRITERIA = 100_000
# Largest number of report groups (load dates) that is broadcast.
MAX_BROADCAST_GROUPS = 100_000


def last_load_date(history: DataFrame) -> DataFrame:
    """Exactly one row: the greatest process_dt, NULL on an empty table."""
    return history.agg(F.max("process_dt").alias("last_dt"))


def _last_date(history: DataFrame) -> Column:
    return history.select(F.max("process_dt")).scalar()


def latest_batch(history: DataFrame) -> DataFrame:
    """Every row of the last load date; the date is a scalar subquery."""
    return history.where(F.col("process_dt") == _last_date(history))


def digest_columns(history: DataFrame) -> DataFrame:
    return history.select(*DIGEST_COLUMNS)


def distinct_digest_rows(history: DataFrame, by=()) -> DataFrame:
    """Distinct digest rows (over all nine columns, NULLs equal), per `by` columns."""
    return history.select(*by, *DIGEST_COLUMNS).distinct()


def latest_listings(history: DataFrame, run_date=None) -> DataFrame:
    """Distinct digest rows of one load date: run_date, or the last date when None."""
    date = _last_date(history) if run_date is None else F.lit(run_date).cast("date")
    return distinct_digest_rows(history.where(F.col("process_dt") == date))


def meets(minimums: dict[str, int]) -> Column:
    """All of {column: minimum} hold; a NULL value fails."""
    cond = F.lit(True)
    for col, minimum in minimums.items():
        cond = cond & (F.col(col) >= F.lit(minimum))
    return F.coalesce(cond, F.lit(False))


def match_preferences(history: DataFrame, minimums=None) -> DataFrame:
    minimums = profile.STANDARD_PREFERENCES if minimums is None else minimums
    return history.where(meets(minimums)).select(
        "listing_id", "listing_url", "process_dt", "dorms_qty", "baths_qty", "area_built"
    )


def joined_links(lines: Column) -> Column:
    """Newline-joined link lines of an array of struct<listing_url, ...>, sorted by URL bytes."""
    return F.array_join(F.transform(F.array_sort(lines), lambda x: link_line(x["listing_url"])), "\n")


def digest_counts(history: DataFrame, minimums=None, by="process_dt") -> DataFrame:
    """Per date: distinct digest rows and how many meet the minimums."""
    minimums = profile.STANDARD_PREFERENCES if minimums is None else minimums
    rows = distinct_digest_rows(history, by=(by,))
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("total"), F.count_if(meets(minimums)).alias("matched"))


def link_list(history: DataFrame, minimums=None, by="process_dt") -> DataFrame:
    """Per date: the HTML link list of matching digest rows, empty string when none."""
    minimums = profile.STANDARD_PREFERENCES if minimums is None else minimums
    rows = distinct_digest_rows(history, by=(by,))
    hits = F.collect_list(F.when(meets(minimums), F.struct("listing_url")))
    return rows.groupBy(by).agg(joined_links(hits).alias("links"))


def criterion(value: Column, minimum: Column) -> Column:
    """Whether a value meets a minimum; without a minimum all do, NULL meets none."""
    return minimum.isNull() | F.coalesce(value >= minimum, F.lit(False))


def criteria_side(criteria: DataFrame) -> DataFrame:
    """Distinct criteria as one side of a join: broadcast when counted to be few."""
    return F.broadcast(criteria) if criteria.count() <= MAX_BROADCAST_CRITERIA else criteria


def subscriber_digests(batch: DataFrame, groups: DataFrame, prefs: DataFrame, by: str) -> DataFrame:
    """total, matched and links for every group of `groups` and every preference row.

    batch: distinct digest rows with a `by` column naming their group.
    groups: one row per group to report, even when it has no rows.
    prefs: pref_id, min_baths, min_dorms, min_area_m2 (NULL drops a criterion).

    Subscribers share few distinct criteria, so rows are matched against the
    distinct criteria only, by a broadcast join whose size is checked first;
    the results are then joined back to every subscriber on the criteria.
    """
    crit_cols = [p for _, p in CRITERIA]
    right = criteria_side(prefs.select(*crit_cols).distinct())
    cond = None
    for row_col, pref_col in CRITERIA:
        c = criterion(F.col(row_col), F.col(pref_col))
        cond = c if cond is None else cond & c
    pairs = batch.join(right, cond, "inner")
    matched = pairs.groupBy(by, *crit_cols).agg(
        F.count(F.lit(1)).alias("matched"), joined_links(F.collect_list(F.struct("listing_url"))).alias("links")
    )
    totals = batch.groupBy(by).agg(F.count(F.lit(1)).alias("total"))
    # One output row per group and subscriber. Groups are load dates, bounded
    # by the days of history, so they are the broadcast side once counted;
    # subscribers stream past them.
    days = groups.select(by).distinct()
    n_days = days.count()
    grid = prefs.crossJoin(F.broadcast(days) if n_days <= MAX_BROADCAST_GROUPS else days)
    # Renamed apart: grid and matched share lineage, so their columns must not be told apart by origin.
    matched = matched.select(
        F.col(by).alias("_m_by"), *[F.col(c).alias(f"_m_{c}") for c in crit_cols], "matched", "links"
    )
    on = [F.col(by) == F.col("_m_by")] + [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in crit_cols]
    out = grid.join(matched, on, "left").drop("_m_by", *[f"_m_{c}" for c in crit_cols])
    totals = totals.select(F.col(by).alias("_t_by"), "total")
    out = out.join(totals, F.col(by) == F.col("_t_by"), "left").drop("_t_by")
    return out.select(
        by,
        *[c for c in prefs.columns],
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("links", F.lit("")).alias("links"),
    )


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("any"))


def render_digest(total: Column, matched: Column, links: Column, min_baths: Column, min_dorms: Column,
                  min_area: Column, corrected: bool = False) -> Column:
    """The HTML body of a digest.

    The historical rule picks the "nothing new" body only when the batch is
    empty, so a batch without matches still sends an empty list; the corrected
    rule sends the "no matches" body whenever nothing matches.
    """
    wanted = F.format_string(
        "at least %s bathrooms, %s bedrooms and %s m2 built", _shown(min_baths), _shown(min_dorms), _shown(min_area)
    )
    full = F.format_string(
        "<html><body><h2>New listings today</h2><p>%s listings were loaded today; %s of them have %s.</p>"
        "<p>Matching listings:</p>\n%s\n</body></html>",
        total.cast("string"), matched.cast("string"), wanted, links,
    )
    empty = F.format_string(
        "<html><body><h2>New listings today</h2><p>%s listings were loaded today and none has %s.</p></body></html>",
        total.cast("string"), wanted,
    )
    nothing_when = matched == 0 if corrected else total == 0
    return F.when(nothing_when, empty).otherwise(full)


def daily_digest(history: DataFrame, prefs: DataFrame, run_date=None, corrected: bool = False) -> DataFrame:
    """One digest row per active subscriber for one load date.

    Without run_date the last load date is used. With no rows that day,
    totals are zero.
    """
    active = prefs.where(F.col("active")).select("pref_id", "email", "min_baths", "min_dorms", "min_area_m2")
    date = _last_date(history) if run_date is None else F.lit(run_date).cast("date")
    batch = distinct_digest_rows(history.where(F.col("process_dt") == date)).withColumn("_day", F.lit(0))
    groups = active.sparkSession.range(1).select(F.lit(0).alias("_day"))
    out = subscriber_digests(batch, groups, active, "_day")
    body = render_digest(F.col("total"), F.col("matched"), F.col("links"), F.col("min_baths"), F.col("min_dorms"),
                         F.col("min_area_m2"), corrected)
    return out.select("pref_id", "email", "total", "matched", "links", body.alias("body"))


def digest_backfill(history: DataFrame, prefs: DataFrame) -> DataFrame:
    """The digest of every active subscriber for every load date of history."""
    active = prefs.where(F.col("active")).select("pref_id", "min_baths", "min_dorms", "min_area_m2")
    batch = distinct_digest_rows(history, by=("process_dt",))
    groups = history.select("process_dt").distinct()
    out = subscriber_digests(batch, groups, active, "process_dt")
    return out.select("process_dt", "pref_id", "total", "matched", "links")


# DuckDB SQL stating what the history and digest jobs return, over views named
# after the input tables; used to test the jobs above.
_MATCH_SQL = "(dorms_qty >= 2 AND baths_qty >= 2 AND area_built >= 100)"
_DIGEST_COLS_SQL = (
    "listing_id, title_address, title_desc_short, listing_price, expenses_amt, area_built, dorms_qty, baths_qty, listing_url"
)
_LINK_SQL = (
    "'<p><a href=''' || {u} || '''>' || {u} || '</a></p>'"
).format(
    u="replace(replace(replace(replace(replace(listing_url, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#x27;')"
)

KNOWN_IDS_SQL = "SELECT DISTINCT CAST(listing_id AS VARCHAR) AS listing_id FROM listing_history"

LAST_LOAD_DATE_SQL = "SELECT max(process_dt) AS last_dt FROM listing_history"

LATEST_BATCH_SQL = "SELECT * FROM listing_history WHERE process_dt = (SELECT max(process_dt) FROM listing_history)"

DIGEST_COLUMNS_SQL = f"SELECT {_DIGEST_COLS_SQL} FROM listing_history"

DISTINCT_DIGEST_ROWS_SQL = f"SELECT DISTINCT {_DIGEST_COLS_SQL} FROM listing_history"

MATCH_PREFERENCES_SQL = (
    "SELECT listing_id, listing_url, process_dt, dorms_qty, baths_qty, area_built FROM listing_history "
    f"WHERE {_MATCH_SQL}"
)

DIGEST_COUNTS_SQL = f"""
SELECT process_dt, count(*) AS total, count(*) FILTER (WHERE {_MATCH_SQL}) AS matched
FROM (SELECT DISTINCT process_dt, {_DIGEST_COLS_SQL} FROM listing_history) d
GROUP BY process_dt
"""

LINK_LIST_SQL = f"""
SELECT process_dt,
       coalesce(string_agg({_LINK_SQL}, chr(10) ORDER BY listing_url) FILTER (WHERE {_MATCH_SQL}), '') AS links
FROM (SELECT DISTINCT process_dt, {_DIGEST_COLS_SQL} FROM listing_history) d
GROUP BY process_dt
"""

LATEST_LISTINGS_SQL = f"""
SELECT DISTINCT {_DIGEST_COLS_SQL} FROM listing_history
WHERE process_dt = (SELECT max(process_dt) FROM listing_history)
"""

DIGEST_BACKFILL_SQL = f"""
WITH d AS (SELECT DISTINCT process_dt, {_DIGEST_COLS_SQL} FROM listing_history),
p AS (SELECT pref_id, min_baths, min_dorms, min_area_m2 FROM alert_prefs WHERE active),
dates AS (SELECT DISTINCT process_dt FROM listing_history),
totals AS (SELECT process_dt, count(*) AS total FROM d GROUP BY process_dt),
hits AS (
  SELECT d.process_dt, p.pref_id, count(*) AS matched,
         string_agg({_LINK_SQL}, chr(10) ORDER BY listing_url) AS links
  FROM d JOIN p
    ON (p.min_baths IS NULL OR d.baths_qty >= p.min_baths)
   AND (p.min_dorms IS NULL OR d.dorms_qty >= p.min_dorms)
   AND (p.min_area_m2 IS NULL OR d.area_built >= p.min_area_m2)
  GROUP BY d.process_dt, p.pref_id
)
SELECT dates.process_dt, p.pref_id, coalesce(totals.total, 0) AS total, coalesce(hits.matched, 0) AS matched,
       coalesce(hits.links, '') AS links
FROM dates CROSS JOIN p
LEFT JOIN totals ON totals.process_dt = dates.process_dt
LEFT JOIN hits ON hits.process_dt = dates.process_dt AND hits.pref_id = p.pref_id
"""

DAILY_DIGEST_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_DIGEST_COLS_SQL} FROM listing_history
           WHERE process_dt = (SELECT max(process_dt) FROM listing_history)),
p AS (SELECT pref_id, email, min_baths, min_dorms, min_area_m2 FROM alert_prefs WHERE active)
SELECT p.pref_id, p.email, (SELECT count(*) FROM d) AS total,
       (SELECT count(*) FROM d
         WHERE (p.min_baths IS NULL OR d.baths_qty >= p.min_baths)
           AND (p.min_dorms IS NULL OR d.dorms_qty >= p.min_dorms)
           AND (p.min_area_m2 IS NULL OR d.area_built >= p.min_area_m2)) AS matched
FROM p
"""
