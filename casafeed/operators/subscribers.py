"""Matches by any criterion a subscriber sets, and advice to subscribers whom little matches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casafeed.operators.digest import CRITERIA, criteria_side, criterion, latest_batch, latest_listings


def criterion_columns(rows: DataFrame, criteria: DataFrame) -> list[str]:
    """The columns that criteria name; each must be a number or boolean column of rows."""
    allowed = [f.name for f in rows.schema.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    known = F.coalesce(F.col("column").isin(allowed), F.lit(False))
    wrong = criteria.where(~known).first()
    if wrong is not None:
        raise ValueError(f"criterion on {wrong['column']!r}, which is no number or boolean column")
    return sorted(r["column"] for r in criteria.select("column").distinct().collect())


def subscriber_matches(history: DataFrame, prefs: DataFrame, criteria: DataFrame) -> DataFrame:
    """Listings of the last load date that meet all criteria of a subscriber.

    criteria holds pref_id, column and minimum, so a further criterion is a row
    and no change to this job. True counts as 1 and false as 0; NULL meets no
    criterion. An active subscriber without criteria gets every listing.

    Subscribers who ask for the same share one comparison with the listings.
    """
    names = criterion_columns(history, criteria)
    minimums = [F.max(F.when(F.col("column") == name, F.col("minimum"))).alias(f"min {name}") for name in names]
    asked = criteria.groupBy("pref_id").agg(F.count(F.lit(1)).alias("n"), *minimums)
    wants = F.struct("n", *[F.col(f"min {name}") for name in names]).alias("wants")
    asking = prefs.where("active").select("pref_id", "email").join(asked, "pref_id", "left").select("pref_id", "email", wants)

    # Booleans are compared as 0 and 1.
    values = [F.col(n).cast("int").alias(n) if history.schema[n].dataType == T.BooleanType() else F.col(n) for n in names]
    listings = latest_batch(history).select("listing_id", "listing_url", *values).distinct()
    met = [criterion(F.col(name), F.col("wants")[f"min {name}"]) for name in names]
    pairs = listings.join(criteria_side(asking.select("wants").distinct()), reduce(and_, met, F.lit(True)))
    found = pairs.select("wants", "listing_id", "listing_url").distinct()
    return asking.join(found, "wants").select("pref_id", "email", "listing_id", "listing_url")


def _unmet(row_col: str, pref_col: str) -> Column:
    return (~criterion(F.col(row_col), F.col("wants")[pref_col])).cast("int")


def preference_advice(history: DataFrame, prefs: DataFrame) -> DataFrame:
    """How many listings each minimum of a subscriber costs, and the smallest cut that adds one.

    One row per active subscriber and minimum that is set: the listings of the
    last load date that match, those that would without this minimum, the
    next lower value that adds a match, and the loads since anything matched.

    Listings are first counted by the compared values, so the comparison with
    the distinct wishes sees few rows however many listings there are.
    """
    asking = prefs.where("active").select("pref_id", F.struct(*[p for _, p in CRITERIA]).alias("wants"))
    wishes = criteria_side(asking.select("wants").distinct())
    values = [c for c, _ in CRITERIA]
    unmet = sum((_unmet(c, p) for c, p in CRITERIA), F.lit(0))

    batch = latest_listings(history).groupBy(*values).agg(F.count(F.lit(1)).alias("n"))
    sums = [F.sum(F.when(unmet == 0, F.col("n"))).alias("matched")]
    for c, p in CRITERIA:
        others_met = unmet == _unmet(c, p)
        sums.append(F.sum(F.when(others_met, F.col("n"))).alias(f"without {p}"))
        sums.append(F.max(F.when(others_met & (F.col(c) < F.col("wants")[p]), F.col(c))).alias(f"next {p}"))
    counts = batch.join(wishes, unmet <= 1).groupBy("wants").agg(*sums)

    seen = history.groupBy(*values).agg(F.max("process_dt").alias("process_dt"))
    last = seen.join(wishes, unmet == 0).groupBy("wants").agg(F.max("process_dt").alias("last match"))
    dates = history.select(F.array_sort(F.collect_set("process_dt"))).scalar()
    since = F.size(dates) - F.coalesce(F.array_position(dates, F.col("last match")), F.lit(0))

    def number(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    advice = F.array(*[
        F.struct(
            F.lit(p).alias("criterion"),
            F.col("wants")[p].cast("long").alias("minimum"),
            number(F.col("matched")).alias("matched"),
            number(F.col(f"without {p}")).alias("matched_without"),
            F.col(f"next {p}").cast("long").alias("next_value"),
        )
        for _, p in CRITERIA
    ])
    out = asking.join(counts, "wants", "left").join(last, "wants", "left")
    out = out.select("pref_id", since.cast("long").alias("loads_without_match"), F.explode(advice).alias("a"))
    return out.where("a.minimum is not null").select("pref_id", "a.*", "loads_without_match")


# DuckDB SQL stating what preference_advice returns, over views named after the
# input tables; used to test it.
PREFERENCE_ADVICE_SQL = """
WITH rows AS (
  SELECT DISTINCT process_dt, listing_id, title_address, title_desc_short, listing_price, expenses_amt, area_built,
         dorms_qty, baths_qty, listing_url
  FROM listing_history
), met AS (
  SELECT p.pref_id, r.*, process_dt = (SELECT max(process_dt) FROM listing_history) AS latest,
         min_dorms IS NULL OR coalesce(dorms_qty >= min_dorms, false) AS d,
         min_baths IS NULL OR coalesce(baths_qty >= min_baths, false) AS b,
         min_area_m2 IS NULL OR coalesce(area_built >= min_area_m2, false) AS a
  FROM alert_prefs p CROSS JOIN rows r WHERE p.active
), wants AS (
  SELECT pref_id, 'min_dorms' AS criterion, min_dorms AS minimum FROM alert_prefs WHERE active
  UNION ALL SELECT pref_id, 'min_baths', min_baths FROM alert_prefs WHERE active
  UNION ALL SELECT pref_id, 'min_area_m2', min_area_m2 FROM alert_prefs WHERE active
), judged AS (
  SELECT w.*, m.latest, m.process_dt, m.d AND m.b AND m.a AS every,
         CASE criterion WHEN 'min_dorms' THEN b AND a WHEN 'min_baths' THEN d AND a ELSE d AND b END AS others,
         CASE criterion WHEN 'min_dorms' THEN dorms_qty WHEN 'min_baths' THEN baths_qty ELSE area_built END AS value
  FROM wants w JOIN met m USING (pref_id) WHERE minimum IS NOT NULL
), summed AS (
  SELECT pref_id, criterion, minimum, count(*) FILTER (latest AND every) AS matched,
         count(*) FILTER (latest AND others) AS matched_without,
         max(value) FILTER (latest AND others AND value < minimum) AS next_value,
         max(process_dt) FILTER (every) AS last_match
  FROM judged GROUP BY ALL
)
SELECT pref_id, criterion, CAST(minimum AS BIGINT) AS minimum, matched, matched_without, next_value,
       (SELECT count(DISTINCT process_dt) FROM listing_history WHERE last_match IS NULL OR process_dt > last_match) AS loads_without_match
FROM summed
"""
