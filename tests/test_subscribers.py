"""Criteria given as data, and advice on minimums that match little."""

import datetime as dt
import os

import pytest

from casafeed.operators import subscribers as S
from casafeed.plans import queries as Q
from casafeed.schemas import CLEAN_SCHEMA
from tests.helpers import assert_matches_sql

DAY = dt.date(2026, 5, 2)
PREFS = "pref_id long, email string, active boolean, min_baths int, min_dorms int, min_area_m2 int"


def listings(spark, *rows):
    """History rows with the given columns set."""
    return spark.createDataFrame([tuple(({"process_dt": DAY, "listing_url": "u"} | r).get(c) for c in CLEAN_SCHEMA.names) for r in rows], CLEAN_SCHEMA)


@pytest.fixture()
def history(spark):
    return listings(
        spark,
        {"listing_id": "a", "room_qty": 3, "pets_ind": True},
        {"listing_id": "a", "room_qty": 3, "pets_ind": True},
        {"listing_id": "b", "room_qty": 5, "pets_ind": False},
        {"listing_id": "c", "room_qty": None, "pets_ind": True},
        {"listing_id": "old", "room_qty": 9, "pets_ind": True, "process_dt": dt.date(2026, 5, 1)},
    )


def matches(spark, history, criteria):
    prefs = spark.createDataFrame([(1, "x", True, None, None, None), (2, None, True, None, None, None), (3, "z", False, None, None, None)], PREFS)
    criteria = spark.createDataFrame(criteria, 'pref_id long, column string, minimum long')
    return sorted((r.pref_id, r.listing_id) for r in S.subscriber_matches(history, prefs, criteria).collect())


def test_criteria_are_data(spark, history):
    everything = [(2, "a"), (2, "b"), (2, "c")]
    assert matches(spark, history, []) == [(1, "a"), (1, "b"), (1, "c"), *everything]
    assert matches(spark, history, [(1, "room_qty", 3), (3, "room_qty", 1)]) == [(1, "a"), (1, "b"), *everything]
    assert matches(spark, history, [(1, "room_qty", 3), (1, "pets_ind", 1)]) == [(1, "a"), *everything]
    assert matches(spark, history, [(1, "room_qty", 3), (1, "room_qty", 4)]) == [(1, "b"), *everything]


@pytest.mark.parametrize("column", ["listing_id", "no_such_column", None])
def test_criteria_on_other_columns_are_refused(spark, history, column):
    with pytest.raises(ValueError):
        matches(spark, history, [(1, column, 1)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_advice_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_matches_sql(Q.advice(spark, folder), folder, S.PREFERENCE_ADVICE_SQL)


def test_advice_without_history(spark):
    prefs = spark.createDataFrame([(1, "x", True, 2, None, None), (2, "y", True, None, None, None)], PREFS)
    rows = S.preference_advice(spark.createDataFrame([], CLEAN_SCHEMA), prefs).collect()
    assert [tuple(r) for r in rows] == [(1, "min_baths", 2, 0, 0, None, 0)]
