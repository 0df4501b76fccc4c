"""Jobs compared with the DuckDB SQL that states their result, on real tables."""

import os

import pytest
from casafeed.operators import digest as G
from casafeed.plans import queries as Q
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_digest_counts(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    df = Q.subscriber_digest(spark, folder).select("pref_id", "email", "total", "matched")
    assert_matches_sql(df, folder, G.DAILY_DIGEST_COUNTS_SQL)


def test_corrected_digest_says_no_matches(spark, sf01):
    df = Q.subscriber_digest_corrected(spark, sf01).collect()
    assert df
    for r in df:
        if r["matched"] == 0:
            assert "none has" in r["body"] and r["links"] == ""
        else:
            assert r["links"] in r["body"]
    empty = Q.subscriber_digest_corrected(spark, sf01, run_date="1999-01-01").collect()
    assert all(r["total"] == 0 and r["matched"] == 0 for r in empty)
