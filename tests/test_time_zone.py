"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from newsflow.plans import collection

from oracle import rows_of_spark

QUERIES = [collection.day_window_filter, collection.late_arrivals, collection.top_k,
           ]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_another_session_time_zone(spark, sf_small, query):
    def rows():
        return sorted(rows_of_spark(query(spark, sf_small))[1], key=repr)
    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other and utc
