"""Search-reply queries against DuckDB, and hand-made bodies."""

from __future__ import annotations

import datetime as dt

import pytest

from newsflow.operators import search as S
from newsflow.plans import search as P

from oracle import assert_same, duck

CASES = [
    (P.search_response_flatten, P.SEARCH_RESPONSE_FLATTEN_SQL),
    (P.search_response_status_report, P.SEARCH_RESPONSE_STATUS_REPORT_SQL),
    (P.latest_search_response, P.LATEST_SEARCH_RESPONSE_SQL),
    (P.stage_search_results, P.STAGE_SEARCH_RESULTS_SQL),
    (P.search_response_quarantine, P.SEARCH_RESPONSE_QUARANTINE_SQL),
    (P.stage_search_quarantine, P.STAGE_SEARCH_QUARANTINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    n = assert_same(query(spark, tables_dir), duck(tables_dir), sql)
    if where == "sf_small":
        assert n > 0


def _responses(spark, bodies):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "2026-03-02", "inflation", ts, status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, run_date string, topic string, "
                                       "requested_at timestamp, status int, body string")


def test_outcomes_of_odd_bodies(spark):
    # Invented reply bodies covering each outcome.
    bodies = [
        (200, '{"totalArticles": 2, "articles": [{"title": "A \\u00e9", "content": 5}, 3]}'),
        (200, "{}"),
        (200, '{"articles": []}'),
        (403, '{"errors": ["Forbidden"]}'),
        (200, "not json"),
        (200, None),
        (200, '{"articles": [{"title": "x"}]} trailing'),
    ]
    df = _responses(spark, bodies)
    outcomes = {r.response_id: r.outcome for r in S.with_outcome(df).collect()}
    assert outcomes == {1: "ok", 2: "empty", 3: "empty", 4: "error", 5: "unparseable",
                        6: "unparseable", 7: "unparseable"}
    flat = S.flatten_articles(df).collect()
    assert [(r.response_id, r.article_no, r.title, r.content) for r in flat] == [
        (1, 1, "A é", None)]
    quarantined = {r.response_id for r in S.response_quarantine(df).collect()}
    assert quarantined == {5, 6, 7}


def test_exported_results_are_the_staged_ones(spark, sf_small):
    import json

    from newsflow.plans import search
    staged = {r.object_key: r for r in search.stage_search_results(spark, sf_small).collect()}
    found = search.export_search_results(spark, sf_small).collect()
    assert {r.object_key for r in found} == set(staged) and sum(r.n_writes for r in found) >= len(found)
    for r in found:
        own = staged[r.object_key]
        assert json.loads(r.body) == {"title": own.title, "description": own.description,
                                      "publishedAt": own.published_at, "topic": own.topic,
                                      "content": own.content}
        assert (r.response_id, r.article_no) == (own.response_id, own.article_no)
