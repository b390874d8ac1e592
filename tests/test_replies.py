"""Summarizer-reply queries against DuckDB, and reply classification cases."""

from __future__ import annotations

import datetime as dt

import pytest

from newsflow.functions.summarizers import parse_reply
from newsflow.operators.replies import classify_replies
from newsflow.plans import replies as P

from oracle import assert_same, duck

CASES = [
    (P.parse_model_replies, P.PARSE_MODEL_REPLIES_SQL),
    (P.latest_model_reply, P.LATEST_MODEL_REPLY_SQL),
    (P.summarized_zone, P.SUMMARIZED_ZONE_SQL),
    (P.pending_summaries, P.PENDING_SUMMARIES_SQL),
    (P.summary_coverage_report, P.SUMMARY_COVERAGE_REPORT_SQL),
    (P.summarized_zone_quarantine, P.SUMMARIZED_ZONE_QUARANTINE_SQL),
    (P.daily_topic_digest, P.DAILY_TOPIC_DIGEST_SQL),
    (P.summary_freshness, P.SUMMARY_FRESHNESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)


# Invented reply bodies: one per classification.
BODIES = [
    (200, '{"summary_text": "Fed holds.\\nRates \\u00e9 steady "}', "ok", "Fed holds.\nRates é steady "),
    (200, '[{"summary_text": "x"}]', "bad_reply", None),
    (200, '{"generated_text": "x"}', "bad_reply", None),
    (200, "plain words", "not_json", None),
    (424, '{"ErrorCode": "CLIENT_ERROR_FROM_MODEL", "Message": "boom"}', "model_error", None),
    (200, '{"summary_text": 5}', "bad_reply", None),
]


def test_reply_classes_in_spark_and_python(spark):
    ts = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
    rows = [(i, "2026-03-02/inflation/a.json", 1, "m", ts, status, body)
            for i, (status, body, _, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "reply_id bigint, source_key string, chunk_no int, "
                                     "model string, requested_at timestamp, http_status int, "
                                     "body string")
    got = {r.reply_id: (r.status, r.summary, r.error_code)
           for r in classify_replies(df).collect()}
    for i, (status, body, want, summary) in enumerate(BODIES):
        assert got[i][0] == want
        assert got[i][1] == summary
        assert parse_reply(body, status)[0] == want
    assert got[4][2] == "CLIENT_ERROR_FROM_MODEL"


def test_exported_zone_has_a_sidecar_for_each_summary(spark, sf_small):
    files = P.export_summarized_zone(spark, sf_small).collect()
    kinds = {}
    for r in files:
        kinds.setdefault((r.source_key, r.chunk_no), set()).add(r.kind)
    assert files and all(k == {"summary", "metadata"} for k in kinds.values())
