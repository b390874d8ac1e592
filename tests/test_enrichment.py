"""Staged-object and token-window queries against DuckDB, plus edge cases."""

from __future__ import annotations

import json

import pytest

from newsflow.plans import enrichment as E

from oracle import assert_same, duck

CASES = [
    (E.staged_json_scan, E.STAGED_JSON_SCAN_SQL),
    (E.object_key_filter, E.OBJECT_KEY_FILTER_SQL),
    (E.parse_and_quarantine, E.PARSE_AND_QUARANTINE_SQL),
    (E.enrich_original_zone, E.ENRICH_ORIGINAL_ZONE_SQL),
    (E.text_sidecar_export, E.TEXT_SIDECAR_EXPORT_SQL),
    (E.enrichment_quarantine_report, E.ENRICHMENT_QUARANTINE_REPORT_SQL),
    (E.token_count, E.TOKEN_COUNT_SQL),
    (E.token_chunks, E.TOKEN_CHUNKS_SQL),
    (E.redundant_tail_chunks, E.REDUNDANT_TAIL_CHUNKS_SQL),
    (E.token_length_histogram, E.TOKEN_LENGTH_HISTOGRAM_SQL),
    (E.summary_key_collisions, E.SUMMARY_KEY_COLLISIONS_SQL),
    (E.clean_summarized_zone, E.CLEAN_SUMMARIZED_ZONE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)
