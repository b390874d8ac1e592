"""Parquet tables of the news, staging and evaluation data.

Each table is read with a declared schema, so a producer that changes a type
fails the read instead of silently changing results, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "topic_rules": "topic string, topic_order int, clause_id bigint, "
                   "terms array<string>, query string",
    "token_vectors": "token string, vector array<float>",
    "news_articles": "article_id bigint, url string, title string, description string, "
                     "content string, published_at string, lang string, country string, "
                     "image string, source_name string, source_url string, "
                     "ingested_at timestamp",
    "search_responses": "response_id bigint, run_date string, topic string, "
                        "requested_at timestamp, status int, body string",
    "staged_objects": "object_key string, body binary, last_modified timestamp, "
                      "size bigint, etag string",
    "endpoint_replies": "reply_id bigint, source_key string, chunk_no int, model string, "
                        "requested_at timestamp, http_status int, body string",
    "eval_corpus": "pair_id string, article string, highlights string",
    "eval_summaries": "pair_id string, model string, model_summary string, "
                      "generated_at timestamp, latency_ms int",
    "synonym_sets": "set_id bigint, words array<string>",
    "text_encodings": "text_sha1 string, tokens array<string>, vectors array<array<float>>",
    "agent_events": "event_id bigint, received_at timestamp, session_id string, "
                    "message_version string, agent string, action_group string, "
                    "function string, parameters array<struct<name string, value string>>",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (a folder of ``<name>.parquet`` files)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
