"""Replies of the hosted summarizer for chunks of staged objects.

A chunk may be requested several times (retries); the newest reply decides.
Reply bodies are classified with built-in JSON expressions, and the newest
reply per (source_key, chunk_no, model) is a ``max_by`` aggregate, which
combines on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.jsonx import with_json, with_kind, with_string_fields
from newsflow.functions.keys import key_date, key_rest, summarized_keys
from newsflow.functions.text import chunk_count, whitespace_token_count
from newsflow.operators.common import broadcast_if_bounded, evaluate_once
from newsflow.operators.objects import classify

REPLY_KEY = ["source_key", "chunk_no", "model"]


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``status`` (model_error, not_json, bad_reply or ok), ``summary`` and
    ``error_code`` (the body's ``ErrorCode`` for model errors)."""
    parsed = with_kind(with_json(replies, "body", "_v"), "_v", "_kind")
    status = (F.when(F.col("http_status") != 200, F.lit("model_error"))
              .when(F.col("_v").isNull(), F.lit("not_json"))
              .when((F.col("_kind") != "object") | F.col("_s").isNull(), F.lit("bad_reply"))
              .otherwise(F.lit("ok")))
    error_code = F.when(F.col("http_status") != 200, F.col("_code"))
    fields = with_string_fields(parsed, "_v", {"_s": "summary_text", "_code": "ErrorCode"})
    return evaluate_once(fields.withColumn("status", status)
                         .withColumn("summary", F.when(F.col("status") == "ok", F.col("_s")))
                         .withColumn("error_code", error_code)
                         .drop("_v", "_s", "_kind", "_code"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The newest reply per chunk and model (ties to the greater reply_id),
    with ``n_attempts``, ``usable`` and ``summary``."""
    classified = classify_replies(replies)
    payload = F.struct("reply_id", "requested_at", "http_status", "status", "summary")
    latest = (classified.groupBy(*REPLY_KEY)
              .agg(F.max_by(payload, F.struct("requested_at", "reply_id")).alias("_r"),
                   F.count(F.lit(1)).alias("n_attempts")))
    return latest.select(*REPLY_KEY, "_r.reply_id", "_r.requested_at", "n_attempts",
                         (F.col("_r.status") == "ok").alias("usable"),
                         F.col("_r.status").alias("status"), "_r.summary")


def summary_parents(current: DataFrame, window: int = 1024, overlap: int = 100) -> DataFrame:
    """Current staged objects the summarization job accepts, with token and
    chunk counts and the day and topic of their key."""
    ok = classify(current, "summarized").filter(F.col("status") == "ok")
    n = whitespace_token_count("content")
    counted = evaluate_once(ok.select(F.col("object_key").alias("source_key"), "content",
                                      "published_at", "topic", n.alias("n_tokens")))
    return (counted.withColumn("n_chunks", chunk_count(F.col("n_tokens"), window, overlap))
            .withColumn("day", key_date("source_key"))
            .withColumn("key_topic", F.substring_index(key_rest("source_key"), "/", 1)))


def parent_chunks(parents: DataFrame) -> DataFrame:
    """One row per (parent, chunk_no) from 1 to its number of chunks."""
    return parents.withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.col("n_chunks"))))


def summarized_zone(parents: DataFrame, latest: DataFrame) -> DataFrame:
    """Usable newest replies of parent chunks keyed under the summarized zone."""
    usable = latest.filter("usable").select(*REPLY_KEY, "summary")
    joined = usable.join(parents.select("source_key", "n_chunks", "published_at", "topic"),
                         "source_key").filter(F.col("chunk_no") <= F.col("n_chunks"))
    txt, meta = summarized_keys("source_key", "chunk_no", "n_chunks")
    return joined.select("source_key", "chunk_no", "model", "n_chunks", txt.alias("txt_key"),
                         meta.alias("metadata_key"), "summary", "published_at", "topic")


def pending_chunks(parents: DataFrame, latest: DataFrame, model: str) -> DataFrame:
    """Chunks whose newest reply from ``model`` is missing or unusable."""
    mine = latest.filter(F.col("model") == model).select("source_key", "chunk_no", "usable")
    chunks = parent_chunks(parents.select("source_key", "n_chunks"))
    return (chunks.join(mine, ["source_key", "chunk_no"], "left")
            .filter(~F.coalesce(F.col("usable"), F.lit(False)))
            .select("source_key", F.col("chunk_no").cast("int").alias("chunk_no"), "n_chunks",
                    F.when(F.col("usable").isNull(), F.lit("no_reply"))
                    .otherwise(F.lit("failed")).alias("reason")))


def coverage(parents: DataFrame, latest: DataFrame, replies: DataFrame,
             max_models: int = 10_000) -> DataFrame:
    """Per (day, topic, model): chunks summarized, failed and not yet attempted.

    Chunks and reply outcomes are both reduced to (day, topic[, model]) first;
    only those small aggregates meet the (bounded) model list.
    """
    models = replies.select("model").distinct()
    chunks = (parents.groupBy("day", F.col("key_topic").alias("topic"))
              .agg(F.sum("n_chunks").cast("bigint").alias("n_chunks")))
    outcomes = (latest.join(parents.select("source_key", "n_chunks", "day", "key_topic"),
                            "source_key")
                .filter(F.col("chunk_no") <= F.col("n_chunks"))
                .groupBy("day", F.col("key_topic").alias("topic"), "model")
                .agg(F.count_if("usable").alias("n_ok"),
                     F.count_if(~F.col("usable")).alias("n_failed")))
    grid = chunks.crossJoin(broadcast_if_bounded(models, max_models))
    ok = F.coalesce("n_ok", F.lit(0)).cast("bigint")
    failed = F.coalesce("n_failed", F.lit(0)).cast("bigint")
    return (grid.join(outcomes, ["day", "topic", "model"], "left")
            .select("day", "topic", "model", "n_chunks", ok.alias("n_ok"),
                    failed.alias("n_failed"),
                    (F.col("n_chunks") - ok - failed).alias("n_missing")))
