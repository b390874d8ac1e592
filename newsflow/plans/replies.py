"""Queries over the summarizer's replies for chunks of staged objects:
classification, retries, the summarized zone from received replies, what is
still pending and coverage per day, topic and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import TOKEN_PATTERN
from newsflow.functions.jsonx import with_json, with_string_fields
from newsflow.operators import chunks as K
from newsflow.operators import objects as O
from newsflow.operators import replies as R
from newsflow.operators.summarize import materialize
from newsflow.plans.enrichment import write_summary_files
from newsflow.session import work_path
from newsflow.sources.tables import read_table

DEFAULT_MODEL = "summ_small_v1"


def _parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.summary_parents(O.current_objects(read_table(spark, tables_dir, "staged_objects")))


def parse_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply classified as a summary or a failure."""
    replies = read_table(spark, tables_dir, "endpoint_replies")
    return R.classify_replies(replies).select("reply_id", "source_key", "chunk_no", "model",
                                              "status", "summary", "error_code")


def latest_model_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest reply per chunk and model with its attempt count."""
    latest = R.latest_replies(read_table(spark, tables_dir, "endpoint_replies"))
    return latest.select("source_key", "chunk_no", "model", "reply_id", "requested_at",
                         "n_attempts", "usable", "summary")


def summarized_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received usable summaries keyed under the summarized zone."""
    latest = R.latest_replies(read_table(spark, tables_dir, "endpoint_replies"))
    return R.summarized_zone(_parents(spark, tables_dir), latest)


def summarized_zone_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest replies that are unusable, with their status."""
    latest = R.latest_replies(read_table(spark, tables_dir, "endpoint_replies"))
    return latest.filter(~F.col("usable")).select("source_key", "chunk_no", "model",
                                                  "reply_id", "status")


def pending_summaries(spark: SparkSession, tables_dir: str,
                      model: str = DEFAULT_MODEL) -> DataFrame:
    """Chunks still needing a usable summary from ``model``."""
    latest = R.latest_replies(read_table(spark, tables_dir, "endpoint_replies"))
    return R.pending_chunks(_parents(spark, tables_dir), latest, model)


def summary_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks summarized, failed and missing per staging day, topic and model."""
    replies = read_table(spark, tables_dir, "endpoint_replies")
    return R.coverage(_parents(spark, tables_dir), R.latest_replies(replies), replies)


def export_summarized_zone(spark: SparkSession, tables_dir: str,
                           model: str = DEFAULT_MODEL) -> DataFrame:
    """The summarized zone of one model written as files, with a report of the writes and a
    quarantine of unusable replies; returns the files."""
    root = work_path(spark, "summarized_export")
    materialize(summarized_zone_quarantine(spark, tables_dir).filter(F.col("model") == model),
                f"{root}/quarantine")
    zone = summarized_zone(spark, tables_dir).filter(F.col("model") == model)
    return write_summary_files(zone, root).drop("losers")


def daily_topic_digest(spark: SparkSession, tables_dir: str,
                       model: str = DEFAULT_MODEL) -> DataFrame:
    """Per staging day and topic, the titles and full summaries of all articles that the model
    has summarized completely, as one text."""
    current = O.current_objects(read_table(spark, tables_dir, "staged_objects"))
    parents = R.summary_parents(current).select("source_key", "n_chunks", "day", "key_topic")
    titles = with_string_fields(with_json(
        current.filter(F.is_valid_utf8("body"))
        .select(F.col("object_key").alias("source_key"), F.col("body").cast("string").alias("_text")),
        "_text", "_v"), "_v", {"title": "title"}).select("source_key", "title")
    latest = R.latest_replies(read_table(spark, tables_dir, "endpoint_replies"))
    chunks = (latest.filter(F.col("usable") & (F.col("model") == model))
              .join(parents.select("source_key", "n_chunks"), "source_key")
              .filter(F.col("chunk_no").between(1, F.col("n_chunks")))
              .groupBy("source_key").agg(F.array_sort(F.collect_list(F.struct("chunk_no", "summary")))
                                         .alias("_chunks")))
    text = F.concat(F.coalesce("title", F.lit("")), F.lit("\n"),
                    F.array_join(F.col("_chunks.summary"), " "))
    entry = F.when(F.size("_chunks") == F.col("n_chunks"), F.struct("source_key", text.alias("text")))
    articles = (parents.join(chunks, "source_key", "left").join(titles, "source_key", "left")
                .select("day", F.col("key_topic").alias("topic"), entry.alias("_entry")))
    return (articles.groupBy("day", "topic")
            .agg(F.count(F.lit(1)).alias("n_articles"), F.count("_entry").alias("n_complete"),
                 F.array_sort(F.collect_list("_entry")).alias("_entries"))
            .select("day", "topic", "n_articles", "n_complete",
                    F.when(F.col("n_complete") > 0, F.array_join(F.col("_entries.text"), "\n\n"))
                    .alias("digest")))


def summary_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each usable summary still describes its article, or the article was staged again
    with other text after the model replied."""
    puts = read_table(spark, tables_dir, "staged_objects").select("object_key", "last_modified", "body").distinct()
    latest = (R.latest_replies(read_table(spark, tables_dir, "endpoint_replies")).filter("usable")
              .select("source_key", "chunk_no", "model", "requested_at"))
    times = puts.select(F.col("object_key").alias("source_key"), "last_modified")
    before = F.when(F.col("last_modified") <= F.col("requested_at"), F.col("last_modified"))
    based = (latest.join(times, "source_key", "left").groupBy(*latest.columns)
             .agg(F.max(before).alias("basis_put"), F.max("last_modified").alias("current_put")))
    # Each put is cut into windows by itself, so puts of one key are told apart by their time.
    parsed = O.with_body_fields(puts.filter(O.taken_by("summarized"))).filter(
        O.status_in("summarized") == "ok")
    chunks = K.token_chunks(parsed.select(F.col("object_key").alias("source_key"), "last_modified",
                                          "content"), "content").select(
        "source_key", "last_modified", "chunk_no", F.sha2("chunk_text", 256).alias("text"))

    def of(put: str) -> DataFrame:
        return chunks.select("source_key", "chunk_no", F.col("last_modified").alias(put),
                             F.col("text").alias(f"_{put}"))

    joined = (based.join(of("current_put"), ["source_key", "chunk_no", "current_put"], "left")
              .join(of("basis_put"), ["source_key", "chunk_no", "basis_put"], "left"))
    status = (F.when(F.col("_current_put").isNull(), "gone")
              .when(~F.col("_basis_put").eqNullSafe(F.col("_current_put")), "outdated")
              .otherwise("current"))
    return joined.select("source_key", "chunk_no", "model", "requested_at", "basis_put",
                         "current_put", status.alias("status"))


# ---------------------------------------------------------------- DuckDB statements

_REPLY_STATUS_SQL = r"""
rtyped AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind FROM endpoint_replies),
rclassed AS (
  SELECT *,
    CASE WHEN kind = 'OBJECT' AND json_type(body, '$.summary_text') = 'VARCHAR'
         THEN json_extract_string(body, '$.summary_text') END AS s,
    CASE WHEN http_status <> 200 AND kind = 'OBJECT' AND json_type(body, '$.ErrorCode') = 'VARCHAR'
         THEN json_extract_string(body, '$.ErrorCode') END AS error_code
  FROM rtyped),
replies AS (
  SELECT reply_id, source_key, chunk_no, model, requested_at, http_status, error_code,
    CASE WHEN http_status <> 200 THEN 'model_error' WHEN kind IS NULL THEN 'not_json'
         WHEN s IS NULL THEN 'bad_reply' ELSE 'ok' END AS status,
    CASE WHEN http_status = 200 THEN s END AS summary
  FROM rclassed),
latest AS (
  SELECT source_key, chunk_no, model, reply_id, requested_at, status, summary,
         count(*) OVER (PARTITION BY source_key, chunk_no, model) AS n_attempts,
         status = 'ok' AS usable
  FROM replies
  QUALIFY row_number() OVER (PARTITION BY source_key, chunk_no, model
                             ORDER BY requested_at DESC, reply_id DESC) = 1)
"""

PARSE_MODEL_REPLIES_SQL = "WITH " + _REPLY_STATUS_SQL + """
SELECT reply_id, source_key, chunk_no, model, status, summary, error_code FROM replies
"""

LATEST_MODEL_REPLY_SQL = "WITH " + _REPLY_STATUS_SQL + """
SELECT source_key, chunk_no, model, reply_id, requested_at, n_attempts, usable,
       CASE WHEN usable THEN summary END AS summary
FROM latest
"""


def _with_parents(sql_tail: str) -> str:
    from newsflow.plans.enrichment import _PARENTS_SQL
    return "WITH " + _PARENTS_SQL + ", " + _REPLY_STATUS_SQL + sql_tail


SUMMARIZED_ZONE_QUARANTINE_SQL = "WITH " + _REPLY_STATUS_SQL + """
SELECT source_key, chunk_no, model, reply_id, status FROM latest WHERE NOT usable
"""

SUMMARIZED_ZONE_SQL = _with_parents(r"""
SELECT l.source_key, l.chunk_no, l.model, p.n_chunks,
       p.base || CASE WHEN p.n_chunks > 1 THEN '_' || l.chunk_no ELSE '' END || '.txt' AS txt_key,
       p.base || CASE WHEN p.n_chunks > 1 THEN '_' || l.chunk_no ELSE '' END || '_metadata.json'
         AS metadata_key,
       l.summary, p.published_at, p.topic
FROM latest l JOIN pchunks p USING (source_key)
WHERE l.usable AND l.chunk_no <= p.n_chunks
""")

PENDING_SUMMARIES_SQL = _with_parents(r""",
grid AS (SELECT p.source_key, CAST(i AS INTEGER) AS chunk_no, p.n_chunks
         FROM pchunks p, range(1, p.n_chunks + 1) AS r(i))
SELECT g.source_key, g.chunk_no, g.n_chunks,
       CASE WHEN l.usable IS NULL THEN 'no_reply' ELSE 'failed' END AS reason
FROM grid g LEFT JOIN latest l
  ON l.source_key = g.source_key AND l.chunk_no = g.chunk_no AND l.model = 'summ_small_v1'
WHERE NOT coalesce(l.usable, false)
""")

SUMMARY_COVERAGE_REPORT_SQL = _with_parents(r""",
models AS (SELECT DISTINCT model FROM endpoint_replies),
pp AS (SELECT *, split_part(source_key, '/', 1) AS day,
              split_part(source_key, '/', 2) AS key_topic FROM pchunks),
chunks AS (SELECT day, key_topic AS topic, CAST(sum(n_chunks) AS BIGINT) AS n_chunks
           FROM pp GROUP BY day, key_topic),
outc AS (
  SELECT pp.day, pp.key_topic AS topic, l.model,
         count(*) FILTER (WHERE l.usable) AS n_ok, count(*) FILTER (WHERE NOT l.usable) AS n_failed
  FROM latest l JOIN pp USING (source_key) WHERE l.chunk_no <= pp.n_chunks
  GROUP BY pp.day, pp.key_topic, l.model)
SELECT c.day, c.topic, m.model, c.n_chunks,
       CAST(coalesce(o.n_ok, 0) AS BIGINT) AS n_ok, CAST(coalesce(o.n_failed, 0) AS BIGINT) AS n_failed,
       c.n_chunks - coalesce(o.n_ok, 0) - coalesce(o.n_failed, 0) AS n_missing
FROM chunks c CROSS JOIN models m
LEFT JOIN outc o ON o.day = c.day AND o.topic = c.topic AND o.model = m.model
""")

DAILY_TOPIC_DIGEST_SQL = _with_parents(r""",
done AS (
  SELECT l.source_key, count(*) AS n, string_agg(l.summary, ' ' ORDER BY l.chunk_no) AS text
  FROM latest l JOIN pchunks p USING (source_key)
  WHERE l.usable AND l.model = 'summ_small_v1' AND l.chunk_no <= p.n_chunks GROUP BY l.source_key),
entries AS (
  SELECT p.source_key, split_part(p.source_key, '/', 1) AS day,
         split_part(p.source_key, '/', 2) AS topic, d.n IS NOT DISTINCT FROM p.n_chunks AS complete,
         coalesce(CASE WHEN json_type(f.txt, '$.title') = 'VARCHAR'
                       THEN json_extract_string(f.txt, '$.title') END, '')
           || chr(10) || d.text AS entry
  FROM pchunks p JOIN fields f ON f.object_key = p.source_key LEFT JOIN done d USING (source_key))
SELECT day, topic, count(*) AS n_articles, count(*) FILTER (WHERE complete) AS n_complete,
       string_agg(entry, chr(10) || chr(10) ORDER BY source_key) FILTER (WHERE complete) AS digest
FROM entries GROUP BY day, topic
""")

SUMMARY_FRESHNESS_SQL = "WITH " + _REPLY_STATUS_SQL + r""",
puts AS (SELECT DISTINCT object_key, last_modified, body FROM staged_objects),
decoded AS (SELECT *, try(decode(body)) AS txt FROM puts),
contents AS (
  SELECT object_key, last_modified,
         CASE WHEN json_valid(txt) THEN CASE WHEN json_type(txt, '$.content') = 'VARCHAR'
              THEN json_extract_string(txt, '$.content') END END AS content
  FROM decoded
  WHERE ends_with(object_key, '.json') AND contains(object_key, '/')
    AND NOT contains(object_key, '/summarized/')),
cut AS (SELECT *, regexp_extract_all(content, '""" + TOKEN_PATTERN + r"""') AS toks
        FROM contents WHERE content <> ''),
windows AS (
  SELECT object_key, last_modified, 1 AS chunk_no, content AS text FROM cut WHERE len(toks) <= 1024
  UNION ALL
  SELECT object_key, last_modified, s // 924 + 1,
         array_to_string(list_slice(toks, s + 1, s + 1024), ' ')
  FROM cut, range(0, len(toks), 924) AS r(s) WHERE len(toks) > 1024),
based AS (
  SELECT l.source_key, l.chunk_no, l.model, l.requested_at,
         max(p.last_modified) FILTER (WHERE p.last_modified <= l.requested_at) AS basis_put,
         max(p.last_modified) AS current_put
  FROM latest l LEFT JOIN puts p ON p.object_key = l.source_key WHERE l.usable GROUP BY ALL)
SELECT b.*, CASE WHEN c.text IS NULL THEN 'gone' WHEN a.text IS DISTINCT FROM c.text THEN 'outdated'
                 ELSE 'current' END AS status
FROM based b
LEFT JOIN windows c ON c.object_key = b.source_key AND c.last_modified = b.current_put
  AND c.chunk_no = b.chunk_no
LEFT JOIN windows a ON a.object_key = b.source_key AND a.last_modified = b.basis_put
  AND a.chunk_no = b.chunk_no
"""
