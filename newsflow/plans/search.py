"""Queries over landed search-service replies: flattening, reporting, the latest
usable reply per request and the staging job that turns replies into objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import search as S
from newsflow.operators.summarize import materialize
from newsflow.session import ship_package, work_path
from newsflow.sources.export import staged_json_body, write_files
from newsflow.sources.tables import read_table

FLAT_COLUMNS = ["response_id", "article_no", "run_date", "topic", "title", "description",
                "content", "url", "image", "published_at", "source_name"]
STAGED_COLUMNS = ["object_key", "run_date", "topic", "title", "description", "published_at",
                  "content", "response_id", "article_no"]


def search_response_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per article object of each successful, parseable response."""
    return S.flatten_articles(read_table(spark, tables_dir, "search_responses")).select(
        *FLAT_COLUMNS)


def search_response_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and their articles counted by status and outcome."""
    return S.status_report(read_table(spark, tables_dir, "search_responses"))


def latest_search_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest usable response per valid requested day and topic."""
    return S.latest_usable_response(read_table(spark, tables_dir, "search_responses"),
                                    read_table(spark, tables_dir, "topic_rules"))


def stage_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned article staged under its key; the last write per key survives."""
    candidates, _ = S.stageable_articles(read_table(spark, tables_dir, "search_responses"),
                                         read_table(spark, tables_dir, "topic_rules"))
    return S.last_write_per_key(candidates).select(*STAGED_COLUMNS)


def search_response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose body is null or not a JSON object, with a reason."""
    return S.response_quarantine(read_table(spark, tables_dir, "search_responses")).select(
        "response_id", "run_date", "topic", "reason")


def stage_search_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the staging job rejects: requests with a malformed run date or an
    unknown topic, and articles without a string title or a required field."""
    _, rejected = S.stageable_articles(read_table(spark, tables_dir, "search_responses"),
                                       read_table(spark, tables_dir, "topic_rules"))
    return rejected.select("response_id", "article_no", "reason")


def run_export_search_results(responses: DataFrame, rules: DataFrame, root: str) -> DataFrame:
    """The staging job: write each accepted article as a JSON object at its key under
    ``root/files``, the last write of a key surviving.  ``root/quarantine`` holds rejected
    requests and articles with a reason, ``root/write_report`` the outcome of every write.
    Returns the objects as they stand, unsafe keys included.
    """
    ship_package(responses.sparkSession)
    candidates, rejected = S.stageable_articles(responses, rules)
    materialize(rejected, f"{root}/quarantine")
    last = S.last_write_per_key(candidates, count="n_writes")
    objects = materialize(last.select("object_key", staged_json_body(
        F.col("title"), F.col("description"), F.col("published_at"), F.col("topic"),
        F.col("content")).alias("body"), "response_id", "article_no", "n_writes"), f"{root}/objects")
    materialize(write_files(objects, f"{root}/files", "object_key"), f"{root}/write_report")
    return objects


def export_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search results written as staged JSON objects, one per key."""
    return run_export_search_results(read_table(spark, tables_dir, "search_responses"),
                                     read_table(spark, tables_dir, "topic_rules"),
                                     work_path(spark, "search_export"))


# ---------------------------------------------------------------- DuckDB statements

_USABLE_SQL = r"""
typed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type
  FROM search_responses),
parsed AS (
  SELECT *, coalesce(body_type = 'OBJECT', false) AS is_object,
         CASE WHEN body_type = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
              THEN json_array_length(body, '$.articles') END AS n_arr
  FROM typed)
"""

_FLAT_SQL = _USABLE_SQL + r""",
elems AS (
  SELECT p.response_id, p.run_date, p.topic, p.requested_at, i + 1 AS article_no,
         json_extract(p.body, '$.articles[' || i || ']') AS a
  FROM parsed p, range(CAST(p.n_arr AS BIGINT)) AS t(i)
  WHERE p.status = 200 AND p.n_arr IS NOT NULL),
flat AS (
  SELECT response_id, CAST(article_no AS INTEGER) AS article_no, run_date, topic, requested_at, a,
    CASE WHEN json_type(a, '$.title') = 'VARCHAR' THEN json_extract_string(a, '$.title') END AS title,
    CASE WHEN json_type(a, '$.description') = 'VARCHAR' THEN json_extract_string(a, '$.description') END AS description,
    CASE WHEN json_type(a, '$.content') = 'VARCHAR' THEN json_extract_string(a, '$.content') END AS content,
    CASE WHEN json_type(a, '$.url') = 'VARCHAR' THEN json_extract_string(a, '$.url') END AS url,
    CASE WHEN json_type(a, '$.image') = 'VARCHAR' THEN json_extract_string(a, '$.image') END AS image,
    CASE WHEN json_type(a, '$.publishedAt') = 'VARCHAR' THEN json_extract_string(a, '$.publishedAt') END AS published_at,
    CASE WHEN json_type(a, '$.source.name') = 'VARCHAR' THEN json_extract_string(a, '$.source.name') END AS source_name
  FROM elems WHERE json_type(a) = 'OBJECT')
"""

SEARCH_RESPONSE_FLATTEN_SQL = "WITH " + _FLAT_SQL + """
SELECT response_id, article_no, run_date, topic, title, description, content, url, image,
       published_at, source_name
FROM flat
"""

SEARCH_RESPONSE_STATUS_REPORT_SQL = "WITH " + _USABLE_SQL + """,
o AS (
  SELECT status,
         CASE WHEN status <> 200 THEN 'error'
              WHEN body IS NULL OR NOT is_object THEN 'unparseable'
              WHEN n_arr IS NULL OR n_arr = 0 THEN 'empty'
              ELSE 'ok' END AS outcome, n_arr
  FROM parsed)
SELECT status, outcome, count(*) AS n_responses,
       CAST(coalesce(sum(CASE WHEN outcome = 'ok' THEN n_arr ELSE 0 END), 0) AS BIGINT) AS n_articles
FROM o GROUP BY status, outcome
"""

_VALID_SQL = _USABLE_SQL + r""",
valid AS (
  SELECT p.*, TRY_CAST(p.run_date AS DATE) AS run_day
  FROM parsed p
  WHERE regexp_matches(p.run_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(p.run_date, '%Y-%m-%d') IS NOT NULL
    AND p.topic IN (SELECT topic FROM topic_rules))
"""

LATEST_SEARCH_RESPONSE_SQL = "WITH " + _VALID_SQL + """,
att AS (SELECT run_day, topic, count(*) AS n_attempts FROM valid GROUP BY run_day, topic),
best AS (
  SELECT run_day, topic, response_id, requested_at, CAST(n_arr AS INTEGER) AS n_articles
  FROM valid WHERE status = 200 AND n_arr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_day, topic
                             ORDER BY requested_at DESC, response_id DESC) = 1)
SELECT b.run_day AS run_date, b.topic, b.response_id, b.requested_at, b.n_articles, a.n_attempts
FROM best b JOIN att a USING (run_day, topic)
"""

STAGE_SEARCH_RESULTS_SQL = "WITH " + _FLAT_SQL.replace(
    "FROM search_responses),",
    r"""FROM search_responses
  WHERE regexp_matches(run_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(run_date, '%Y-%m-%d') IS NOT NULL
    AND topic IN (SELECT topic FROM topic_rules)),""") + r""",
cand AS (
  SELECT run_date || '/' || topic || '/' || replace(title, ' ', '_') || '.json' AS object_key,
         TRY_CAST(run_date AS DATE) AS run_date, topic, title,
         json_extract_string(a, '$.description') AS description,
         json_extract_string(a, '$.publishedAt') AS published_at,
         json_extract_string(a, '$.content') AS content,
         response_id, article_no, requested_at
  FROM flat
  WHERE title IS NOT NULL AND json_exists(a, '$.description') AND json_exists(a, '$.publishedAt')
    AND json_exists(a, '$.content'))
SELECT object_key, run_date, topic, title, description, published_at, content, response_id,
       article_no
FROM cand
QUALIFY row_number() OVER (PARTITION BY object_key
                           ORDER BY requested_at DESC, response_id DESC, article_no DESC) = 1
"""

SEARCH_RESPONSE_QUARANTINE_SQL = "WITH " + _USABLE_SQL + """
SELECT response_id, run_date, topic,
       CASE WHEN body IS NULL THEN 'null_body' ELSE 'not_json_object' END AS reason
FROM parsed WHERE status = 200 AND NOT is_object
"""

STAGE_SEARCH_QUARANTINE_SQL = "WITH " + _FLAT_SQL + r""",
bad_request AS (
  SELECT response_id, CAST(NULL AS INTEGER) AS article_no,
         CASE WHEN NOT regexp_matches(run_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   OR try_strptime(run_date, '%Y-%m-%d') IS NULL THEN 'bad_run_date'
              ELSE 'unknown_topic' END AS reason
  FROM search_responses
  WHERE NOT regexp_matches(run_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
     OR try_strptime(run_date, '%Y-%m-%d') IS NULL
     OR topic NOT IN (SELECT topic FROM topic_rules)),
good_flat AS (
  SELECT * FROM flat WHERE response_id NOT IN (SELECT response_id FROM bad_request)),
bad_article AS (
  SELECT response_id, article_no,
         CASE WHEN title IS NULL THEN 'no_string_title' ELSE 'missing_field' END AS reason
  FROM good_flat
  WHERE title IS NULL OR NOT json_exists(a, '$.description')
     OR NOT json_exists(a, '$.publishedAt') OR NOT json_exists(a, '$.content'))
SELECT * FROM bad_request UNION ALL SELECT * FROM bad_article
"""
