"""Enrichment of staged objects: the original zone (text plus a metadata
sidecar per article) and the summarized zone (one summary per token window).

Query functions take a Spark session and a folder of tables.  ``run_*``
functions are the jobs: they write zone tables, files and quarantine tables
under an output root and report what they did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.summarizers import LeadSummarizer
from newsflow.functions.keys import has_unsafe_segment, summarized_keys
from newsflow.functions.text import TOKEN_PATTERN, whitespace_token_count
from newsflow.functions.tokenizers import BpeTokenizer
from newsflow.operators import chunks as K
from newsflow.operators import objects as O
from newsflow.operators.calls import summarize_once, text_hash
from newsflow.operators.common import evaluate_once
from newsflow.operators.replies import classify_replies, summary_parents
from newsflow.operators.summarize import materialize, spread
from newsflow.plans.collection import collect_news_frame
from newsflow.session import ship_package, work_path
from newsflow.sources.export import json_value_text, staged_json_body, write_files
from newsflow.sources.file_sets import replace_files
from newsflow.sources.tables import read_table
from newsflow.streaming.upsert import overwrite_partitions, read_table_or_empty, tombstones

SCAN_PREFIX = "2026-04"
SUMMARIZED_COLUMNS = ["source_key", "chunk_no", "n_chunks", "token_start", "n_tokens",
                      "chunk_text", "txt_key", "metadata_key", "published_at", "topic", "summary"]


def _current(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    puts = read_table(spark, tables_dir, "staged_objects")
    if prefix:
        puts = puts.filter(F.col("object_key").startswith(prefix))
    return O.current_objects(puts)


def _content_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with content, repeated rows included."""
    return (read_table(spark, tables_dir, "news_articles")
            .select("article_id", "content", "lang")
            .filter(F.col("content").isNotNull()))


def _articles_with_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _content_rows(spark, tables_dir).distinct()


# ---------------------------------------------------------------- staged objects

def staged_json_scan(spark: SparkSession, tables_dir: str, prefix: str = SCAN_PREFIX) -> DataFrame:
    """Every current object whose key starts with ``prefix``, read whole."""
    cur = _current(spark, tables_dir, prefix)
    return cur.select("object_key", "last_modified",
                      F.octet_length("body").cast("bigint").alias("size"),
                      F.is_valid_utf8("body").alias("is_utf8"),
                      F.when(F.is_valid_utf8("body"), F.col("body").cast("string"))
                      .alias("body_text"))


def object_key_filter(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """For every distinct key, whether each enrichment zone takes it."""
    keys = read_table(spark, tables_dir, "staged_objects").select("object_key").distinct()
    return keys.select("object_key", O.taken_by("original", prefix).alias("in_original"),
                       O.taken_by("summarized", prefix).alias("in_summarized"))


def parse_and_quarantine(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Every taken current object per zone with its status and fields."""
    return O.classify_zones(_current(spark, tables_dir), prefix)


def enrich_original_zone(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Accepted current objects split into text and publication metadata."""
    return O.original_zone(O.classify(_current(spark, tables_dir), "original", prefix))


def enrichment_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects per zone and status, including the keys each zone skips."""
    cur = _current(spark, tables_dir)
    return O.quarantine_report(cur, O.classify_zones(cur))


def _metadata_body() -> F.Column:
    return F.concat(F.lit('{\n  "publishedAt": '), json_value_text(F.col("published_at")),
                    F.lit(',\n  "topic": '), json_value_text(F.col("topic")), F.lit("\n}"))


def sidecar_files(zone: DataFrame) -> DataFrame:
    """Two files per original-zone row, and the winner where file keys collide.

    Returns (file_key, kind, source_key, body, losers): where rows give the same
    key the greatest ``source_key`` wins and ``losers`` names the others.
    """
    files = zone.select(F.explode(F.array(
        F.struct(F.col("text_key").alias("file_key"), F.lit("text").alias("kind"),
                 F.col("source_key"), F.col("text").alias("body")),
        F.struct(F.col("metadata_key").alias("file_key"), F.lit("metadata").alias("kind"),
                 F.col("source_key"), _metadata_body().alias("body")))).alias("f")).select("f.*")
    return (files.groupBy("file_key")
            .agg(F.max_by(F.struct("kind", "source_key", "body"), F.col("source_key"))
                 .alias("_w"), F.collect_set("source_key").alias("_all"))
            .select("file_key", "_w.*",
                    F.array_remove("_all", F.col("_w.source_key")).alias("losers")))


def text_sidecar_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original zone rendered as files: text objects and JSON sidecars."""
    zone = enrich_original_zone(spark, tables_dir)
    return sidecar_files(zone).select("file_key", "kind", "source_key", "body")


# ---------------------------------------------------------------- tokens and windows

def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-token and character length of every evaluation article."""
    corpus = read_table(spark, tables_dir, "eval_corpus")
    # Copies are identical, so counting first leaves only numbers to shuffle.
    return corpus.select("pair_id", whitespace_token_count("article").alias("n_tokens"),
                         F.char_length("article").cast("int").alias("n_chars")).distinct()


def token_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article's content cut into 1024-token windows overlapping by 100."""
    arts = _articles_with_content(spark, tables_dir).select("article_id", "content")
    return K.token_chunks(arts, "content").select("article_id", "chunk_no", "n_chunks",
                                                 "token_start", "n_tokens", "chunk_text")


def redundant_tail_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose last window adds no token beyond the previous one."""
    n = whitespace_token_count("content")
    arts = evaluate_once(_content_rows(spark, tables_dir)
                         .select("article_id", n.alias("n_tokens"))).distinct()
    return (arts.filter(K.redundant_tail(F.col("n_tokens")))
            .select("article_id", "n_tokens",
                    K.n_chunks_of(F.col("n_tokens")).alias("n_chunks"),
                    (F.col("n_tokens") % (K.WINDOW - K.OVERLAP)).cast("int").alias("tail_tokens")))


def token_length_histogram(spark: SparkSession, tables_dir: str, width: int = 256) -> DataFrame:
    """Articles, tokens and windows per 256-token content-length bucket."""
    arts = read_table(spark, tables_dir, "news_articles").select("article_id", "content")
    return K.token_length_histogram(arts, "content", width, key="article_id")


def approx_token_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 content length in tokens per language."""
    return K.approx_length_quantiles(_content_rows(spark, tables_dir), "content", "lang",
                                     key="article_id")


def bpe_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword length, boundary tokens included, of evaluation and news articles."""
    tok = BpeTokenizer()
    corpus = (read_table(spark, tables_dir, "eval_corpus")
              .select(F.lit("eval_corpus").alias("source"), F.col("pair_id").alias("doc_id"),
                      F.col("article").alias("text")))
    news = (_content_rows(spark, tables_dir)
            .select(F.lit("news_articles").alias("source"),
                    F.col("article_id").cast("string").alias("doc_id"),
                    F.col("content").alias("text")))
    both = corpus.unionByName(news)
    return (K.bpe_token_count(both, "text", tok)
            .select("source", "doc_id", whitespace_token_count("text").alias("n_words"),
                    "n_tokens", F.lit(tok.name).alias("tokenizer")).distinct())


def bpe_token_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword windows of 1024 positions (boundary tokens counted) decoded to
    text, for current staged articles and for news article content."""
    tok = BpeTokenizer()
    staged = (summary_parents(_current(spark, tables_dir))
              .select(F.lit("staged_objects").alias("source"),
                      F.col("source_key").alias("doc_id"), F.col("content").alias("text")))
    news = (_articles_with_content(spark, tables_dir)
            .select(F.lit("news_articles").alias("source"),
                    F.col("article_id").cast("string").alias("doc_id"),
                    F.col("content").alias("text")))
    both = spread(staged.unionByName(news))
    return K.bpe_token_chunks(both, "text", tok, ["source", "doc_id"])


# ---------------------------------------------------------------- summarized zone

def summary_chunks(current: DataFrame) -> DataFrame:
    """Windows of every accepted object with its summarized-zone keys."""
    parents = summary_parents(current).select("source_key", "content", "published_at", "topic")
    windows = K.token_chunks(parents, "content")
    txt, meta = summarized_keys("source_key", "chunk_no", "n_chunks")
    return windows.withColumn("txt_key", txt).withColumn("metadata_key", meta).drop("content")


def summary_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarized-zone text keys produced by two or more staged objects."""
    parents = summary_parents(_current(spark, tables_dir)).select("source_key", "n_chunks")
    keyed = (parents.withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.col("n_chunks"))))
             .select("source_key", summarized_keys("source_key", "chunk_no", "n_chunks")[0]
                     .alias("txt_key")))
    return (keyed.groupBy("txt_key")
            .agg(F.array_sort(F.collect_set("source_key")).alias("source_keys"))
            .filter(F.size("source_keys") >= 2)
            .select("txt_key", F.size("source_keys").cast("bigint").alias("n_sources"),
                    "source_keys"))


def summarize_windows(windows: DataFrame, summarizer, record: str, earlier: DataFrame | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Summaries of every window, from the calls on ``record`` where there are any; failed calls
    keep their status and error.  Reading the result never calls the model."""
    written = materialize(windows, work_path(windows.sparkSession, "summary_windows"))
    return summarize_once(written, "chunk_text", summarizer, record, earlier, partitions=partitions)


def enrich_summarized_zone(spark: SparkSession, tables_dir: str, summarizer=None) -> DataFrame:
    """Windows of every current accepted object, summarized once and keyed
    under the summarized zone.  Summaries are written before they are read,
    so reading the result never calls the model again."""
    windows = summary_chunks(_current(spark, tables_dir))
    done = summarize_windows(windows, summarizer or LeadSummarizer(), work_path(spark, "model_calls"))
    return done.filter(F.col("status") == "ok").select(*SUMMARIZED_COLUMNS)


def replied_calls(puts: DataFrame, replies: DataFrame, model: str) -> DataFrame:
    """Received replies of ``model`` as recorded calls, each with the hash of the text it answers.

    That text is the reply's window of the newest put of its key at the time of the request.  Replies
    without such a window are left out.
    """
    taken = puts.filter(O.taken_by("summarized"))
    versions = O.with_body_fields(taken.select("object_key", "last_modified", "body").distinct()) \
        .filter(O.status_in("summarized") == "ok")
    windows = K.token_chunks(versions.select(F.col("object_key").alias("source_key"),
                                             F.col("last_modified").alias("put_at"), "content"), "content")
    hashes = windows.select("source_key", "put_at", "chunk_no", text_hash("chunk_text").alias("text_hash"))
    # Puts and replies of a key in one order of time; a put comes before a reply of the same time.
    moments = (classify_replies(replies.filter(F.col("model") == model))
               .select("source_key", F.col("requested_at").alias("called_at"), "chunk_no", "reply_id",
                       "status", "summary", F.col("error_code").alias("error"))
               .unionByName(taken.select(F.col("object_key").alias("source_key"), F.col("last_modified").alias("called_at"),
                                         F.col("last_modified").alias("put_at")), allowMissingColumns=True))
    so_far = Window.partitionBy("source_key").orderBy("called_at", F.col("reply_id").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    placed = moments.withColumn("put_at", F.last("put_at", ignorenulls=True).over(so_far)).filter("reply_id is not null")
    return placed.join(hashes, ["source_key", "put_at", "chunk_no"]).select(
        "text_hash", "called_at", "reply_id", "status", "summary", "error",
        F.lit(None).cast("string").alias("run"), F.lit(model).alias("model"))


def resume_summaries(spark: SparkSession, tables_dir: str, summarizer=None, model: str = "summ_small_v1",
                     record: str | None = None) -> DataFrame:
    """The summarized zone, with every received summary of ``model`` whose text still stands.

    Only the other texts go to ``summarizer``, each once.  ``origin`` tells 'saved' from 'called',
    ``n_calls`` how often the text had been sent before.  With a lasting ``record``, a later run
    repeats failed calls only.
    """
    puts = read_table(spark, tables_dir, "staged_objects")
    earlier = replied_calls(puts, read_table(spark, tables_dir, "endpoint_replies"), model)
    done = summarize_windows(summary_chunks(O.current_objects(puts)), summarizer or LeadSummarizer(),
                             record or work_path(spark, "model_calls"), earlier)
    return done.select("source_key", "chunk_no", "n_chunks", "txt_key", "metadata_key", "origin", "n_calls",
                       "reply_id", "summary")


def clean_summarized_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the summarized zone that an earlier version of an article wrote and no current one has.

    ``source_key`` and ``last_modified`` name the newest put that wrote the file.  For zones that were
    written file by file; a file set (see ``sources.file_sets``) lets go of such files by itself.  The
    files are listed, not deleted, so that they can be reviewed or left to the storage's own expiry.
    """
    puts = read_table(spark, tables_dir, "staged_objects").filter(O.taken_by("summarized"))
    versions = O.with_body_fields(puts.select("object_key", "last_modified", "body").distinct())
    # One slim row per put, also for unusable ones: the newest put of a key decides what is current.
    counted = evaluate_once(versions.select(
        F.col("object_key").alias("source_key"), "last_modified",
        F.when(O.status_in("summarized") == "ok", whitespace_token_count("content")).alias("n_tokens")))
    newest = F.max("last_modified").over(Window.partitionBy("source_key"))
    written = (counted.withColumn("is_current", F.col("last_modified") == newest).filter("n_tokens is not null")
               .withColumn("n_chunks", K.n_chunks_of(F.col("n_tokens")))
               .withColumn("chunk_no", F.explode(F.sequence(F.lit(1), F.col("n_chunks")))))
    files = written.select("source_key", "last_modified", "is_current", F.explode(F.array(
        *summarized_keys("source_key", "chunk_no", "n_chunks"))).alias("file_key")).filter(~has_unsafe_segment("file_key"))
    writer = F.max(F.struct("last_modified", "source_key")).alias("put")
    return (files.groupBy("file_key").agg(writer, F.bool_or("is_current").alias("live")).filter("not live")
            .select("file_key", "put.source_key", "put.last_modified"))


# ---------------------------------------------------------------- staged JSON export

def export_staged_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection job's staged rows rendered as the bucket's JSON bytes."""
    ship_package(spark)
    staged = collect_news_frame(read_table(spark, tables_dir, "news_articles"),
                                read_table(spark, tables_dir, "topic_rules"))
    return staged.select("object_key", staged_json_body(
        F.col("title"), F.col("description"), F.col("published_at"), F.col("topic"),
        F.col("content")).alias("body"))


# ---------------------------------------------------------------- jobs

def run_export_staged_json(staged: DataFrame, root: str) -> DataFrame:
    """Write each staged row as a JSON object at its key under ``root``.

    Returns a status per key (written, unsafe_key or failed).
    """
    ship_package(staged.sparkSession)
    bodies = staged.select(F.col("object_key").alias("file_key"), staged_json_body(
        F.col("title"), F.col("description"), F.col("published_at"), F.col("topic"),
        F.col("content")).alias("body"))
    return write_files(bodies, root)


def run_original_zone(puts: DataFrame, out_root: str, prefix: str = "") -> dict[str, DataFrame]:
    """The original-zone job: classify current objects, write the zone table,
    the quarantine table and the text and sidecar files.

    Returns the written tables and the per-file write report.
    """
    spark = puts.sparkSession
    classified = materialize(O.classify(O.current_objects(puts), "original", prefix),
                             f"{out_root}/classified")
    zone = materialize(O.original_zone(classified), f"{out_root}/original_zone")
    quarantine = classified.filter(F.col("status") != "ok").select("object_key", "status")
    quarantine.write.mode("overwrite").parquet(f"{out_root}/quarantine")
    files = sidecar_files(zone)
    collided = files.select("file_key", F.lit("collision").alias("status"),
                            F.explode(F.transform("losers", lambda k: F.concat(F.lit("lost by "), k)))
                        .alias("error"))
    report = write_files(files, f"{out_root}/files").unionByName(
        collided.select("file_key", "status", "error",
                        F.lit(0).cast("bigint").alias("n_bytes")))
    report.write.mode("overwrite").parquet(f"{out_root}/write_report")
    return {"zone": zone, "quarantine": spark.read.parquet(f"{out_root}/quarantine"),
            "report": spark.read.parquet(f"{out_root}/write_report")}


def summary_files(zone: DataFrame) -> DataFrame:
    """A summary object and a metadata sidecar per summarized chunk.

    Returns (file_key, kind, source_key, chunk_no, body, losers): where source keys share a
    file key the greatest wins and ``losers`` names the others.
    """
    files = zone.select(F.explode(F.array(
        F.struct(F.col("txt_key").alias("file_key"), F.lit("summary").alias("kind"),
                 "source_key", "chunk_no", F.col("summary").alias("body")),
        F.struct(F.col("metadata_key").alias("file_key"), F.lit("metadata").alias("kind"),
                 "source_key", "chunk_no", _metadata_body().alias("body")))).alias("f")).select("f.*")
    return (files.groupBy("file_key")
            .agg(F.max_by(F.struct("kind", "source_key", "chunk_no", "body"), F.col("source_key"))
                 .alias("_w"), F.collect_set("source_key").alias("_all"))
            .select("file_key", "_w.*",
                    F.array_remove("_all", F.col("_w.source_key")).alias("losers")))


def write_summary_files(zone: DataFrame, root: str, owners: DataFrame | None = None) -> DataFrame:
    """Write :func:`summary_files` as the files of their source keys in the file set ``root/files``.

    ``owners`` names the source keys of this run, so that one without summaries loses its earlier
    files.  The report in ``root/write_report`` has a row for each file and for each source key that
    lost a shared file key.
    """
    spark = zone.sparkSession
    files = materialize(summary_files(zone), f"{root}/file_table")
    lost = files.select("file_key", F.lit("collision").alias("status"),
                        F.explode(F.transform("losers", lambda k: F.concat(F.lit("lost by "), k)))
                        .alias("error"),
                        F.lit(0).cast("bigint").alias("n_bytes"))
    named = (files if owners is None else owners).select("source_key").distinct()
    report = replace_files(files.select("source_key", "file_key", "body").unionByName(named, allowMissingColumns=True),
                           f"{root}/files", "source_key")
    report.drop("owner").unionByName(lost).write.mode("overwrite").parquet(f"{root}/write_report")
    return spark.read.parquet(f"{root}/file_table")


SUMMARY_TABLE_SCHEMA = (
    "source_key string, chunk_no int, n_chunks int, token_start int, n_tokens int, "
    "chunk_text string, txt_key string, metadata_key string, published_at string, topic string, "
    "status string, summary string, error string, model string, day string")


def run_summarized_zone(puts: DataFrame, summarizer, out_root: str, partitions: int | None = None,
                        replies: DataFrame | None = None) -> dict[str, DataFrame]:
    """The summarization job over a table of puts: a summary per window of each object.

    Every model call is kept in ``model_calls``, and a text that was summarized before, in this
    run or an earlier one, is not sent again; only failed calls are repeated.  ``replies`` that the
    model named like the summarizer sent earlier are used too.

    Writes ``summaries`` (by the key's first segment), a summary object and a sidecar per
    chunk in the file set ``files``, ``quarantine`` (unusable objects and failed calls, with a reason) and a write
    report.  The chunks of every key in ``puts`` replace its earlier ones, so a shortened
    article leaves no stale chunk and an object whose newest put is unusable none at all.
    Only partitions that hold such keys are rewritten.
    """
    spark = puts.sparkSession
    current = O.current_objects(puts)
    classified = O.classify(current, "summarized").select("object_key", "status").checkpoint()
    day = F.substring_index("source_key", "/", 1)
    earlier = None if replies is None else replied_calls(puts, replies, summarizer.name)
    fresh = materialize(summarize_windows(summary_chunks(current), summarizer, f"{out_root}/model_calls",
                                          earlier, partitions)
                        .drop("reply_id", "n_calls", "origin")
                        .withColumn("model", F.lit(summarizer.name)).withColumn("day", day),
                        work_path(spark, "summarized_run"))
    failed = fresh.filter("status <> 'ok'").select(
        F.col("source_key").alias("object_key"), "chunk_no", "status", "error")
    bad = classified.filter("status <> 'ok'").select(
        "object_key", F.lit(None).cast("int").alias("chunk_no"), "status",
        F.lit(None).cast("string").alias("error"))
    materialize(bad.unionByName(failed), f"{out_root}/quarantine")

    table = f"{out_root}/summaries"
    keys = classified.select(F.col("object_key").alias("source_key"))
    touched = keys.select(day.alias("day")).distinct()
    schema = T._parse_datatype_string(SUMMARY_TABLE_SCHEMA)
    kept = (read_table_or_empty(spark, table, schema).filter("source_key is not null")
            .join(touched, "day", "left_semi").join(keys, "source_key", "left_anti"))
    merged = kept.unionByName(fresh).select(*schema.names)
    empty = touched.join(merged.select("day").distinct(), "day", "left_anti")
    overwrite_partitions(merged.unionByName(tombstones(spark, schema, empty)), table, ["day"],
                         "summarized_merge")
    write_summary_files(fresh.filter("status = 'ok'"), out_root, keys)
    return {"summaries": read_table_or_empty(spark, table, schema).filter("source_key is not null"),
            "quarantine": spark.read.parquet(f"{out_root}/quarantine"),
            "report": spark.read.parquet(f"{out_root}/write_report")}


def collect_and_summarize(spark: SparkSession, tables_dir: str, summarizer=None) -> DataFrame:
    """The whole daily run: stage each day's ten most relevant articles per topic as JSON objects,
    then summarize them window by window.  Summary objects, sidecars and a quarantine of articles
    without content and failed calls are written too; the result is read from files."""
    root = work_path(spark, "daily_run")
    staged = materialize(collect_news_frame(read_table(spark, tables_dir, "news_articles"),
                                            read_table(spark, tables_dir, "topic_rules")),
                         f"{root}/staged")
    materialize(run_export_staged_json(staged, f"{root}/objects"), f"{root}/object_report")
    open_keys = staged.filter(~F.col("object_key").contains("/summarized/")).select(
        F.col("object_key").alias("source_key"), "run_date", "topic", "rank", "published_at", "content")
    usable = F.coalesce(F.col("content") != "", F.lit(False))
    windows = K.token_chunks(open_keys.filter(usable), "content").drop("content")
    txt, meta = summarized_keys("source_key", "chunk_no", "n_chunks")
    done = materialize(summarize_windows(
        windows.withColumn("txt_key", txt).withColumn("metadata_key", meta),
        summarizer or LeadSummarizer(), f"{root}/model_calls"), f"{root}/chunks")
    empty = open_keys.filter(~usable).select(
        "source_key", F.lit(None).cast("int").alias("chunk_no"), F.lit("missing_content").alias("status"))
    materialize(empty.unionByName(done.filter("status <> 'ok'").select("source_key", "chunk_no", "status")),
                f"{root}/quarantine")
    good = done.filter("status = 'ok'")
    write_summary_files(good, f"{root}/summaries")
    return good.select("source_key", "run_date", "topic", F.col("rank").cast("int").alias("rank"),
                       "published_at", "chunk_no", "n_chunks", "chunk_text", "txt_key", "metadata_key",
                       "summary")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables registered as views under their own names.

_TOKEN = TOKEN_PATTERN

_CURRENT_SQL = r"""
cur AS (
  SELECT object_key, max(last_modified) AS last_modified,
         arg_max(body, last_modified) AS body
  FROM staged_objects GROUP BY object_key),
dec AS (SELECT *, try(decode(body)) AS txt FROM cur),
typed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) END AS kind
  FROM dec),
fields AS (
  SELECT *,
    CASE WHEN kind = 'OBJECT' THEN json_type(txt, '$.content') END AS ckind,
    CASE WHEN kind = 'OBJECT' AND json_type(txt, '$.content') = 'VARCHAR'
         THEN json_extract_string(txt, '$.content') END AS content,
    CASE WHEN kind = 'OBJECT' AND json_type(txt, '$.publishedAt') = 'VARCHAR'
         THEN json_extract_string(txt, '$.publishedAt') END AS published_at,
    CASE WHEN kind = 'OBJECT' AND json_type(txt, '$.topic') = 'VARCHAR'
         THEN json_extract_string(txt, '$.topic') END AS topic
  FROM typed),
zoned AS (
  SELECT object_key, 'original' AS zone, content, published_at, topic,
    CASE WHEN txt IS NULL THEN 'invalid_utf8' WHEN kind IS NULL THEN 'invalid_json'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN ckind IS NULL OR ckind = 'NULL' THEN 'missing_content'
         WHEN ckind <> 'VARCHAR' THEN 'bad_content_type' ELSE 'ok' END AS status
  FROM fields WHERE ends_with(object_key, '.json') AND contains(object_key, '/')
  UNION ALL
  SELECT object_key, 'summarized' AS zone, content, published_at, topic,
    CASE WHEN txt IS NULL THEN 'invalid_utf8' WHEN kind IS NULL THEN 'invalid_json'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN ckind IS NULL OR ckind = 'NULL' OR (ckind = 'VARCHAR' AND content = '')
           THEN 'missing_content'
         WHEN ckind <> 'VARCHAR' THEN 'bad_content_type' ELSE 'ok' END AS status
  FROM fields WHERE ends_with(object_key, '.json') AND contains(object_key, '/')
    AND NOT contains(object_key, '/summarized/'))
"""

_ORIGINAL_SQL = _CURRENT_SQL + r""",
orig AS (
  SELECT object_key AS source_key,
         split_part(object_key, '/', 1) || '/original/'
           || replace(substr(object_key, strpos(object_key, '/') + 1), '.json', '.txt') AS text_key,
         split_part(object_key, '/', 1) || '/original/'
           || replace(substr(object_key, strpos(object_key, '/') + 1), '.json', '_metadata.json')
           AS metadata_key,
         content AS text, published_at, topic
  FROM zoned WHERE zone = 'original' AND status = 'ok')
"""

_PARENTS_SQL = _CURRENT_SQL + r""",
parents AS (
  SELECT object_key AS source_key, content, published_at, topic,
         len(regexp_extract_all(content, '""" + _TOKEN + r"""')) AS n
  FROM zoned WHERE zone = 'summarized' AND status = 'ok'),
pchunks AS (
  SELECT *, CASE WHEN n <= 1024 THEN 1 ELSE CAST(ceil(n / 924.0) AS INTEGER) END AS n_chunks,
         split_part(source_key, '/', 1) || '/summarized/'
           || regexp_replace(substr(source_key, strpos(source_key, '/') + 1), '\.json$', '')
           AS base
  FROM parents)
"""

CLEAN_SUMMARIZED_ZONE_SQL = "WITH " + _CURRENT_SQL.replace(r"""
  SELECT object_key, max(last_modified) AS last_modified,
         arg_max(body, last_modified) AS body
  FROM staged_objects GROUP BY object_key)""", r"""
  SELECT DISTINCT object_key, last_modified, body FROM staged_objects)""") + r""",
counted AS (
  SELECT object_key AS source_key, last_modified, len(regexp_extract_all(content, '""" + _TOKEN + r"""')) AS n,
         last_modified = max(last_modified) OVER (PARTITION BY object_key) AS is_current, ckind, content
  FROM fields WHERE ends_with(object_key, '.json') AND contains(object_key, '/')
    AND NOT contains(object_key, '/summarized/')),
pchunks AS (
  SELECT *, CASE WHEN n <= 1024 THEN 1 ELSE CAST(ceil(n / 924.0) AS INTEGER) END AS n_chunks,
         split_part(source_key, '/', 1) || '/summarized/'
           || regexp_replace(substr(source_key, strpos(source_key, '/') + 1), '\.json$', '') AS base
  FROM counted WHERE ckind = 'VARCHAR' AND content <> ''),
keys AS (
  SELECT source_key, last_modified, is_current,
         base || CASE WHEN n_chunks > 1 THEN '_' || i ELSE '' END || ending AS file_key
  FROM pchunks, range(1, n_chunks + 1) AS r(i), (VALUES ('.txt'), ('_metadata.json')) AS e(ending))
SELECT file_key, arg_max(source_key, (last_modified, source_key)) AS source_key, max(last_modified) AS last_modified
FROM keys WHERE NOT list_contains(string_split(file_key, '/'), '..')
GROUP BY file_key HAVING NOT bool_or(is_current)
"""

STAGED_JSON_SCAN_SQL = r"""
WITH cur AS (
  SELECT object_key, max(last_modified) AS last_modified,
         arg_max(body, last_modified) AS body
  FROM staged_objects WHERE starts_with(object_key, '2026-04') GROUP BY object_key)
SELECT object_key, last_modified, CAST(octet_length(body) AS BIGINT) AS size,
       try(decode(body)) IS NOT NULL AS is_utf8, try(decode(body)) AS body_text
FROM cur
"""

OBJECT_KEY_FILTER_SQL = r"""
SELECT DISTINCT object_key,
       ends_with(object_key, '.json') AND contains(object_key, '/') AS in_original,
       ends_with(object_key, '.json') AND contains(object_key, '/')
         AND NOT contains(object_key, '/summarized/') AS in_summarized
FROM staged_objects
"""

PARSE_AND_QUARANTINE_SQL = "WITH " + _CURRENT_SQL + r"""
SELECT object_key, zone, status,
       CASE WHEN status = 'ok' THEN content END AS content,
       CASE WHEN status = 'ok' THEN published_at END AS published_at,
       CASE WHEN status = 'ok' THEN topic END AS topic
FROM zoned
"""

ENRICH_ORIGINAL_ZONE_SQL = "WITH " + _ORIGINAL_SQL + """
SELECT source_key, text_key, metadata_key, text, published_at, topic FROM orig
"""

TEXT_SIDECAR_EXPORT_SQL = "WITH " + _ORIGINAL_SQL + r""",
files AS (
  SELECT text_key AS file_key, 'text' AS kind, source_key, text AS body FROM orig
  UNION ALL
  SELECT metadata_key, 'metadata', source_key,
         '{' || chr(10) || '  "publishedAt": ' || coalesce(CAST(to_json(published_at) AS VARCHAR), 'null')
         || ',' || chr(10) || '  "topic": ' || coalesce(CAST(to_json(topic) AS VARCHAR), 'null')
         || chr(10) || '}'
  FROM orig)
SELECT file_key, kind, source_key, body FROM files
QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY source_key DESC) = 1
"""

ENRICHMENT_QUARANTINE_REPORT_SQL = "WITH " + _CURRENT_SQL + r""",
skipped AS (
  SELECT 'original' AS zone, 'not_taken' AS status, count(*) AS n_objects FROM cur
  WHERE NOT (ends_with(object_key, '.json') AND contains(object_key, '/'))
  UNION ALL
  SELECT 'summarized', 'not_taken', count(*) FROM cur
  WHERE NOT (ends_with(object_key, '.json') AND contains(object_key, '/')
             AND NOT contains(object_key, '/summarized/')))
SELECT zone, status, count(*) AS n_objects FROM zoned GROUP BY zone, status
UNION ALL
SELECT * FROM skipped WHERE n_objects > 0
"""

TOKEN_COUNT_SQL = r"""
SELECT DISTINCT pair_id,
       CAST(len(regexp_extract_all(article, '""" + _TOKEN + r"""')) AS INTEGER) AS n_tokens,
       CAST(length(article) AS INTEGER) AS n_chars
FROM eval_corpus
"""

_ARTICLE_TOKENS_SQL = r"""
a AS (SELECT DISTINCT ON (article_id) article_id, content, lang FROM news_articles),
t AS (SELECT article_id, content, lang,
             regexp_extract_all(content, '""" + _TOKEN + r"""') AS toks
      FROM a WHERE content IS NOT NULL),
n AS (SELECT *, len(toks) AS n FROM t)
"""

TOKEN_CHUNKS_SQL = "WITH " + _ARTICLE_TOKENS_SQL + r"""
SELECT article_id, 1 AS chunk_no, 1 AS n_chunks, 0 AS token_start,
       CAST(n AS INTEGER) AS n_tokens, content AS chunk_text
FROM n WHERE n <= 1024
UNION ALL
SELECT article_id, CAST(s // 924 + 1 AS INTEGER), CAST(ceil(n / 924.0) AS INTEGER),
       CAST(s AS INTEGER), CAST(least(1024, n - s) AS INTEGER),
       array_to_string(list_slice(toks, s + 1, s + 1024), ' ')
FROM n, range(0, n, 924) AS r(s) WHERE n > 1024
"""

REDUNDANT_TAIL_CHUNKS_SQL = "WITH " + _ARTICLE_TOKENS_SQL + r"""
SELECT article_id, CAST(n AS INTEGER) AS n_tokens, CAST(ceil(n / 924.0) AS INTEGER) AS n_chunks,
       CAST(n % 924 AS INTEGER) AS tail_tokens
FROM n WHERE n > 1024 AND n % 924 BETWEEN 1 AND 100
"""

TOKEN_LENGTH_HISTOGRAM_SQL = r"""
WITH a AS (SELECT DISTINCT ON (article_id) article_id, content FROM news_articles),
n AS (SELECT CASE WHEN content IS NOT NULL
                  THEN len(regexp_extract_all(content, '""" + _TOKEN + r"""')) END AS n FROM a)
SELECT CAST(floor(n / 256) * 256 AS INTEGER) AS bucket_start, count(*) AS n_articles,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(sum(CASE WHEN n IS NULL THEN NULL WHEN n <= 1024 THEN 1
                              ELSE ceil(n / 924.0) END), 0) AS BIGINT) AS n_chunks
FROM n GROUP BY 1
"""

SUMMARY_KEY_COLLISIONS_SQL = "WITH " + _PARENTS_SQL + r""",
keys AS (
  SELECT source_key, base || '.txt' AS txt_key FROM pchunks WHERE n_chunks = 1
  UNION ALL
  SELECT source_key, base || '_' || i || '.txt' FROM pchunks, range(1, n_chunks + 1) AS r(i)
  WHERE n_chunks > 1)
SELECT txt_key, count(DISTINCT source_key) AS n_sources,
       list_sort(list(DISTINCT source_key)) AS source_keys
FROM keys GROUP BY txt_key HAVING count(DISTINCT source_key) >= 2
"""
