"""Landed replies of the news search service.

Each reply is one row with the request's day and topic, an HTTP status and
the raw body.  Bodies are parsed with the VARIANT type, so an articles array
is flattened with ``posexplode`` in the JVM, and a malformed body becomes a
classified row instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.dates import run_date_of_text
from newsflow.functions.jsonx import (array_field, field, json_kind, with_json, with_kind,
                                      with_string_fields)
from newsflow.functions.keys import title_stem
from newsflow.operators.common import broadcast_if_bounded, evaluate_once

ARTICLE_FIELDS = [("title", "title"), ("description", "description"), ("content", "content"),
                  ("url", "url"), ("image", "image"), ("published_at", "publishedAt")]
MAX_BROADCAST_TOPICS = 10_000


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add the parsed body ``_v``, its ``_kind``, its ``articles`` array and an
    ``outcome``: 'error' (status not 200), 'unparseable' (not a JSON object),
    'empty' (no non-empty articles array) or 'ok'."""
    parsed = with_kind(with_json(responses, "body", "_v"), "_v", "_kind")
    out = parsed.withColumn("articles", F.when(F.col("_kind") == "object",
                                               array_field(F.col("_v"), "articles")))
    outcome = (F.when(F.col("status") != 200, F.lit("error"))
               .when(F.col("_kind").isNull() | (F.col("_kind") != "object"),
                     F.lit("unparseable"))
               .when(F.col("articles").isNull() | (F.size("articles") == 0), F.lit("empty"))
               .otherwise(F.lit("ok")))
    return evaluate_once(out.withColumn("outcome", outcome))


def usable(df: DataFrame) -> F.Column:
    """A status-200 JSON object body with an ``articles`` array (maybe empty)."""
    return ((F.col("status") == 200) & (F.col("_kind") == "object")
            & F.col("articles").isNotNull())


def flatten_articles(responses: DataFrame) -> DataFrame:
    """One row per JSON-object element of every usable response's articles.

    ``article_no`` is the 1-based position among all elements; fields that are
    absent, null or not strings are null.
    """
    parsed = with_outcome(responses)
    exploded = (parsed.filter(usable(parsed))
                .select("response_id", "run_date", "topic", "requested_at",
                        F.posexplode("articles").alias("_pos", "_a"))
                .withColumn("_a_kind", json_kind(F.col("_a")))
                .filter(F.col("_a_kind") == "object"))
    named = with_string_fields(exploded.withColumn("_src", field(F.col("_a"), "source")),
                               "_a", dict(ARTICLE_FIELDS))
    named = with_string_fields(named, "_src", {"source_name": "name"})
    return named.select("response_id", (F.col("_pos") + 1).cast("int").alias("article_no"),
                        "run_date", "topic", "requested_at", "_a",
                        *[dst for dst, _ in ARTICLE_FIELDS], "source_name")


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is null or not a JSON object."""
    parsed = with_outcome(responses)
    return (parsed.filter(F.col("outcome") == "unparseable")
            .select("response_id", "run_date", "topic", "status",
                    F.when(F.col("body").isNull(), F.lit("null_body"))
                    .otherwise(F.lit("not_json_object")).alias("reason")))


def status_report(responses: DataFrame) -> DataFrame:
    parsed = with_outcome(responses)
    return (parsed.groupBy("status", "outcome")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.sum(F.when(F.col("outcome") == "ok", F.size("articles")).otherwise(0))
                 .cast("bigint").alias("n_articles")))


def with_request_validity(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``run_day`` (the run date as a date, null when malformed or
    impossible) and ``known_topic`` (the topic is one of the rules')."""
    topics = rules.select("topic").distinct().withColumn("known_topic", F.lit(True))
    return (responses.withColumn("run_day", run_date_of_text("run_date"))
            .join(broadcast_if_bounded(topics, MAX_BROADCAST_TOPICS), "topic", "left")
            .withColumn("known_topic", F.coalesce("known_topic", F.lit(False))))


def latest_usable_response(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Per valid (run_date, topic): the newest usable response and the attempts."""
    valid = with_request_validity(responses, rules).filter(
        F.col("run_day").isNotNull() & F.col("known_topic"))
    parsed = with_outcome(valid)
    order = F.when(usable(parsed), F.struct("requested_at", "response_id"))
    picked = (parsed.groupBy("run_day", "topic")
              .agg(F.count(F.lit(1)).alias("n_attempts"),
                   F.max_by(F.struct("response_id", "requested_at",
                                     F.size("articles").alias("n_articles")), order)
                   .alias("_best"))
              .filter(F.col("_best").isNotNull()))
    return picked.select(F.col("run_day").alias("run_date"), "topic", "_best.response_id",
                         "_best.requested_at", F.col("_best.n_articles").cast("int")
                         .alias("n_articles"), "n_attempts")


def stageable_articles(responses: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidates, quarantine) for staging landed articles.

    Candidates are elements of usable responses with a valid run date and a
    known topic, a string title and the fields description, publishedAt and
    content present (null allowed).  The quarantine holds rejected responses
    and articles with a reason.
    """
    checked = with_request_validity(responses, rules)
    bad_request = (checked.filter(F.col("run_day").isNull() | ~F.col("known_topic"))
                   .select("response_id", F.lit(None).cast("int").alias("article_no"),
                           F.when(F.col("run_day").isNull(), F.lit("bad_run_date"))
                           .otherwise(F.lit("unknown_topic")).alias("reason")))
    good = checked.filter(F.col("run_day").isNotNull() & F.col("known_topic"))
    flat = flatten_articles(good.drop("known_topic")).withColumn("run_day",
                                                                 run_date_of_text("run_date"))
    a = F.col("_a")
    complete = (F.col("title").isNotNull() & field(a, "description").isNotNull()
                & field(a, "publishedAt").isNotNull() & field(a, "content").isNotNull())
    bad_article = (flat.filter(~complete)
                   .select("response_id", "article_no",
                           F.when(F.col("title").isNull(), F.lit("no_string_title"))
                           .otherwise(F.lit("missing_field")).alias("reason")))
    as_text = {name: F.try_variant_get(field(a, src), "$", "string")
               for name, src in [("description", "description"), ("published_at", "publishedAt"),
                                 ("content", "content")]}
    candidates = (flat.filter(complete)
                  .select(F.concat("run_date", F.lit("/"), "topic", F.lit("/"),
                                   title_stem("title"), F.lit(".json")).alias("object_key"),
                          F.col("run_day").alias("run_date"), "topic", "title",
                          as_text["description"].alias("description"),
                          as_text["published_at"].alias("published_at"),
                          as_text["content"].alias("content"),
                          "response_id", "article_no", "requested_at"))
    return candidates, bad_request.unionByName(bad_article)


def last_write_per_key(candidates: DataFrame, count: str | None = None) -> DataFrame:
    """Writes ordered by (requested_at, response_id, article_no); the last per key wins.
    ``count`` names a column for the number of writes."""
    order = F.struct("requested_at", "response_id", "article_no")
    cols = [c for c in candidates.columns if c != "object_key"]
    extra = [F.count(F.lit(1)).alias(count)] if count else []
    return (candidates.groupBy("object_key")
            .agg(F.max_by(F.struct(*cols), order).alias("_w"), *extra)
            .select("object_key", "_w.*", *([count] if count else [])))
