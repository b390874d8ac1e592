"""Staged objects: the current state of the bucket, which keys each enrichment
zone takes, and the classification of bodies into usable and quarantined.

Bodies are binary; UTF-8 validity, JSON shape and field types are all tested
with built-in expressions, so classification runs in the JVM next to the scan
and one bad object can never fail a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.jsonx import field, with_json, with_kind, with_string_fields
from newsflow.functions.keys import original_metadata_key, original_text_key
from newsflow.operators.common import evaluate_once, latest_per_key

ZONES = ("original", "summarized")
STATUSES = ("invalid_utf8", "invalid_json", "not_object", "missing_content",
            "bad_content_type", "ok")


def current_objects(puts: DataFrame) -> DataFrame:
    """Per ``object_key`` the put with the greatest ``last_modified``."""
    return latest_per_key(puts, ["object_key"], ["last_modified"])


def taken_by(zone: str, prefix: str = "", key: str = "object_key") -> F.Column:
    """Whether a zone's job takes a key: the prefix, a ``.json`` suffix and a
    ``/``; the summarized zone also skips keys under ``/summarized/``."""
    k = F.col(key)
    cond = k.startswith(prefix) & k.endswith(".json") & k.contains("/")
    if zone == "summarized":
        cond = cond & ~k.contains("/summarized/")
    elif zone != "original":
        raise ValueError(f"unknown zone {zone!r}")
    return cond


def with_body_fields(objects: DataFrame) -> DataFrame:
    """Add ``is_utf8``, ``body_text``, the parsed ``_v`` and content fields.

    Each step is its own projection over the previous columns, so the body is
    decoded and parsed once and the generated code stays small.
    """
    decoded = (objects.withColumn("is_utf8", F.is_valid_utf8("body"))
               .withColumn("body_text", F.when(F.col("is_utf8"), F.col("body").cast("string"))))
    parsed = with_kind(with_json(decoded, "body_text", "_v"), "_v", "_kind")
    with_content = with_kind(parsed.withColumn("_cv", field(F.col("_v"), "content")),
                             "_cv", "_content_kind")
    typed = with_content.withColumn(
        "content", F.when(F.col("_content_kind") == "string",
                          F.try_variant_get(F.col("_cv"), "$", "string")))
    return evaluate_once(with_string_fields(typed, "_v", {"published_at": "publishedAt",
                                                          "topic": "topic"}).drop("_cv"))


def status_in(zone: str) -> F.Column:
    """The first problem of a body for ``zone``, or 'ok'."""
    missing = F.col("_content_kind").isNull() | (F.col("_content_kind") == "null")
    if zone == "summarized":
        missing = missing | ((F.col("_content_kind") == "string") & (F.col("content") == ""))
    return (F.when(~F.col("is_utf8"), F.lit("invalid_utf8"))
            .when(F.col("_v").isNull(), F.lit("invalid_json"))
            .when(F.col("_kind") != "object", F.lit("not_object"))
            .when(missing, F.lit("missing_content"))
            .when(F.col("_content_kind") != "string", F.lit("bad_content_type"))
            .otherwise(F.lit("ok")))


def classify(current: DataFrame, zone: str, prefix: str = "") -> DataFrame:
    """Taken keys of one zone with ``status`` and fields filled only when ok."""
    taken = with_body_fields(current.filter(taken_by(zone, prefix)))
    ok = F.col("status") == "ok"
    return (taken.withColumn("status", status_in(zone))
            .withColumn("zone", F.lit(zone))
            .select("object_key", "zone", "status",
                    F.when(ok, F.col("content")).alias("content"),
                    F.when(ok, F.col("published_at")).alias("published_at"),
                    F.when(ok, F.col("topic")).alias("topic")))


def classify_zones(current: DataFrame, prefix: str = "") -> DataFrame:
    """Both zones' classification in one pass over the bodies.

    Each body is decoded and parsed once; the two zones' statuses come from
    the same parsed value, then one row per (key, zone) that takes it.
    """
    parsed = with_body_fields(current.filter(taken_by("original", prefix)))
    zones = F.array(
        F.struct(F.lit("original").alias("zone"), status_in("original").alias("status")),
        F.when(taken_by("summarized", prefix),
               F.struct(F.lit("summarized").alias("zone"),
                        status_in("summarized").alias("status"))))
    both = (parsed.select("object_key", "content", "published_at", "topic",
                          F.explode(F.filter(zones, lambda z: z.isNotNull())).alias("_z"))
            .select("object_key", "_z.zone", "_z.status", "content", "published_at", "topic"))
    ok = F.col("status") == "ok"
    return both.select("object_key", "zone", "status",
                       *[F.when(ok, F.col(c)).alias(c)
                         for c in ("content", "published_at", "topic")])


def original_zone(classified: DataFrame) -> DataFrame:
    """Accepted original-zone rows re-keyed as a text object and a sidecar."""
    ok = classified.filter((F.col("zone") == "original") & (F.col("status") == "ok"))
    return ok.select(F.col("object_key").alias("source_key"),
                     original_text_key("object_key").alias("text_key"),
                     original_metadata_key("object_key").alias("metadata_key"),
                     F.col("content").alias("text"), "published_at", "topic")


def quarantine_report(current: DataFrame, classified: DataFrame) -> DataFrame:
    """Per zone and status the number of current keys, with 'not_taken' rows."""
    counted = classified.groupBy("zone", "status").agg(F.count(F.lit(1)).alias("n_objects"))
    keys = current.select("object_key")
    skipped = [keys.filter(~taken_by(z)).agg(F.count(F.lit(1)).alias("n_objects"))
               .select(F.lit(z).alias("zone"), F.lit("not_taken").alias("status"), "n_objects")
               for z in ZONES]
    out = counted
    for s in skipped:
        out = out.unionByName(s)
    return out.filter(F.col("n_objects") > 0)
