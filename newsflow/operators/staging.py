"""Staging: matched articles become objects under ``date/topic/title`` keys.

Writes to a bucket are unconditional, so for each key the last write
survives.  Here that rule is an operator over tables: within a run the later
(higher-ranked number) article wins a shared key, across runs the newer put.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.keys import staged_key
from newsflow.operators.common import latest_per_key

STAGED_COLUMNS = ["object_key", "run_date", "topic", "rank", "score", "article_id",
                  "title", "description", "published_at", "content"]
# A stored staged table: the columns that it is partitioned by come last.
STAGED_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("score", T.DoubleType()), T.StructField("article_id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("published_at", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("run_date", T.DateType()), T.StructField("topic", T.StringType())])


def stage_articles(matched: DataFrame) -> DataFrame:
    """Add the staged ``object_key`` to matched rows (run_date, topic, title)."""
    return matched.withColumn("object_key", staged_key("run_date", "topic", "title"))


def keep_last_rank_per_key(ranked: DataFrame) -> DataFrame:
    """Where top-k rows of one (run_date, topic) share a key, the larger rank wins.

    The window is partitioned by (run_date, topic, object_key); rows already
    hash-partitioned by (run_date, topic) satisfy it, so no new shuffle.
    """
    w = Window.partitionBy("run_date", "topic", "object_key").orderBy(F.col("rank").desc())
    return (ranked.withColumn("_wins", F.row_number().over(w))
            .filter(F.col("_wins") == 1).drop("_wins"))


def last_write_wins(puts: DataFrame) -> DataFrame:
    """Per ``object_key`` the put with the greatest ``last_modified``.

    ``n_puts`` counts the key's distinct ``last_modified`` values (exact
    repeats of a put count once).
    """
    latest = latest_per_key(puts, ["object_key"], ["last_modified"],
                            count_distinct="last_modified")
    return latest.withColumnRenamed("n_distinct_last_modified", "n_puts")


def replace_by_key(existing: DataFrame, incoming: DataFrame, key: str = "object_key") -> DataFrame:
    """Rows of ``existing`` whose key ``incoming`` does not write, plus ``incoming``."""
    kept = existing.join(incoming.select(key).distinct(), key, "left_anti")
    return kept.unionByName(incoming)


def key_collisions(staged: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct articles, with the sorted article ids.

    One aggregation: ``collect_set`` removes repeated ids on the map side, and
    the count is the size of the set, so no distinct-count expansion is planned.
    """
    return (staged.groupBy("object_key")
            .agg(F.array_sort(F.collect_set("article_id")).alias("article_ids"))
            .filter(F.size("article_ids") >= 2)
            .select("object_key", F.size("article_ids").cast("bigint").alias("n_articles"),
                    "article_ids"))
