"""Keep the staged top-ten table current while articles keep arriving.

BM25 needs, for each publication day, the number of articles, their length and how many have each rule
term.  These are sums, so every micro-batch adds the counts of its new articles to a table, and no earlier
article is read for them.  Whether an article matches a topic depends on its own title and description
only; just the matching ones, which alone can ever be staged, are kept whole.  Of the others the ids
stay, so that a copy that arrives later is not counted again.

The days that a batch touches are then ranked again from their matching articles and summed counts,
and each day's staged partition is replaced as a whole.  The ranking reads slim columns; content is read for
the winners.  Every batch writes under its batch id, so a repeated batch replaces its own rows, and
only the touched days' partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import search_words
from newsflow.operators.articles import eligible_articles, locale_condition, with_publication
from newsflow.operators.common import broadcast_if_bounded
from newsflow.operators.relevance import added_statistics, day_counts
from newsflow.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA
from newsflow.operators.summarize import materialize
from newsflow.operators.topics import matches_any_topic
from newsflow.plans.collection import collect_news_frame
from newsflow.session import checkpoint_root, work_path
from newsflow.sources.tables import SCHEMAS, read_table
from newsflow.streaming.sources import table_stream
from newsflow.streaming.upsert import (only_partitions, overwrite_partitions,
                                        read_table_or_empty, tombstones)

# Touched days are broadcast to the reads of stored rows up to this many.
MAX_BROADCAST_DAYS = 100_000
COUNTS = "term string, n bigint, n_words bigint"


def process_articles(batch: DataFrame, batch_id: int, dest: str, rules: DataFrame) -> None:
    """Add the batch's new articles to the counts and rank the days they touch again."""
    spark = batch.sparkSession

    def stored(name: str, schema: str, days: DataFrame) -> DataFrame:
        """What all batches wrote for some days."""
        table = read_table_or_empty(spark, f"{dest}/{name}", f"{schema}, run_date date, batch_id bigint")
        return only_partitions(table, "run_date", days).join(
            broadcast_if_bounded(days, MAX_BROADCAST_DAYS), "run_date", "left_semi")

    eligible = (with_publication(batch.filter(locale_condition()))
                .filter(F.col("published_ts").isNotNull()))
    earlier = stored("seen", "article_id bigint", eligible.select("run_date").distinct()).filter(
        F.col("batch_id") != batch_id)
    flagged = matches_any_topic(eligible.withColumn("words", search_words("title", "description")), rules)
    fresh = materialize(flagged.withColumn("content", F.when(F.col("matched"), F.col("content")))
                        .join(earlier, ["run_date", "article_id"], "left_anti")
                        .select(*batch.columns, "run_date", "matched"), work_path(spark, "collect_stream_new"))
    day_counts(eligible_articles(fresh.drop("run_date", "matched"), check_content=False), rules) \
        .write.mode("overwrite").parquet(f"{dest}/counts/batch_id={batch_id}")
    slim = [F.when(F.col("matched"), F.col(c)).alias(c) for c in batch.columns if c != "article_id"]
    # Rebalanced by day: small days share a task, and one with a large share of the batch is split.
    (fresh.select("article_id", *slim, "run_date").hint("rebalance", "run_date")
     .write.mode("overwrite").partitionBy("run_date").parquet(f"{dest}/seen/batch_id={batch_id}"))

    touched = fresh.select("run_date").distinct()
    checkpoint_root(spark)
    stats = added_statistics(stored("counts", COUNTS, touched)).checkpoint()
    matching = stored("seen", SCHEMAS["news_articles"], touched).filter("title is not null").drop("run_date", "batch_id")
    staged = collect_news_frame(matching, rules, check_content=False, stats=stats).select(
        *[f.name for f in STAGED_SCHEMA])
    # Every touched day's partition is rewritten; a day left without rows
    # gets a tombstone so that its old rows are replaced too.
    merged = staged.unionByName(
        tombstones(spark, STAGED_SCHEMA, touched.join(staged.select("run_date"), "run_date",
                                                      "left_anti").distinct()))
    overwrite_partitions(merged, f"{dest}/staged", ["run_date"], "collect_stream_merge",
                         reads_destination=False)


def start_collect_stream(articles: DataFrame, rules: DataFrame, dest: str, checkpoint: str,
                         trigger: dict | None = None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        process_articles(batch, batch_id, dest, rules)

    writer = articles.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_staged(spark: SparkSession, dest: str) -> DataFrame:
    """The current staged table (tombstones left out)."""
    table = read_table_or_empty(spark, f"{dest}/staged", STAGED_SCHEMA)
    return table.filter(F.col("object_key").isNotNull()).select(*STAGED_COLUMNS)


def stream_collect_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over every article of the table and return the staged table."""
    root = work_path(spark, "collect_stream")
    rules = read_table(spark, tables_dir, "topic_rules")
    query = start_collect_stream(table_stream(spark, tables_dir, "news_articles"), rules,
                                 f"{root}/dest", f"{root}/checkpoint")
    query.awaitTermination()
    return read_staged(spark, f"{root}/dest")
