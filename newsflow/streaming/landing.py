"""Continuous landing of search-service replies as article rows.

Each micro-batch of replies is flattened exactly like the batch query and
written under its batch id; unparseable successful replies go to a
quarantine folder the same way.  The checkpoint makes a restart resume after
the last committed batch.  No watermark is needed: every reply is flattened
on its own, so late replies are handled like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators.search import flatten_articles, response_quarantine
from newsflow.plans.search import FLAT_COLUMNS
from newsflow.session import work_path
from newsflow.streaming.sources import read_batches, table_stream, write_batch

LANDING_SCHEMA = ("response_id bigint, article_no int, run_date string, topic string, "
                  "title string, description string, content string, url string, "
                  "image string, published_at string, source_name string")


def start_search_landing(replies: DataFrame, landing: str, quarantine: str, checkpoint: str,
                         trigger: dict | None = None):
    """Start the landing stream over a streaming DataFrame of replies."""
    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(flatten_articles(batch).select(*FLAT_COLUMNS), landing, batch_id)
        write_batch(response_quarantine(batch), quarantine, batch_id)
        batch.unpersist()

    writer = (replies.writeStream.foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    return read_batches(spark, landing, LANDING_SCHEMA)


def stream_search_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every reply of the table through the stream and return the landing table."""
    root = work_path(spark, "search_landing")
    query = start_search_landing(table_stream(spark, tables_dir, "search_responses"),
                                 f"{root}/landing", f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    return read_landing(spark, f"{root}/landing")
