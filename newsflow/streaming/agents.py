"""Continuous extraction of agent request parameters with redelivery removal.

Redelivered copies of a request are identical, ``received_at`` included.  So a
micro-batch compares its requests with the output of the same days only: exact
however late a copy or a first delivery arrives, and without state that grows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.dates import utc_date
from newsflow.operators.agents import extract_parameters
from newsflow.plans.agents import HANDLER_DEFAULTS
from newsflow.session import work_path
from newsflow.streaming.sources import table_stream
from newsflow.streaming.upsert import read_table_or_empty

OUTPUT_SCHEMA = ("event_id bigint, received_at timestamp, action_group string, function string, "
                 "message_version string, city string, units string, n_parameters int")
STORED_SCHEMA = OUTPUT_SCHEMA + ", received_day date, batch_id bigint"


def process_events(batch: DataFrame, batch_id: int, out: str) -> None:
    """Append the batch's requests that no earlier batch has delivered."""
    spark = batch.sparkSession
    rows = (extract_parameters(batch.dropDuplicates(["event_id"]), HANDLER_DEFAULTS)
            .withColumn("received_day", utc_date("received_at")))
    days = [r[0] for r in rows.select("received_day").distinct().collect()]
    # Literal days prune the partitions that are read.  A replay ignores its own first attempt.
    seen = (read_table_or_empty(spark, out, STORED_SCHEMA)
            .where(F.col("received_day").isin(days) & (F.col("batch_id") != batch_id)))
    new = rows.join(seen.select("event_id"), "event_id", "left_anti")
    (new.hint("rebalance", "received_day").write.mode("overwrite").partitionBy("received_day")
     .parquet(f"{out}/batch_id={batch_id}"))


def start_agent_events(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    writer = events.writeStream.foreachBatch(partial(process_events, out=out)).option(
        "checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_agent_events(spark: SparkSession, out: str) -> DataFrame:
    """What the stream has written to ``out``."""
    return read_table_or_empty(spark, out, STORED_SCHEMA).drop("received_day", "batch_id")


def stream_agent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the whole table and return its output table."""
    root = work_path(spark, "agent_stream")
    query = start_agent_events(table_stream(spark, tables_dir, "agent_events"),
                               f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return read_agent_events(spark, f"{root}/out")
