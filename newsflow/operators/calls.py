"""A lasting record of model calls, so that no text is paid for twice.

The record is a Parquet table of calls, by model: a hash of the text, when it was sent and what
came back.  A job looks its texts up first.  Only texts without a usable summary go to the model,
each once however many rows hold it, and every outcome joins the record.  Each task adds its
calls as soon as it ends, so a job that stops half-way has kept those that it paid for.

A summarizer's ``name`` stands for the model and its settings: give it another name to have all
texts summarized anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.summarize import materialize, summarize
from newsflow.session import work_path
from newsflow.streaming.upsert import read_table_or_empty

CALLS = ("text_hash string, called_at timestamp, reply_id bigint, status string, summary string, "
         "error string, run string, model string")
# Finished tasks keep their files even if the job fails later.
KEEP_FINISHED_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def text_hash(text: Column | str) -> Column:
    """What the record knows a text by: the SHA-256 of its UTF-8 bytes, a null text being empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"), 256)


def read_calls(spark: SparkSession, record: str, model: str) -> DataFrame:
    """All recorded calls of ``model``.  There are none before the first run."""
    return read_table_or_empty(spark, record, CALLS).where(F.col("model") == model)


def outcomes(calls: DataFrame) -> DataFrame:
    """One row per text: ``n_calls`` and the newest call.

    The greater ``reply_id`` decides between equal times.  Calls of this record's own runs
    count as newer than received replies."""
    newest = F.max_by(F.struct("reply_id", "status", "summary", "error", "run"),
                      F.struct(F.col("run").isNotNull(), "called_at", F.coalesce("reply_id", F.lit(-1))))
    return calls.groupBy("text_hash").agg(F.count("*").alias("n_calls"), newest.alias("call")) \
        .select("text_hash", "n_calls", "call.*")


def summarize_once(rows: DataFrame, text_column: str, summarizer, record: str,
                   earlier: DataFrame | None = None, most_calls: int | None = None,
                   partitions: int | None = None) -> DataFrame:
    """``rows`` with the summary of their text, calling the model for unknown texts only.

    ``rows`` are read several times, so pass a written table.  ``earlier`` adds calls from elsewhere,
    with the columns of the record.  Texts whose newest call failed are sent again, unless
    they were sent ``most_calls`` times already.

    Adds ``status`` ('ok' or the failure), ``summary``, ``error``, ``reply_id`` (of a call in
    ``earlier``), ``n_calls`` (calls before this run) and ``origin``: 'saved', or 'called' in this run.
    """
    spark = rows.sparkSession
    run = uuid.uuid4().hex
    hashed = rows.withColumn("text_hash", text_hash(text_column))
    wanted = hashed.select("text_hash").distinct()

    def known() -> DataFrame:
        calls = read_calls(spark, record, summarizer.name)
        if earlier is not None:
            calls = calls.unionByName(earlier)
        return calls.join(wanted, "text_hash", "left_semi")

    settled = F.col("status") == "ok"
    if most_calls is not None:
        settled = settled | (F.col("n_calls") >= most_calls)
    todo = hashed.join(outcomes(known()).where(settled), "text_hash", "left_anti") \
        .groupBy("text_hash").agg(F.first(text_column).alias("text"))
    todo = materialize(todo, work_path(spark, "texts_to_summarize"))
    called = summarize(todo, "text", summarizer, partitions=partitions)
    (called.select("text_hash", F.current_timestamp().alias("called_at"), F.lit(None).cast("bigint").alias("reply_id"),
                   "status", "summary", "error", F.lit(run).alias("run"), F.lit(summarizer.name).alias("model"))
     .write.mode("append").options(**KEEP_FINISHED_TASKS).partitionBy("model").parquet(record))

    before = F.count_if(~F.col("run").eqNullSafe(run)).alias("n_before")
    now = known()
    found = outcomes(now).join(now.groupBy("text_hash").agg(before), "text_hash").select(
        "text_hash", "status", "summary", "error", "reply_id", F.col("n_before").alias("n_calls"),
        F.when(F.col("run").eqNullSafe(run), "called").otherwise("saved").alias("origin"))
    return hashed.join(found, "text_hash", "left").select(*rows.columns, *found.columns[1:])
