"""Batch summarization on executors.

Rows are spread over partitions of bounded size, then each Python worker sends
its texts to the summarizer and returns ``status``, ``summary`` and ``error`` per row.
Results must be materialized once (``materialize``) before later use, or a
second action would call the model again.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.accumulators import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.summarizers import reply_outcome
from newsflow.session import ship_package


class SummaryError(RuntimeError):
    """A model call failed while the caller asked failures to stop the job."""


def call_model(summarizer, texts: list[str]) -> list[tuple[str, str | None, str | None]]:
    """Status, summary and error of each text, from one call for all.  A failed call marks all of them and is not repeated: the model
    may have seen any of them."""
    try:
        replies = summarizer.summarize_batch(texts)
        if len(replies) != len(texts):
            raise ValueError("summarizer returned a different number of replies")
        return [reply_outcome(r) for r in replies]
    except Exception as exc:
        return [("call_failed", None, f"{type(exc).__name__}: {exc}")] * len(texts)


def spread(df: DataFrame, rows_per_task: int = 500, most_tasks: int = 20_000) -> DataFrame:
    """``df`` in as many partitions as its rows need, so that a task, and what a retry repeats,
    stays small.  Beyond ``most_tasks``, which the scheduler handles well, tasks grow instead.
    The rows are counted first, so pass a written table if they are costly to compute."""
    return df.repartition(min(most_tasks, max(1, -(-df.count() // rows_per_task))))


def summarize(df: DataFrame, text_col: str, summarizer, partitions: int | None = None,
              on_error: str = "quarantine", batch_size: int = 1,
              sent: Accumulator | None = None) -> DataFrame:
    """``df`` plus ``status`` ('ok' or a failure class), ``summary`` and ``error``.

    Each text reaches the model at most once in a task.  With a ``batch_size`` over 1 a failed
    call fails its whole batch.  ``on_error='raise'`` fails the job on the first unusable reply.
    ``sent`` counts the texts handed to the model, those of retried tasks included.
    """
    if on_error not in ("quarantine", "raise"):
        raise ValueError("on_error must be 'quarantine' or 'raise'")
    schema = T.StructType(df.schema.fields + [
        T.StructField("status", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("error", T.StringType())])
    raise_on_error = on_error == "raise"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [("" if t is None else str(t)) for t in pdf[text_col].tolist()]
            results = []
            for i in range(0, len(texts), batch_size):
                if sent is not None:
                    sent.add(len(texts[i:i + batch_size]))
                results.extend(call_model(summarizer, texts[i:i + batch_size]))
            if raise_on_error:
                bad = [r for r in results if r[0] != "ok"]
                if bad:
                    raise SummaryError(f"{len(bad)} unusable replies, first: {bad[0]}")
            out = pdf.copy()
            out["status"] = [r[0] for r in results]
            out["summary"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            yield out

    ship_package(df.sparkSession)
    source = df.repartition(partitions) if partitions else spread(df)
    return source.mapInPandas(run, schema)


def materialize(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to ``path`` and return the written table.

    Later actions read the files instead of re-running model calls, and the
    lineage is cut, so a lost executor re-reads files rather than recomputing.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def summary_status(df: DataFrame) -> DataFrame:
    """'ok' or 'error' with the error text, in the shape batch results report."""
    ok = F.col("status") == "ok"
    return (df.withColumn("error", F.when(ok, F.lit(None).cast("string"))
                          .otherwise(F.coalesce("error", F.col("status"))))
            .withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("error"))))
