"""Incremental summarization of staged objects as they are put.

Every put is classified and cut into windows, then Spark brings the windows of each key to its
state.  The state holds the time of the newest put seen, the summaries of its windows and the
windows whose model call failed.  An older put changes nothing; a window whose text stands keeps its
summary; the rest go to the model.  Failed calls are repeated when their timer is due, without a new
put, also after a restart.  So a batch costs what it holds, whatever was stored before.

Storage is append-only: each batch writes its rows under ``batch_id=<id>``, by the first segment of
the key, the staging day; a repeated batch overwrites its own folder.  Readers keep, per key, the
summaries of the newest put, so a shortened article's extra chunks never show.  ``compact`` writes the
current rows elsewhere when old versions should be dropped from storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from newsflow.functions.keys import summarized_keys
from newsflow.functions.summarizers import LeadSummarizer
from newsflow.operators import chunks as K
from newsflow.operators import objects as O
from newsflow.operators.summarize import call_model
from newsflow.session import ship_package, work_path
from newsflow.streaming.sources import table_stream
from newsflow.streaming.upsert import read_table_or_empty

WINDOW = {"chunk_no": "int", "n_chunks": "int", "token_start": "int", "n_tokens": "int", "chunk_text": "string",
          "txt_key": "string", "metadata_key": "string", "published_at": "string", "topic": "string"}
OUTPUT_COLUMNS = ["source_key", *WINDOW, "summary"]
# ``put_time`` is in microseconds.  An unusable put is one row without a window.
RESULT = {"source_key": "string", "put_time": "bigint", **WINDOW, "status": "string", "summary": "string", "error": "string"}
STORED = {**RESULT, "day": "string", "batch_id": "bigint"}
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
LONGEST_WAIT = 24 * 3600


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


class PutProcessor(StatefulProcessor):
    """What happens to the puts of one key.

    Most keys have few rows, so these are plain rows: a pandas frame for each key costs more than
    the work on it.
    """

    def __init__(self, summarizer, retry_after: float):
        self.summarizer, self.retry_after = summarizer, retry_after

    def init(self, handle) -> None:
        self.handle = handle
        self.newest = handle.getValueState("newest", "put_time bigint")
        self.summaries = handle.getMapState("summaries", "text string", "summary string")
        self.failed = handle.getMapState("failed", "chunk_no int", _ddl(
            {**{name: kind for name, kind in WINDOW.items() if name != "chunk_no"}, "attempts": "int"}))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:  # a row that only starts a batch
            return
        before = self.newest.get()
        put_time, found = before and before[0], []
        for row in rows:
            if put_time is None or row["put_time"] > put_time:
                put_time, found = row["put_time"], [row]
            elif found and row["put_time"] == put_time:
                found.append(row)
        if not found:
            return
        self.newest.update((put_time,))
        saved = {}
        if before:
            saved = {text: summary for (text,), (summary,) in self.summaries.iterator()}
            self.summaries.clear()
            self.failed.clear()
        unique = {row["chunk_no"]: row for row in found}  # repeated rows are one put
        yield from self._settle(key[0], put_time, list(unique.values()), saved, 0, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        windows, attempts = [], 0
        for (chunk_no,), (*values, tried) in self.failed.iterator():
            windows.append({**dict(zip(WINDOW, [chunk_no, *values])), "status": "ok"})
            attempts = max(attempts, tried)
        self.failed.clear()
        if windows:
            yield from self._settle(key[0], self.newest.get()[0], windows, {}, attempts, timerValues)

    def _settle(self, key: str, put_time: int, windows: list[Row | dict], saved: dict[str, str], attempts: int,
                times) -> list[Row]:
        """Result rows of ``windows``; failed calls are kept for later."""
        results, waiting = [], False
        for window in windows:
            status, summary, error = window["status"], None, None
            if status == "ok":
                text = hashlib.sha256(window["chunk_text"].encode()).hexdigest()
                if text in saved:
                    summary = saved[text]
                else:
                    status, summary, error = call_model(self.summarizer, [window["chunk_text"]])[0]
                if status == "ok":
                    saved[text] = summary
                    self.summaries.updateValue((text,), (summary,))
                else:
                    self.failed.updateValue((window["chunk_no"],), (
                        *[window[name] for name in list(WINDOW)[1:]], attempts + 1))
                    waiting = True
            results.append(Row(*RESULT)(key, put_time, *[window[name] for name in WINDOW], status, summary, error))
        if waiting:
            wait = min(self.retry_after * 2 ** attempts, LONGEST_WAIT)
            self.handle.registerTimer(times.getCurrentProcessingTimeInMs() + int(1000 * wait) + 1)  # not in this batch
        return results

    def close(self) -> None:
        pass


def _windows(puts: DataFrame) -> DataFrame:
    """The windows of every put that the summarized zone takes; an unusable put has one without text."""
    taken = O.with_body_fields(puts.filter(O.taken_by("summarized")))
    ok = F.col("status") == "ok"
    slim = taken.withColumn("status", O.status_in("summarized")).select(
        F.col("object_key").alias("source_key"), F.unix_micros("last_modified").alias("put_time"), "status",
        F.when(ok, F.col("content")).otherwise("").alias("content"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("published_at", "topic")])
    txt, meta = summarized_keys("source_key", "chunk_no", "n_chunks")
    return K.token_chunks(slim, "content").select(
        "source_key", "put_time", *[{"txt_key": txt, "metadata_key": meta}.get(c, F.col(c)).alias(c) for c in WINDOW], "status")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that a stream takes over when it starts; restored afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_incremental_enrich(puts: DataFrame, dest: str, checkpoint: str, summarizer=None,
                             trigger: dict | None = None, retry_after: float = 300):
    """Start the stream of puts into the summarized table under ``dest``.

    Without a ``trigger`` it takes what is there and ends; with one, such as
    ``{"processingTime": "1 minute"}``, it goes on.  A failed model call is repeated ``retry_after`` seconds
    later, then after twice as long each time.  Repeats that are due run with the first batch after a start,
    even if nothing new was put.
    """
    spark = puts.sparkSession
    ship_package(spark)
    windows = _windows(puts)
    # One row without a key for each start, so that there always is a batch in which timers can fire.
    starts = f"{dest}/starts"
    spark.range(1).select(F.lit(uuid.uuid4().hex).alias("start")).write.mode("append").parquet(starts)
    started = spark.readStream.schema("start string").parquet(starts).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in windows.schema])
    results = windows.unionByName(started).groupBy("source_key").transformWithState(
        PutProcessor(summarizer or LeadSummarizer(), retry_after), _ddl(RESULT), "Append", "processingTime")

    def store(batch: DataFrame, batch_id: int) -> None:
        # Rebalanced by day: small days share a task, a large one is split.
        (batch.withColumn("day", F.substring_index("source_key", "/", 1)).hint("rebalance", "day")
         .write.mode("overwrite").partitionBy("day").parquet(f"{dest}/results/batch_id={batch_id}"))

    # With timers, Spark runs batches without data for as long as a stream lives; one that ends has none.
    idle = {"spark.sql.streaming.noDataMicroBatches.enabled": "true" if trigger else "false"}
    with _settings(spark, {**STATE_STORE, **idle}):
        return (results.writeStream.foreachBatch(store).outputMode("append").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def _newest(spark: SparkSession, dest: str) -> DataFrame:
    """The results of every key's newest put, the last one of each window."""
    rows = read_table_or_empty(spark, f"{dest}/results", _ddl(STORED))
    puts = rows.groupBy("source_key").agg(F.max("put_time").alias("put_time"))
    current = rows.join(puts, ["source_key", "put_time"], "left_semi")
    last = current.groupBy("source_key", "chunk_no").agg(F.max("batch_id").alias("batch_id"))
    return current.join(last, ["source_key", "chunk_no", "batch_id"], "left_semi")


def read_summaries(spark: SparkSession, dest: str) -> DataFrame:
    """Current summarized windows: those of each key's newest put.

    A key whose newest put is unusable has none; failed model calls are left out.
    """
    return _newest(spark, dest).filter("status = 'ok'")


def read_quarantine(spark: SparkSession, dest: str) -> DataFrame:
    """Newest puts that are unusable and model calls that have failed so far, with the reason."""
    return _newest(spark, dest).filter("status <> 'ok'").select("source_key", "chunk_no", "status", "error")


def compact(spark: SparkSession, dest: str, out: str) -> DataFrame:
    """Write only the current rows of ``dest`` to ``out`` (a new location)."""
    current = read_summaries(spark, dest)
    current.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(out)
    return spark.read.parquet(out)


def incremental_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental job over every put of the table and return the result."""
    root = work_path(spark, "incremental_enrich")
    query = start_incremental_enrich(table_stream(spark, tables_dir, "staged_objects"),
                                     f"{root}/dest", f"{root}/checkpoint")
    query.awaitTermination()
    return read_summaries(spark, f"{root}/dest").select(*OUTPUT_COLUMNS)
