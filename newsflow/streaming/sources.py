"""Streaming sources over Parquet landing folders and tables, and idempotent
per-micro-batch writes.

Structured Streaming's file source tracks which files each micro-batch read
in its checkpoint, so a restarted query resumes after the last committed
batch and a replayed batch sees the same files.  Writing a batch's output to
a folder named by its batch id (overwriting) makes that replay harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.sources.tables import SCHEMAS
from newsflow.streaming.upsert import read_table_or_empty


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over ``tables_dir/<name>.parquet`` (a file or a folder of parts)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", tables_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-character class turns the path into a glob, which the file source
    # accepts for a single file as well as for a folder.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a landing folder whose Parquet files hold rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing a
    partial earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batches written under ``root``, without the batch id column."""
    if schema is None:
        return spark.read.parquet(root).drop("batch_id")
    return read_table_or_empty(spark, root, schema + ", batch_id bigint").drop("batch_id")
