"""Partition-level upserts into Parquet tables without a table format.

A micro-batch rewrites only the partitions it touches: it reads their
current rows, replaces the affected keys, materializes the result under the
shared work folder and then overwrites exactly those partitions (dynamic
partition overwrite).  A touched partition left without rows gets one
tombstone row (null key) so that it is still overwritten; readers drop
tombstones.  Re-running a batch produces the same partitions, so replays are
idempotent, and no file outside the written partitions is ever removed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.session import work_path


# Partition values that a read names one by one; beyond them a join alone selects the rows.
MAX_LITERALS = 1000


def only_partitions(table: DataFrame, column: str, touched: DataFrame) -> DataFrame:
    """``table`` without the partitions that ``touched`` holds no value of.

    The values become literals, so the scan lists and reads only those partitions.
    """
    values = [r[0] for r in touched.select(column).distinct().limit(MAX_LITERALS + 1).collect()]
    return table if len(values) > MAX_LITERALS else table.filter(F.col(column).isin(values))


def read_table_or_empty(spark: SparkSession, path: str,
                        schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty if there is none.  Any other failure to read it is raised:
    taking it for an empty table would let a job overwrite what is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def tombstones(spark: SparkSession, schema: T.StructType, partitions: DataFrame) -> DataFrame:
    """One row per partition value with every non-partition column null."""
    cols = [F.col(f.name) if f.name in partitions.columns else F.lit(None).cast(f.dataType)
            .alias(f.name) for f in schema.fields]
    return partitions.select(*cols)


def overwrite_partitions(merged: DataFrame, path: str, partition_by: list[str],
                         stage_name: str, reads_destination: bool = True) -> None:
    """Replace the partitions of ``path`` that ``merged`` holds rows for.

    When ``merged`` was computed from ``path`` itself it is first written to
    a staging folder, which cuts that lineage so the overwrite never reads
    files it is replacing.  Rows are rebalanced by the partition columns, so
    a small partition is one file rather than one per task, and adaptive
    execution splits a partition holding a large share of the rows into
    several tasks of the advisory size.
    """
    spark = merged.sparkSession
    source = merged.hint("rebalance", *partition_by)
    if reads_destination:
        staging = work_path(spark, stage_name)
        source.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        source = spark.read.parquet(staging).select(*merged.columns)
    (source.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
