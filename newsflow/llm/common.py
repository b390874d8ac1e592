"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsflow.session import ship_package, work_path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only the tasks it was running.
    """
    path = work_path(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package shipped to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def remainder_of_id(id_column: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; null ids give 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % divisor, F.lit(0))

