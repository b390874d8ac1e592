"""Read a folder of objects (a bucket prefix) as a table of (key, body).

``read_object_folder`` lists and reads files with Spark's ``binaryFile``
source, with no driver-side listing loop.  Like every Spark file source it
skips names starting with ``.`` or ``_``.  ``read_objects_by_key`` reads an
explicit list of keys on the executors through ``pyarrow.fs`` and so loses no
name, hidden or not.
"""

from __future__ import annotations

import os
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.session import resolved_root, ship_package

OBJECT_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()), T.StructField("body", T.BinaryType()),
    T.StructField("size", T.LongType()), T.StructField("status", T.StringType())])


LOCAL_RAW_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                     "fs.file.impl.disable.cache": "true"}


def read_object_folder(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every (non-hidden) object under ``root`` whose key starts with ``prefix``.

    The key is the path relative to ``root``; ``last_modified`` is the file's
    modification time.  The prefix is a plain string test on the key, as on a
    bucket, so ``2026-04`` selects a whole month.
    """
    root = resolved_root(spark, root).rstrip("/")
    base = (root if "://" in root else f"file:{root}") + "/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if base.startswith("file:"):
        # The checksumming local file system cannot open names holding ':';
        # the raw one can.
        reader = reader.options(**LOCAL_RAW_OPTIONS)
    files = reader.load(root)
    key = F.substr(F.col("path"), F.instr(F.col("path"), F.lit(base)) + F.lit(len(base)))
    return (files.select(key.alias("object_key"), F.col("content").alias("body"),
                         F.col("modificationTime").alias("last_modified"),
                         F.col("length").alias("size"))
            .filter(F.col("object_key").startswith(prefix)))


def read_objects_by_key(keys: DataFrame, root: str, key_col: str = "object_key") -> DataFrame:
    """Read each listed key under ``root`` on the executors.

    Returns (object_key, body, size, status).  ``status`` is 'ok', 'missing', or the error of an object
    that is there but cannot be read; none of them fails the task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        if "://" in root:
            filesystem, base = pafs.FileSystem.from_uri(root)
        else:
            filesystem, base = pafs.LocalFileSystem(), os.path.abspath(root)
        for pdf in batches:
            out = []
            for key in pdf[key_col]:
                try:
                    with filesystem.open_input_stream(f"{base.rstrip('/')}/{key}") as f:
                        data = f.read()
                    out.append((key, data, len(data), "ok"))
                except FileNotFoundError:
                    out.append((key, None, None, "missing"))
                except OSError as exc:
                    out.append((key, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["object_key", "body", "size", "status"])

    ship_package(keys.sparkSession)
    root = resolved_root(keys.sparkSession, root)
    return keys.select(F.col(key_col).alias(key_col)).mapInPandas(run, OBJECT_SCHEMA)
