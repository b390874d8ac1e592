"""Write one file per row at an exact relative key under an export root.

Spark's writers choose their own file names, so exact keys are written by a
``mapInPandas`` task per partition through ``pyarrow.fs`` (local disk, HDFS,
S3, ... by URI).  Each row reports ``written``, ``unsafe_key`` (the key would
leave the root) or ``failed`` with the file system's error; one failure never stops
the rest.  Rewriting a file with the same bytes is harmless, so a retried task is
idempotent.
"""

from __future__ import annotations

import os
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.keys import has_unsafe_segment
from newsflow.session import resolved_root, ship_package

RESULT_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
])


def open_root(root: str):
    """The file system of ``root`` and the path on it."""
    from pyarrow import fs as pafs
    if "://" in root:
        filesystem, base = pafs.FileSystem.from_uri(root)
        return filesystem, base.rstrip("/")
    return pafs.LocalFileSystem(), os.path.abspath(root).rstrip("/")


def write_files(df: DataFrame, root: str, key_col: str = "file_key",
                body_col: str = "body") -> DataFrame:
    """Write ``body`` (text as UTF-8, or bytes) at ``root/key`` for every row.

    Returns one status row per input row.  Unsafe keys are reported, never
    written.
    """
    checked = df.select(F.col(key_col).alias("file_key"), F.col(body_col).alias("body"),
                        has_unsafe_segment(F.col(key_col)).alias("unsafe"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_root(root)
        made: set[str] = set()
        for pdf in batches:
            out = []
            for key, body, unsafe in zip(pdf["file_key"], pdf["body"], pdf["unsafe"]):
                if unsafe or key is None:
                    out.append((key, "unsafe_key", "key leaves the export root", 0))
                    continue
                data = body.encode("utf-8") if isinstance(body, str) else bytes(body or b"")
                path = f"{base}/{key}"
                try:
                    parent = path.rsplit("/", 1)[0]
                    if parent not in made:
                        filesystem.create_dir(parent, recursive=True)
                        made.add(parent)
                    with filesystem.open_output_stream(path) as f:
                        f.write(data)
                    out.append((key, "written", None, len(data)))
                except Exception as exc:
                    out.append((key, "failed", f"{type(exc).__name__}: {exc}", 0))
            yield pd.DataFrame(out, columns=["file_key", "status", "error", "n_bytes"])

    ship_package(df.sparkSession)
    root = resolved_root(df.sparkSession, root)
    return checked.mapInPandas(run, RESULT_SCHEMA)


def json_value_text(c) -> F.Column:
    """A value rendered as JSON text (strings quoted and escaped, null as null),
    non-ASCII characters kept raw."""
    j = F.to_json(F.array(c))
    return F.substr(j, F.lit(2), F.length(j) - 2)


def staged_json_body(title, description, published_at, topic, content) -> F.Column:
    """The staged object's bytes as text: the five fields in order, indented by
    four spaces, non-ASCII written as escapes (as Python's ``json.dumps`` with
    ``indent=4`` writes them).  Rendered in an Arrow-batched Python worker."""
    import json

    @F.pandas_udf("string")
    def render(t: pd.Series, d: pd.Series, p: pd.Series, tp: pd.Series,
               c: pd.Series) -> pd.Series:
        def val(x):
            return None if x is None or (isinstance(x, float) and x != x) else x
        return pd.Series([
            json.dumps({"title": val(a), "description": val(b), "publishedAt": val(e),
                        "topic": val(f), "content": val(g)}, indent=4)
            for a, b, e, f, g in zip(t, d, p, tp, c)])

    return render(title, description, published_at, topic, content)
