"""Sets of files at exact keys that a run replaces as a whole or not at all.

Every file belongs to an owner, such as the article that it summarizes.  A run writes the files of
some owners into a folder of its own and lists them in a manifest; a single small file then commits
the run.  From that moment the files of the newest committed run count for each of its owners,
and older ones, also those under keys that the owner no longer has, do not.  Until then, and for ever
if the run fails, the earlier files stay in force.  Nothing is overwritten or removed.

    <root>/files/<run>/<key>          the files
    <root>/manifest/run=<run>/...     what each task wrote
    <root>/commits/<run>.parquet      the tasks that belong to a committed run

Writing goes through Spark's Python data sources: tasks write, and the driver commits once
when all have succeeded.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from newsflow.functions.keys import has_unsafe_segment
from newsflow.operators.common import latest_per_key
from newsflow.session import resolved_root, ship_package
from newsflow.sources.export import open_root
from newsflow.streaming.upsert import read_table_or_empty

FILES = "owner string, file_key string, body binary, unsafe boolean"
MANIFEST = ("owner string, file_key string, status string, error string, n_bytes bigint, task string, "
            "run string")
COMMITS = "run string, task string"


@dataclass
class TaskDone(WriterCommitMessage):
    task: str


class FileSetWriter(DataSourceWriter):
    """Writes the files and manifest of one run, and commits them."""

    def __init__(self, root: str, run: str):
        self.root, self.run = root, run

    def write(self, rows: Iterator[Row]) -> TaskDone:
        filesystem, base = open_root(self.root)
        task, made, listed = uuid.uuid4().hex, set(), []

        def create(folder: str) -> None:
            if folder not in made:
                filesystem.create_dir(folder, recursive=True)
                made.add(folder)

        for owner, key, body, unsafe in rows:
            status, error, size = "written", None, len(body or b"")
            if key is None:
                status = "no_files"
            elif unsafe:
                status, error, size = "unsafe_key", "key leaves the export root", 0
            else:
                # Renamed once complete, so that a task that is stopped leaves no torn file at the key.
                path, part = f"{base}/files/{self.run}/{key}", f"{base}/parts/{self.run}"
                try:
                    create(part)
                    create(path.rsplit("/", 1)[0])
                    with filesystem.open_output_stream(f"{part}/{task}") as out:
                        out.write(body or b"")
                    filesystem.move(f"{part}/{task}", path)
                except OSError as exc:
                    status, error, size = "failed", f"{type(exc).__name__}: {exc}", 0
            listed.append((owner, key, status, error, size, task))
        if listed:
            folder = f"{base}/manifest/run={self.run}"
            create(folder)
            names = MANIFEST.replace(" string", "").replace(" bigint", "").split(", ")[:6]
            kinds = [pa.int64() if name == "n_bytes" else pa.string() for name in names]
            table = pa.table([pa.array(c, k) for c, k in zip(zip(*listed), kinds)], names=names)
            pq.write_table(table, f"{folder}/{task}.parquet", filesystem=filesystem)
        return TaskDone(task)

    def commit(self, messages: list[TaskDone | None]) -> None:
        filesystem, base = open_root(self.root)
        filesystem.create_dir(f"{base}/commits", recursive=True)
        tasks = [m.task for m in messages if m]
        pq.write_table(pa.table({"run": pa.array([self.run] * len(tasks), pa.string()), "task": pa.array(tasks, pa.string())}),
                       f"{base}/commits/{self.run}.parquet", filesystem=filesystem)


class FileSetSource(DataSource):
    """The format ``file_set``: rows of owner, file_key, body and unsafe."""

    @classmethod
    def name(cls) -> str:
        return "file_set"

    def schema(self) -> str:
        return FILES

    def writer(self, schema, overwrite: bool) -> FileSetWriter:
        return FileSetWriter(self.options["root"], self.options["run"])


def _committed(spark: SparkSession, root: str) -> DataFrame:
    commits = read_table_or_empty(spark, f"{root}/commits", COMMITS)
    return read_table_or_empty(spark, f"{root}/manifest", MANIFEST).join(commits, ["run", "task"], "left_semi")


def replace_files(files: DataFrame, root: str, owner_column: str = "owner") -> DataFrame:
    """Replace all files of the owners in ``files`` by those listed there, in one step.

    ``files`` has a ``file_key`` and a ``body`` (text or bytes) beside the owner; a row with a null key
    only names an owner, which may be left without files.  Returns a row per file with its ``status``: written,
    unsafe_key (the key would leave the root) or failed with the ``error``.  One failed file does not stop
    the others; a failed run changes nothing.
    """
    spark = files.sparkSession
    ship_package(spark)
    spark.dataSource.register(FileSetSource)
    root = resolved_root(spark, root)
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # newer runs sort later
    (files.select(F.col(owner_column).alias("owner"), "file_key", F.col("body").cast("binary").alias("body"),
                  F.coalesce(has_unsafe_segment("file_key"), F.lit(False)).alias("unsafe"))
     .write.format("file_set").option("root", root).option("run", run).mode("append").save())
    return _committed(spark, root).where((F.col("run") == run) & F.col("file_key").isNotNull()).select(
        "file_key", "owner", "status", "error", "n_bytes")


def current_files(spark: SparkSession, root: str) -> DataFrame:
    """The files in force: ``file_key``, ``owner``, ``path`` and ``n_bytes``.

    Where two owners have the same key, the greater owner's file counts.
    """
    root = resolved_root(spark, root)
    listed = _committed(spark, root)
    newest = listed.groupBy("owner").agg(F.max("run").alias("run"))
    live = listed.join(newest, ["owner", "run"], "left_semi").where("status = 'written'")
    return latest_per_key(live.select("file_key", "owner", "run", "n_bytes"), ["file_key"], ["owner"]).select(
        "file_key", "owner", F.concat(F.lit(f"{root}/files/"), "run", F.lit("/"), "file_key").alias("path"), "n_bytes")
