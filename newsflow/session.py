"""Spark session settings and the shared work folder used by the jobs.

Jobs that materialize intermediate tables, keep streaming checkpoints or
export files put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting names shared storage (HDFS, S3, ...), so every
executor can reach what another one wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC wall clock, adaptive query
# execution (runtime broadcast decisions, partition coalescing, skew-join
# splitting) and Arrow for Python workers with bounded batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "newsflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one: a machine-local folder would not survive the loss
    of an executor, so without it this raises.  In local mode, where there is one
    machine, a new temporary folder serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="newsflow-work-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that materialize data")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared work folder, new for this run when ``unique``."""
    segments = [checkpoint_root(spark), "newsflow", *parts]
    if unique:
        segments.append(uuid.uuid4().hex)
    return "/".join(segments)


def resolved_root(spark: SparkSession, root: str) -> str:
    """An absolute path without a scheme as Spark reads it: on the default file system, which
    on a cluster is shared, not on the disk of the machine that runs a task."""
    if "://" in root:
        return root
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    if default.startswith("file:"):
        return os.path.abspath(root)
    return f"{default.rstrip('/')}/{root.lstrip('/')}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Pandas UDFs and ``mapInPandas`` functions refer to code in this package,
    which Python workers import by name.  The package is zipped into the
    shared work folder and added with ``addPyFile``, so executors that do not
    have it installed receive it with their next task.
    """
    import io
    import zipfile

    from pyarrow import fs as pafs

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = work_path(spark, "code") + "/newsflow.zip"
    if "://" in target:
        filesystem, path = pafs.FileSystem.from_uri(target)
    else:
        filesystem, path = pafs.LocalFileSystem(), os.path.abspath(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
