"""Evaluation results as headered UTF-8 CSV, one folder per model.

Fields are quoted with ``"`` where needed and inner quotes are doubled; an
empty string is written as ``""`` and null as an empty unquoted field, and no
white space is trimmed, so multi-line text, ``NA``, empty and null values all
read back unchanged.  Each model's folder is written by many tasks in
parallel (one part file each) instead of funnelling a model through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_COLUMNS = ["pair_id", "article", "highlights", "model_summary"]
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The CSV reader maps a quoted empty field to ``emptyValue`` and an unquoted
# one to null; a marker that never occurs in text tells the two apart.
EMPTY_MARK = "\u0000empty\u0000"
READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", emptyValue=EMPTY_MARK, mode="FAILFAST")


def write_results_csv(results: DataFrame, path: str, model_col: str = "model") -> None:
    """Overwrite ``path/model=<name>/part-*.csv`` for every model in ``results``; other models'
    results stay."""
    (results.select(*RESULT_COLUMNS, model_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .partitionBy(model_col).csv(path))


def read_results_csv(spark: SparkSession, path: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Read results back (the model from the folder name), optionally a subset of columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RESULT_COLUMNS]
                          + [T.StructField("model", T.StringType())])
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    restored = [F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                for c in RESULT_COLUMNS] + ["model"]
    return df.select(*restored).select(*(columns or RESULT_COLUMNS + ["model"]))


def read_csv_table(spark: SparkSession, path: str,
                   columns: list[str] | None = None) -> DataFrame:
    """A headered UTF-8 CSV (such as a labelled evaluation corpus) as text
    columns, quoted multi-line fields included, optionally a column subset.

    A file is read by one task, since a quoted field may hold line breaks; write large tables as many
    files.  Columns are read as strings without schema inference, so no value is
    reinterpreted; quoted empty fields stay empty and unquoted ones are null.
    """
    df = spark.read.options(**READ_OPTIONS).csv(path)
    restored = [F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                for c in df.columns]
    out = df.select(*restored)
    return out.select(*columns) if columns else out
