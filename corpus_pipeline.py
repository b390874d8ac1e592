"""Prepare documents for language-model training, stage by stage.

Each stage reads the documents that its predecessor kept and returns the ones it
keeps, with the same columns; the last returns pieces of packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import decontamination, language, packing, personal_data, simhash
from newsflow.llm.common import materialize
from newsflow.session import work_path


# Benchmark items with fewer words, such as a name, occur in many documents by themselves.
LEAST_ITEM_WORDS = 8


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` written out with a ``row_key`` of its own for each row, as ids can be null or shared."""
    return materialize(spark, docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed_documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter."""
    return language.keep_identified(spark, docs, language.fit(spark, docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one that is stored first."""
    keyed = _keyed(spark, docs)
    found = simhash.near_duplicates(spark, keyed, id_column="row_key")
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(copies, "row_key", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item of eight words or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = _keyed(spark, docs)
    found = decontamination.overlaps(spark, keyed, benchmark, id_column="row_key")
    leaks = found.where(F.col("item_words") >= LEAST_ITEM_WORDS).select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; no document is dropped."""
    clean = personal_data.redact(spark, docs, personal_data.fit(spark, docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens, with their token ids."""
    return packing.pack(spark, docs, packing.read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark overlap", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing and rereading each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
