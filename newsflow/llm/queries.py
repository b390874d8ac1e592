"""Corpus queries over a folder of tables, each a thin call of its operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import (chat, decontamination, language, likelihood, main_text, neighbours,
                          packing, personal_data, quality, simhash, warc, whitening)
from newsflow.llm.common import materialize, remainder_of_id
from newsflow.session import work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack(spark, _table(spark, tables_dir, "documents"), packing.read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word SimHash fingerprints are 4 or fewer bits apart."""
    found = simhash.near_duplicates(spark, _table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to a content-addressed archive and read its records back."""
    folder = work_path(spark, "llm", "archive")
    warc.write_archive(spark, _table(spark, tables_dir, "pages"), folder)
    return warc.read_records(spark, folder).drop("url")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the extent of the overlap."""
    return decontamination.overlaps(spark, _table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 4) == 2
    languages = language.fit(spark, docs.where(~held_out))
    return language.identify(spark, docs, languages).select("doc_id", held_out.alias("held_out"),
                                                            "lang_pred", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the fixed rules find,
    and all spans as ``kind:start:end``."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find(spark, docs, personal_data.fit(spark, docs))
    listed = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    return found.withColumn("base", F.expr("filter(spans, s -> not s.added)")).select(
        "doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
                    for kind in personal_data.KINDS],
        F.sha2(F.array_join(F.expr(listed.format("base")), ","), 256).alias("base_sha256"),
        F.array_join(F.expr(listed.format("spans")), ",").alias("spans"))


def document_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a frequency model and a recurrent model,
    both learned from six sevenths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = remainder_of_id(F.col("doc_id"), 7) == 2
    train = docs.where(~held_out)
    counts = materialize(spark, likelihood.word_counts(spark, train), "word_counts")
    scored = likelihood.score(spark, docs, counts, likelihood.fit(spark, train, counts))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of the conversations with its recovered role in canonical form."""
    return chat.format_turns(spark, _table(spark, tables_dir, "conversations"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = main_text.extract(spark, _table(spark, tables_dir, "pages"), main_text.fit())
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.search(spark, vectors, vectors.where("vec_id % 100 = 0"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight strongest directions of the table, with variance one.

    ``deviation`` is null where it does not fit 64 bits, which takes millions of rows."""
    found = whitening.whiten(spark, _table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple counts of every document, and whether it is neither poor nor unlike its source."""
    judged = quality.judge(spark, _table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")
