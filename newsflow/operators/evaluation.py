"""Evaluation pairs: a labelled corpus joined with each model's final summary.

Retried generations are resolved with ``max_by`` per (pair_id, model), which
combines on the map side, and only the columns a step needs are carried into
the join with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import whitespace_token_count
from newsflow.operators.common import distinct_copies, evaluate_once

MAX_TOKENS = 1024


def distinct_corpus(corpus: DataFrame, columns: tuple[str, ...] = ("pair_id", "article",
                                                                     "highlights")) -> DataFrame:
    """One row per ``pair_id``; repeated rows are identical copies."""
    return distinct_copies(corpus.select(*columns))


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Per (pair_id, model) the summary with the greatest ``generated_at``."""
    payload = F.struct("model_summary", "generated_at", "latency_ms")
    return (summaries.groupBy("pair_id", "model")
            .agg(F.max_by(payload, F.col("generated_at")).alias("_s"))
            .select("pair_id", "model", "_s.model_summary", "_s.generated_at", "_s.latency_ms"))


def eval_pairs(corpus: DataFrame, summaries: DataFrame,
               corpus_columns: tuple[str, ...] = ("pair_id", "highlights")) -> DataFrame:
    """(pair_id, model) present in both, with the latest summary and corpus columns."""
    return latest_summaries(summaries).join(distinct_corpus(corpus, corpus_columns), "pair_id")


def with_gate(corpus: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``n_tokens`` (whitespace tokens of the article) and ``gated_out``."""
    counted = evaluate_once(corpus.withColumn("n_tokens", whitespace_token_count("article")))
    return counted.withColumn("gated_out", F.col("n_tokens") > max_tokens)


def context_window_gate(corpus: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Distinct pairs whose article fits the window; longer ones are dropped."""
    return (with_gate(distinct_corpus(corpus), max_tokens)
            .filter(~F.col("gated_out"))
            .select("pair_id", "n_tokens", "article", "highlights"))


def gate_report(corpus: DataFrame, summaries: DataFrame,
                max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per model: pairs read, gated out, summarized, missing, over the limit
    yet summarized, and summed latency of ungated latest summaries.

    The corpus side is reduced to one flag per pair before the join; the
    per-model pair count is a cross join of two one-row-per-key aggregates.
    """
    gated = with_gate(corpus.select("pair_id", "article"), max_tokens).select(
        "pair_id", "gated_out").distinct()
    totals = gated.agg(F.count(F.lit(1)).alias("n_pairs"),
                       F.count_if("gated_out").alias("n_gated_out"))
    latest = latest_summaries(summaries)
    joined = latest.join(gated, "pair_id")
    per_model = joined.groupBy("model").agg(
        F.count_if(~F.col("gated_out") & F.col("model_summary").isNotNull()).alias("n_summarized"),
        F.count_if(F.col("gated_out")).alias("n_over_limit"),
        F.sum(F.when(~F.col("gated_out"), F.col("latency_ms"))).cast("bigint").alias("latency_ms"))
    models = latest.select("model").distinct()
    # totals is a global aggregate: exactly one row.
    return (models.join(per_model, "model", "left").crossJoin(F.broadcast(totals))
            .select("model", "n_pairs", "n_gated_out",
                    F.coalesce("n_summarized", F.lit(0)).alias("n_summarized"),
                    (F.col("n_pairs") - F.col("n_gated_out")
                     - F.coalesce("n_summarized", F.lit(0))).alias("n_missing"),
                    F.coalesce("n_over_limit", F.lit(0)).alias("n_over_limit"),
                    F.coalesce("latency_ms", F.lit(0)).cast("bigint").alias("latency_ms")))
