"""Corpus-level reductions of pair scores: means per model, a bootstrap
interval, and a paired comparison of two models."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import kernels
from newsflow.session import ship_package

METRIC_COLUMNS = {"rouge1": "rouge1_f", "rouge2": "rouge2_f", "rougeL": "rougeL_f",
                  "rougeLsum": "rougeLsum_f", "meteor": "meteor", "bert_f1": "bert_f1"}


def corpus_means(scores: DataFrame) -> DataFrame:
    """One row per model: pair count and plain means of every pair score."""
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("rouge1_f").alias("rouge1"), F.avg("rouge2_f").alias("rouge2"),
        F.avg("rougeL_f").alias("rougeL"), F.avg("rougeLsum_f").alias("rougeLsum"),
        F.avg("meteor").alias("meteor"), F.avg("bert_p").alias("bert_p"),
        F.avg("bert_r").alias("bert_r"), F.avg("bert_f1").alias("bert_f1"))


def _long(scores: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """(pair_id, model, metric, value): one row per pair and metric."""
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"),
                                           F.col(col).cast("double").alias("value"))
                                  for name, col in metrics.items()]))
    return scores.select("pair_id", "model", stacked.alias("_m")).select(
        "pair_id", "model", "_m.metric", "_m.value")


def bootstrap(scores: DataFrame, metrics: dict[str, str], resamples: int = 1000,
              seed: int = 42, confidence: float = 0.95) -> DataFrame:
    """Mean and a percentile bootstrap interval per (model, metric).

    A Poisson(1) bootstrap: each pair gets, in every resample, a weight drawn
    from a hash of (seed, resample, pair, model), so the draws do not depend on
    partitioning and a fixed seed repeats.  Weights are drawn and applied inside
    the task that holds the pair; only its weighted sums leave it, one row per
    model and resample.
    """
    names = list(metrics)
    values = [f"_v{i}" for i in range(len(names))]
    wide = scores.select("model", F.xxhash64(F.lit(seed), "pair_id", "model").alias("_key"),
                         *[F.coalesce(F.col(metrics[n]).cast("double"), F.lit(0.0)).alias(v)
                           for n, v in zip(names, values)])

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for model, own in batch.groupby("model", dropna=False):
                found = kernels.resampled_sums(own["_key"].to_numpy(), own[values].to_numpy(), resamples)
                sums[model] = sums[model] + found if model in sums else found
        for model, found in sums.items():
            out = pd.DataFrame(found, columns=["n", *values])
            out.insert(0, "b", range(resamples))
            out.insert(0, "model", model)
            yield out

    ship_package(scores.sparkSession)
    columns = ", ".join(f"{c} double" for c in ["n", *values])
    sums = (wide.mapInPandas(partial_sums, f"model string, b int, {columns}")
            .groupBy("model", "b").agg(*[F.sum(c).alias(c) for c in ["n", *values]]))
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), (F.col(v) / F.col("n")).alias("boot_mean"))
        for n, v in zip(names, values)])).alias("_m")
    means = (sums.filter(F.col("n") > 0).select("model", per_metric)
             .select("model", "_m.metric", "_m.boot_mean"))
    lo = (1 - confidence) / 2
    interval = means.groupBy("model", "metric").agg(
        F.percentile("boot_mean", F.array(F.lit(lo), F.lit(0.5), F.lit(1 - lo))).alias("_q"))
    exact = _long(scores, metrics).groupBy("model", "metric").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("value").alias("mean"))
    return exact.join(interval, ["model", "metric"]).select(
        "model", "metric", "n_pairs", "mean", F.col("_q")[0].alias("low"),
        F.col("_q")[1].alias("mid"), F.col("_q")[2].alias("high"))


def paired_comparison(scores: DataFrame, model_a: str, model_b: str,
                      metrics: dict[str, str] = METRIC_COLUMNS) -> DataFrame:
    """Per metric over pairs both models scored: means, difference, wins, ties.

    The two models' rows of a pair meet in one wide row per pair (one shuffled
    row per pair, not one per pair and metric), which is then unstacked by
    metric for the final, small aggregation.
    """
    names = list(metrics)
    is_a, is_b = F.col("model") == model_a, F.col("model") == model_b
    per_pair = (scores.filter(F.col("model").isin(model_a, model_b))
                .groupBy("pair_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     *[F.max(F.when(is_a, F.col(metrics[n]).cast("double"))).alias(f"_a{i}")
                       for i, n in enumerate(names)],
                     *[F.max(F.when(is_b, F.col(metrics[n]).cast("double"))).alias(f"_b{i}")
                       for i, n in enumerate(names)])
                .filter(F.col("_n") == 2))
    unstacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"_a{i}").alias("a"), F.col(f"_b{i}").alias("b"))
        for i, n in enumerate(names)])).alias("_m")
    side = per_pair.select(unstacked).select("_m.metric", "_m.a", "_m.b")
    ra, rb = F.round("a", 6), F.round("b", 6)
    return (side.groupBy("metric")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("a").alias("mean_a"),
                 F.avg("b").alias("mean_b"),
                 F.count_if(rb > ra).alias("b_wins"), F.count_if(rb < ra).alias("a_wins"),
                 F.count_if(rb == ra).alias("ties"))
            .select("metric", "n_pairs", "mean_a", "mean_b",
                    (F.col("mean_b") - F.col("mean_a")).alias("mean_diff"),
                    "b_wins", "a_wins", "ties"))
