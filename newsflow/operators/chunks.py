"""Token counts and overlapping token windows.

The stand-in tokenizer splits on whitespace, so both counting and chunking
are built-in array expressions: a row's windows are built as an array of
structs and exploded once, so the token array is never copied per chunk.
The subword (BPE) variant runs the tokenizer in an Arrow-batched Python
worker, loaded once per worker.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import chunk_count, whitespace_token_count, whitespace_tokens
from newsflow.operators.common import evaluate_once
from newsflow.session import ship_package

WINDOW = 1024
OVERLAP = 100


def check_window(window: int, overlap: int) -> int:
    """The stride of a window/overlap pair; the overlap must be below the window."""
    if not (0 <= overlap < window):
        raise ValueError(f"need 0 <= overlap < window, got window={window}, overlap={overlap}")
    return window - overlap


def token_chunks(df: DataFrame, text: str, window: int = WINDOW, overlap: int = OVERLAP,
                 drop_redundant_tail: bool = False) -> DataFrame:
    """One row per window of ``text``: ``chunk_no`` (from 1), ``n_chunks``,
    ``token_start`` (0-based), ``n_tokens`` (tokens in the window) and
    ``chunk_text``.  Texts of at most ``window`` tokens pass through verbatim;
    longer ones are cut every ``window - overlap`` tokens and re-joined with
    single spaces.  Other columns of ``df`` are kept.
    """
    stride = check_window(window, overlap)
    tokens = F.col("_tokens")
    n = F.size(tokens)
    starts = F.when(n <= window, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), n - 1, F.lit(stride)))
    if drop_redundant_tail:
        starts = F.filter(starts, lambda s: (s == 0) | (s + window - stride < n))

    def make(s: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).cast("int").alias("chunk_no"),
            s.cast("int").alias("token_start"),
            F.least(F.lit(window), n - s).cast("int").alias("n_tokens"),
            F.when(n <= window, F.col(text))
            .otherwise(F.array_join(F.slice(tokens, s + 1, window), " ")).alias("chunk_text"))

    keep = [c for c in df.columns]
    out = (df.withColumn("_tokens", whitespace_tokens(text))
           .withColumn("_chunks", F.transform(starts, make))
           .withColumn("n_chunks", F.size("_chunks").cast("int")))
    # explode_outer: the array is never empty, and unlike explode it adds no
    # inferred non-empty filter that would repeat the tokenization below it.
    return out.select(*keep, "n_chunks", F.explode_outer("_chunks").alias("_c")).select(
        *keep, "_c.chunk_no", "n_chunks", "_c.token_start", "_c.n_tokens", "_c.chunk_text")


def n_chunks_of(n_tokens: Column, window: int = WINDOW, overlap: int = OVERLAP) -> Column:
    check_window(window, overlap)
    return chunk_count(n_tokens, window, overlap)


def redundant_tail(n_tokens: Column, window: int = WINDOW, overlap: int = OVERLAP) -> Column:
    """True when the last window starts inside the previous one's overlap."""
    stride = check_window(window, overlap)
    tail = n_tokens % stride
    return (n_tokens > window) & (tail >= 1) & (tail <= overlap)


def token_length_histogram(df: DataFrame, text: str, width: int = 256,
                           window: int = WINDOW, overlap: int = OVERLAP,
                           key: str = "article_id") -> DataFrame:
    """Articles, tokens and windows per token-length bucket; null text is its own bucket.
    Copies of a ``key`` count once; they are removed after counting, without their text."""
    n = whitespace_token_count(text)
    present = F.col(text).isNotNull()
    return (evaluate_once(df.select(key, F.when(present, n).alias("_n"))).distinct()
            .groupBy(F.when(F.col("_n").isNotNull(),
                            (F.floor(F.col("_n") / width) * width).cast("int"))
                     .alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_tokens"),
                 F.coalesce(F.sum(F.when(F.col("_n").isNotNull(),
                                         chunk_count(F.col("_n"), window, overlap))),
                            F.lit(0)).cast("bigint").alias("n_chunks")))


def approx_length_quantiles(df: DataFrame, text: str, by: str,
                            accuracy: int = 10_000, key: str = "article_id") -> DataFrame:
    """Exact counts and approximate 0.5/0.9/0.99 token-length quantiles per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so its memory does not grow with the group.
    """
    counted = evaluate_once(df.filter(F.col(text).isNotNull())
                            .select(key, by, whitespace_token_count(text).alias("_n"))).distinct()
    q = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy)
    return (counted.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_articles"), q.alias("_q"))
            .select(by, "n_articles", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def bpe_token_count(df: DataFrame, text: str, tokenizer, out: str = "n_tokens") -> DataFrame:
    """Subword length of ``text`` including the tokenizer's boundary tokens.

    An iterator pandas UDF: Arrow batches go to the worker, which encodes a
    few texts at once with the tokenizer loaded once per worker.
    """
    @F.pandas_udf("int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield pd.Series([len(ids) + tokenizer.n_special for ids in tokenizer.encode_each(s)], dtype="int32")

    ship_package(df.sparkSession)
    return df.withColumn(out, F.when(F.col(text).isNotNull(), count(F.col(text))))


def bpe_token_chunks(df: DataFrame, text: str, tokenizer, key_cols: list[str],
                     window: int = WINDOW, overlap: int = OVERLAP) -> DataFrame:
    """Windows over subword positions, boundary tokens included, decoded to text.

    Positions 0 and n+1 hold the boundary tokens; a window covering them
    counts them but decodes only real tokens.  A text whose whole sequence fits
    in one window passes through unchanged.  Runs as one ``mapInPandas`` that
    encodes, slices and decodes, so token ids never leave the worker.
    """
    from pyspark.sql import types as T

    stride = check_window(window, overlap)
    key_fields = [df.schema[c] for c in key_cols]
    schema = T.StructType(key_fields + [
        T.StructField("chunk_no", T.IntegerType()), T.StructField("n_chunks", T.IntegerType()),
        T.StructField("token_start", T.IntegerType()), T.StructField("n_tokens", T.IntegerType()),
        T.StructField("seq_tokens", T.IntegerType()), T.StructField("chunk_text", T.StringType())])
    lead = 1 if tokenizer.n_special else 0

    def run(batches):
        for pdf in batches:
            rows = []
            for r, (t, seq) in enumerate(zip(pdf[text], tokenizer.encode_each(pdf[text]))):
                key = [pdf[c].iat[r] for c in key_cols]
                total = len(seq) + tokenizer.n_special
                if total <= window:
                    rows.append(key + [1, 1, 0, total, total, t])
                    continue
                starts = list(range(0, total, stride))
                for i, s in enumerate(starts):
                    e = min(s + window, total)
                    real = seq[max(s - lead, 0):max(min(e - lead, len(seq)), 0)]
                    rows.append(key + [i + 1, len(starts), s, e - s, total,
                                       tokenizer.decode(real)])
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    ship_package(df.sparkSession)
    return df.select(*key_cols, text).mapInPandas(run, schema)
