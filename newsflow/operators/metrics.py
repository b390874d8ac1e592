"""Pair-level summary metrics: ROUGE-N, ROUGE-L, ROUGE-Lsum, METEOR, BERTScore.

Tokenization is a built-in regular expression, and every metric is computed
inside its pair's row, so no metric shuffles tokens.  Clipped n-gram counts,
the longest-common-subsequence programs and METEOR's alignment walk are
per-pair loops, and BERTScore's cosine matrix is dense linear algebra; they
run as Arrow-batched pandas UDFs over the token arrays and vectors Spark
already produced (a hash counter per pair is linear, where a nested
higher-order array expression is quadratic and interpreted).
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions import kernels
from newsflow.functions.stemmer import porter_stem
from newsflow.functions.text import SCORE_TOKEN_PATTERN, meteor_tokens, score_tokens
from newsflow.session import ship_package

PRF_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("p", "r", "f")])
METEOR_TYPE = T.StructType([T.StructField("meteor", T.DoubleType()),
                            T.StructField("matches", T.IntegerType()),
                            T.StructField("chunks", T.IntegerType())])

# Token vectors up to this many rows and numbers (128 MB of doubles) go to the
# Python workers as one broadcast lookup table; a larger table is joined to the
# exploded tokens instead.
MAX_LOOKUP_VECTORS = 1_000_000
MAX_LOOKUP_NUMBERS = 16_000_000


def with_score_tokens(pairs: DataFrame, pred: str = "model_summary",
                      ref: str = "highlights") -> DataFrame:
    """Add ``pred_tokens`` and ``ref_tokens``; null text is empty."""
    return (pairs.withColumn("pred_tokens", score_tokens(pred))
            .withColumn("ref_tokens", score_tokens(ref)))


ROUGE_N_TYPE = T.StructType([T.StructField(f"rouge{n}_{x}", T.DoubleType())
                             for n in (1, 2) for x in ("p", "r", "f")])


@F.pandas_udf(ROUGE_N_TYPE)
def _rouge_n_udf(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b in zip(pred, ref):
        a, b = list(a), list(b)
        rows.append(kernels.rouge_n(a, b, 1) + kernels.rouge_n(a, b, 2))
    return pd.DataFrame(rows, columns=[f.name for f in ROUGE_N_TYPE.fields])


def rouge_n(pairs: DataFrame) -> DataFrame:
    """ROUGE-1 and ROUGE-2 P/R/F per pair from clipped n-gram counts."""
    ship_package(pairs.sparkSession)
    out = with_score_tokens(pairs).withColumn(
        "_n", _rouge_n_udf(F.col("pred_tokens"), F.col("ref_tokens")))
    return out.select("pair_id", "model", "_n.*")


@F.pandas_udf(PRF_TYPE)
def _rouge_l_udf(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b in zip(pred, ref):
        a, b = list(a), list(b)
        rows.append(kernels.f_measure(kernels.lcs_length(a, b), len(a), len(b)))
    return pd.DataFrame(rows, columns=["p", "r", "f"])


def rouge_l(pairs: DataFrame) -> DataFrame:
    """ROUGE-L P/R/F per pair from the longest common token subsequence."""
    ship_package(pairs.sparkSession)
    out = with_score_tokens(pairs).withColumn(
        "_l", _rouge_l_udf(F.col("pred_tokens"), F.col("ref_tokens")))
    return out.select("pair_id", "model", F.col("_l.p").alias("rougeL_p"),
                      F.col("_l.r").alias("rougeL_r"), F.col("_l.f").alias("rougeL_f"))


def sentence_tokens(text: str | Column) -> Column:
    """Per newline-separated sentence, its ROUGE tokens (empty sentences kept)."""
    c = F.col(text) if isinstance(text, str) else text
    lines = F.split(F.lower(F.coalesce(c, F.lit(""))), "\n")
    return F.transform(lines, lambda s: F.regexp_extract_all(s, F.lit(SCORE_TOKEN_PATTERN), 0))


@F.pandas_udf(PRF_TYPE)
def _rouge_lsum_udf(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b in zip(pred, ref):
        rows.append(kernels.rouge_lsum([list(s) for s in a], [list(s) for s in b]))
    return pd.DataFrame(rows, columns=["p", "r", "f"])


def rouge_lsum(pairs: DataFrame, pred: str = "model_summary",
               ref: str = "highlights") -> DataFrame:
    """Summary-level ROUGE-L over newline-separated sentences."""
    ship_package(pairs.sparkSession)
    out = pairs.withColumn("_ls", _rouge_lsum_udf(sentence_tokens(pred), sentence_tokens(ref)))
    return out.select("pair_id", "model", F.col("_ls.p").alias("rougeLsum_p"),
                      F.col("_ls.r").alias("rougeLsum_r"), F.col("_ls.f").alias("rougeLsum_f"))


def _meteor_udf(use_stems: bool, synonyms: dict[str, set[str]] | None):
    @F.pandas_udf(METEOR_TYPE)
    def score(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
        stem = porter_stem if use_stems else None
        rows = [kernels.meteor_score(list(a), list(b), stemmer=stem, synonyms=synonyms)
                for a, b in zip(pred, ref)]
        return pd.DataFrame(rows, columns=["meteor", "matches", "chunks"])
    return score


def meteor(pairs: DataFrame, stems: bool = False,
           synonyms: dict[str, set[str]] | None = None, pred: str = "model_summary",
           ref: str = "highlights") -> DataFrame:
    """METEOR per pair: exact matches, then (optionally) Porter stems and a
    caller-supplied synonym table, with the fragmentation penalty."""
    ship_package(pairs.sparkSession)
    udf = _meteor_udf(stems, synonyms)
    out = pairs.withColumn("_m", udf(meteor_tokens(pred), meteor_tokens(ref)))
    return out.select("pair_id", "model", F.col("_m.meteor").alias("meteor"),
                      F.col("_m.matches").alias("matches"), F.col("_m.chunks").alias("chunks"))


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(token, vector as unit-length doubles); all-zero vectors stay zero."""
    v = F.transform("vector", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.when(norm > 0, F.transform(v, lambda x: x / norm)).otherwise(
        F.transform(v, lambda x: x * 0.0))
    return vectors.select("token", unit.alias("unit"))


BERT_TYPE = T.StructType([T.StructField("p", T.DoubleType()),
                          T.StructField("r", T.DoubleType())])


def broadcast_vector_lookup(vectors: DataFrame, max_rows: int = MAX_LOOKUP_VECTORS):
    """The unit vectors as a broadcast ``(key, tokens, matrix)`` when the table
    holds at most ``max_rows`` rows, else None.

    The row count and width are checked first, so only a table of proven size is
    gathered on the driver and shipped once to every executor.
    """
    import numpy as np
    units = unit_vectors(vectors)
    rows, width = units.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.max(F.size("unit")), F.lit(0))).first()
    if rows > max_rows or rows * width > MAX_LOOKUP_NUMBERS:
        return None
    table = units.toArrow()
    tokens = table.column("token").to_pylist()
    matrix = np.array(table.column("unit").to_pylist(), dtype=np.float64)
    key = uuid.uuid4().hex
    return units.sparkSession.sparkContext.broadcast((key, tokens, matrix))


def _bert_lookup_udf(lookup):
    @F.pandas_udf(BERT_TYPE)
    def score(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
        index, matrix = kernels.vector_lookup(lookup)
        rows = [kernels.greedy_cosine(list(a), list(b), index, matrix)
                for a, b in zip(pred, ref)]
        return pd.DataFrame(rows, columns=["p", "r"])
    return score


@F.pandas_udf(BERT_TYPE)
def _greedy_match(pred_vecs: pd.Series, ref_vecs: pd.Series) -> pd.DataFrame:
    """Per pair: mean best cosine of prediction tokens (P) and of reference
    tokens (R), from one matrix product of unit vectors."""
    import numpy as np
    rows = []
    for pv, rv in zip(pred_vecs, ref_vecs):
        if pv is None or rv is None or len(pv) == 0 or len(rv) == 0:
            rows.append((0.0, 0.0))
            continue
        sim = np.stack(list(pv)) @ np.stack(list(rv)).T
        rows.append((float(sim.max(axis=1).mean()), float(sim.max(axis=0).mean())))
    return pd.DataFrame(rows, columns=["p", "r"])


def _bert_f1(p: str = "bert_p", r: str = "bert_r") -> Column:
    return F.when(F.col(p) + F.col(r) != 0, 2 * F.col(p) * F.col(r) / (F.col(p) + F.col(r))
                  ).otherwise(F.lit(0.0))


def _bertscore_by_join(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """BERTScore for a vector table beyond the lookup bound: both sides'
    tokens are exploded with a side tag, joined to the vectors and gathered
    back per pair, whose cosine matrix is then one numpy product."""
    toks = with_score_tokens(pairs).select(
        "pair_id", "model",
        F.explode_outer(F.concat(
            F.transform("pred_tokens", lambda t: F.struct(F.lit("p").alias("side"),
                                                          t.alias("token"))),
            F.transform("ref_tokens", lambda t: F.struct(F.lit("r").alias("side"),
                                                         t.alias("token"))))).alias("_t"))
    with_vec = toks.select("pair_id", "model", "_t.side", "_t.token").join(
        unit_vectors(vectors), "token", "left")
    gathered = with_vec.groupBy("pair_id", "model").agg(
        F.collect_list(F.when(F.col("side") == "p", F.col("unit"))).alias("pv"),
        F.collect_list(F.when(F.col("side") == "r", F.col("unit"))).alias("rv"))
    matched = gathered.select("pair_id", "model", _greedy_match("pv", "rv").alias("_g"))
    return matched.select("pair_id", "model", F.col("_g.p").alias("bert_p"),
                          F.col("_g.r").alias("bert_r")).withColumn("bert_f1", _bert_f1())


def bertscore(pairs: DataFrame, vectors: DataFrame,
              max_lookup_rows: int = MAX_LOOKUP_VECTORS) -> DataFrame:
    """Greedy-matching BERTScore with static token vectors.

    Within the lookup bound the unit vectors travel to the Python workers as
    one broadcast table, and each pair's cosine matrix is built and reduced
    to P and R inside its own row: no token is exploded or shuffled.  A
    larger vector table is joined to the exploded tokens instead.
    """
    ship_package(pairs.sparkSession)
    lookup = broadcast_vector_lookup(vectors, max_lookup_rows)
    if lookup is None:
        return _bertscore_by_join(pairs, vectors)
    tok = with_score_tokens(pairs)
    scored = tok.select("pair_id", "model",
                        _bert_lookup_udf(lookup)("pred_tokens", "ref_tokens").alias("_g"))
    return scored.select("pair_id", "model", F.col("_g.p").alias("bert_p"),
                         F.col("_g.r").alias("bert_r")).withColumn("bert_f1", _bert_f1())


def encoded_bertscore(pairs: DataFrame, encodings: DataFrame, pred: str = "model_summary",
                      ref: str = "highlights") -> DataFrame:
    """Greedy-matching BERTScore with one stored vector per token of each text.

    ``encodings`` (``text_sha1``, ``vectors``) is joined by the texts' SHA-1; null is the empty
    text.  A text without vectors scores 0.
    """
    ship_package(pairs.sparkSession)
    unit = F.transform("vectors", lambda v: F.transform(v, lambda x: x / F.greatest(
        F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, y: a + y.cast("double") * y)), F.lit(1e-300))))
    known = encodings.select(F.col("text_sha1"), unit.alias("unit"))

    def side(name: str, key: str) -> DataFrame:
        return known.select(F.col("text_sha1").alias(key), F.col("unit").alias(name))

    keyed = pairs.select("pair_id", "model", F.sha1(F.coalesce(pred, F.lit(""))).alias("_p"),
                         F.sha1(F.coalesce(ref, F.lit(""))).alias("_r"))
    both = keyed.join(side("_pv", "_p"), "_p", "left").join(side("_rv", "_r"), "_r", "left")
    none = F.array().cast("array<array<double>>")
    scored = both.select("pair_id", "model", _greedy_match(
        F.coalesce("_pv", none), F.coalesce("_rv", none)).alias("_g"))
    return scored.select("pair_id", "model", F.col("_g.p").alias("bert_p"),
                         F.col("_g.r").alias("bert_r")).withColumn("bert_f1", _bert_f1())


def synonym_table(sets: DataFrame, max_sets: int = 200_000) -> dict[str, set[str]]:
    """Each word's synonyms.  The table is a dictionary of the language, which does not grow with
    the texts; its size is checked before it is gathered."""
    rows = sets.select("words").limit(max_sets + 1).collect()
    if len(rows) > max_sets:
        raise ValueError(f"more than {max_sets} synonym sets")
    found: dict[str, set[str]] = {}
    for (words,) in rows:
        for word in words:
            found.setdefault(word, set()).update(words)
    return found


ROUGE_F = ("rouge1", "rouge2", "rougeL")


@F.pandas_udf(T.StructType([T.StructField(m, T.DoubleType()) for m in ROUGE_F]))
def _rouge_f_udf(pred: pd.Series, ref: pd.Series) -> pd.DataFrame:
    rows = [(kernels.rouge_n(a, b, 1)[2], kernels.rouge_n(a, b, 2)[2],
             kernels.f_measure(kernels.lcs_length(a, b), len(a), len(b))[2])
            for a, b in ((list(a), list(b)) for a, b in zip(pred, ref))]
    return pd.DataFrame(rows, columns=ROUGE_F)


def rouge_f(pairs: DataFrame) -> DataFrame:
    """The F values of ROUGE-1, ROUGE-2 and ROUGE-L in one pass over the pairs."""
    ship_package(pairs.sparkSession)
    scored = with_score_tokens(pairs).select(
        "pair_id", "model", _rouge_f_udf("pred_tokens", "ref_tokens").alias("_s"))
    return scored.select("pair_id", "model", "_s.*")


PAIR_TYPE = T.StructType([T.StructField(c, T.DoubleType()) for c in
                          ("rouge1_f", "rouge2_f", "rougeL_f", "rougeLsum_f", "meteor")])


@F.pandas_udf(PAIR_TYPE)
def _pair_udf(pred: pd.Series, ref: pd.Series, pred_sents: pd.Series, ref_sents: pd.Series,
              pred_m: pd.Series, ref_m: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b, sa, sb, ma, mb in zip(pred, ref, pred_sents, ref_sents, pred_m, ref_m):
        a, b = list(a), list(b)
        rows.append((kernels.rouge_n(a, b, 1)[2], kernels.rouge_n(a, b, 2)[2],
                     kernels.f_measure(kernels.lcs_length(a, b), len(a), len(b))[2],
                     kernels.rouge_lsum([list(x) for x in sa], [list(x) for x in sb])[2],
                     kernels.meteor_score(list(ma), list(mb))[0]))
    return pd.DataFrame(rows, columns=[f.name for f in PAIR_TYPE.fields])


def pair_scores(pairs: DataFrame, vectors: DataFrame,
                max_lookup_rows: int = MAX_LOOKUP_VECTORS) -> DataFrame:
    """Every pair-level score in one row per (pair_id, model).

    All scores come from one Arrow-batched pass over the pair rows, BERTScore
    included when the vector table is within the lookup bound; beyond it,
    BERTScore's gathered vectors are joined on the pair key.
    """
    ship_package(pairs.sparkSession)
    lookup = broadcast_vector_lookup(vectors, max_lookup_rows)
    tok = with_score_tokens(pairs)
    columns = [
        "pair_id", "model", F.size("pred_tokens").cast("int").alias("pred_tokens"),
        F.size("ref_tokens").cast("int").alias("ref_tokens"),
        _pair_udf(F.col("pred_tokens"), F.col("ref_tokens"), sentence_tokens("model_summary"),
                  sentence_tokens("highlights"), meteor_tokens("model_summary"),
                  meteor_tokens("highlights")).alias("_s")]
    if lookup is not None:
        columns.append(_bert_lookup_udf(lookup)("pred_tokens", "ref_tokens").alias("_g"))
    scored = tok.select(*columns)
    token_scores = ["pair_id", "model", "pred_tokens", "ref_tokens", "_s.rouge1_f",
                    "_s.rouge2_f", "_s.rougeL_f", "_s.rougeLsum_f", "_s.meteor"]
    if lookup is not None:
        return scored.select(*token_scores, F.col("_g.p").alias("bert_p"),
                             F.col("_g.r").alias("bert_r")).withColumn("bert_f1", _bert_f1())
    bert = _bertscore_by_join(pairs, vectors)
    return scored.select(*token_scores).join(bert, ["pair_id", "model"], "left")


def contextual_bertscore(pairs: DataFrame, encoder, pred: str = "model_summary",
                         ref: str = "highlights") -> DataFrame:
    """BERTScore with a caller-supplied contextual encoder.

    ``encoder.encode(texts)`` returns, per text, a 2-d array of token vectors
    (one row per token, boundary tokens already removed).  Both sides of a
    pair are encoded in the same worker and reduced there to P, R and F1, so
    contextual vectors never cross a shuffle.  The encoder is loaded once per
    worker by the object itself.
    """
    import numpy as np

    schema = T.StructType([T.StructField("pair_id", T.StringType()),
                           T.StructField("model", T.StringType()),
                           T.StructField("bert_p", T.DoubleType()),
                           T.StructField("bert_r", T.DoubleType()),
                           T.StructField("bert_f1", T.DoubleType())])

    def unit(m):
        m = np.asarray(m, dtype=float)
        if m.size == 0:
            return m.reshape(0, 1)
        norms = np.linalg.norm(m, axis=1, keepdims=True)
        return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)

    def run(batches):
        for pdf in batches:
            preds = encoder.encode([t or "" for t in pdf["_pred"]])
            refs = encoder.encode([t or "" for t in pdf["_ref"]])
            rows = []
            for pid, model, a, b in zip(pdf["pair_id"], pdf["model"], preds, refs):
                a, b = unit(a), unit(b)
                if len(a) == 0 or len(b) == 0:
                    rows.append((pid, model, 0.0, 0.0, 0.0))
                    continue
                sim = a @ b.T
                p, r = float(sim.max(axis=1).mean()), float(sim.max(axis=0).mean())
                rows.append((pid, model, p, r, 2 * p * r / (p + r) if p + r != 0 else 0.0))
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    ship_package(pairs.sparkSession)
    return pairs.select("pair_id", "model", F.col(pred).alias("_pred"),
                        F.col(ref).alias("_ref")).mapInPandas(run, schema)
