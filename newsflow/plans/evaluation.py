"""Summarizer evaluation: the context-window gate, batch inference, the
results table, pair-level metrics and corpus-level reports.

Query functions take a Spark session and a folder of tables.  Jobs that call a
model or write files (``summarize_eval_corpus``, ``run_*``) materialize their
results once under the session's shared work folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.summarizers import LeadSummarizer
from newsflow.operators import evaluation as V
from newsflow.operators import metrics as M
from newsflow.operators import scores as S
from newsflow.operators.summarize import materialize, summarize, summary_status
from newsflow.session import work_path
from newsflow.sources.csv_results import read_results_csv, write_results_csv
from newsflow.functions.text import METEOR_TOKEN_PATTERN, TOKEN_PATTERN
from newsflow.sources.tables import read_table

MODEL_A = "summ_small_v1"
MODEL_B = "summ_large_v2"
TOKENIZER_BACKEND = "whitespace"
ENCODER_BACKEND = "static_token_vectors"


def _pairs(spark: SparkSession, tables_dir: str,
           corpus_columns: tuple[str, ...] = ("pair_id", "highlights")) -> DataFrame:
    return V.eval_pairs(read_table(spark, tables_dir, "eval_corpus"),
                        read_table(spark, tables_dir, "eval_summaries"), corpus_columns)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "token_vectors")


# ---------------------------------------------------------------- gate and results

def context_window_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation pairs whose article fits the 1024-token window."""
    return V.context_window_gate(read_table(spark, tables_dir, "eval_corpus"))


def build_eval_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair with each model's final summary: the table scoring reads."""
    pairs = _pairs(spark, tables_dir, ("pair_id", "article", "highlights"))
    return pairs.select("pair_id", "model", "article", "highlights", "model_summary",
                        "generated_at")


def eval_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: pairs read, gated out, summarized, missing, with latency."""
    return V.gate_report(read_table(spark, tables_dir, "eval_corpus"),
                         read_table(spark, tables_dir, "eval_summaries"))


def export_eval_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results written as headered CSV per model, returned as read back."""
    results = build_eval_results(spark, tables_dir).drop("generated_at")
    path = work_path(spark, "eval_results_csv")
    write_results_csv(results, path)
    return read_results_csv(spark, path).select("pair_id", "model", "article", "highlights",
                                                "model_summary")


# ---------------------------------------------------------------- inference

def batch_summarize(spark: SparkSession, tables_dir: str, summarizer=None) -> DataFrame:
    """Every distinct evaluation article sent once to the summarizer; the
    results are written before they are returned."""
    summarizer = summarizer or LeadSummarizer()
    corpus = V.distinct_corpus(read_table(spark, tables_dir, "eval_corpus"),
                               ("pair_id", "article"))
    out = summarize(corpus, "article", summarizer)
    done = materialize(summary_status(out), work_path(spark, "batch_summaries"))
    return done.select("pair_id", "status", "summary", "error")


def summarize_eval_corpus(spark: SparkSession, tables_dir: str, summarizer=None,
                          results_root: str | None = None) -> DataFrame:
    """The inference job: gate, summarize (failing on any unusable reply) and
    write the results table for the model, replacing an earlier run."""
    summarizer = summarizer or LeadSummarizer(name="lead")
    root = results_root or work_path(spark, "eval_results")
    run = run_summarize_eval_corpus(read_table(spark, tables_dir, "eval_corpus"), summarizer,
                                    root)
    return run["results"]


def run_summarize_eval_corpus(corpus: DataFrame, summarizer, results_root: str,
                              max_tokens: int = V.MAX_TOKENS,
                              partitions: int | None = None) -> dict:
    """Gate the corpus, summarize what passes and write ``results_root/model=<name>``.

    Returns the results table, counts of summarized and rejected articles,
    the elapsed seconds and the number of model invocations, retried tasks included.
    """
    spark = corpus.sparkSession
    started = time.monotonic()
    sent = spark.sparkContext.accumulator(0)
    gated = V.with_gate(V.distinct_corpus(corpus), max_tokens)
    passing = gated.filter(~F.col("gated_out")).select("pair_id", "article", "highlights")
    out = summarize(passing, "article", summarizer, on_error="raise",
                    partitions=partitions, sent=sent)
    results = out.select("pair_id", F.lit(summarizer.name).alias("model"), "article",
                         "highlights", F.col("summary").alias("model_summary"))
    target = f"{results_root}/model={summarizer.name}"
    results.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target).select("pair_id", F.lit(summarizer.name).alias("model"),
                                                "article", "highlights", "model_summary")
    n_summarized = written.count()
    n_rejected = gated.filter("gated_out").count()
    return {"results": written, "n_summarized": n_summarized, "n_rejected": n_rejected,
            "invocations": sent.value, "elapsed_s": time.monotonic() - started}


# ---------------------------------------------------------------- metrics

def rouge_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROUGE-1 and ROUGE-2 precision, recall and F per pair and model."""
    return M.rouge_n(_pairs(spark, tables_dir))


def rouge_l(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROUGE-L precision, recall and F per pair and model."""
    return M.rouge_l(_pairs(spark, tables_dir))


def rouge_lsum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary-level ROUGE-L per pair and model."""
    return M.rouge_lsum(_pairs(spark, tables_dir))


def meteor_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """METEOR with exact word matches per pair and model."""
    return M.meteor(_pairs(spark, tables_dir))


def meteor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """METEOR with exact, then Porter-stem, then synonym matches per pair and model."""
    synonyms = M.synonym_table(read_table(spark, tables_dir, "synonym_sets"))
    return M.meteor(_pairs(spark, tables_dir), stems=True, synonyms=synonyms)


def bertscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BERTScore P, R and F1 per pair and model with static token vectors."""
    return M.bertscore(_pairs(spark, tables_dir), _vectors(spark, tables_dir))


def bertscore_contextual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BERTScore per pair and model with stored vectors of a contextual encoder."""
    return M.encoded_bertscore(_pairs(spark, tables_dir),
                               read_table(spark, tables_dir, "text_encodings"))


def lead_baseline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each summarizer against the first three sentences of the article, by ROUGE F on the pairs
    that fit the context window."""
    corpus = V.distinct_corpus(read_table(spark, tables_dir, "eval_corpus"))
    fitting = V.with_gate(corpus, V.MAX_TOKENS).filter(~F.col("gated_out"))
    lead = F.regexp_extract("article", r"(?sU)^(?:.*?[.!?](?=\s|\z)){3}", 0)
    leads = fitting.select("pair_id", "highlights", F.when(lead != "", lead).otherwise(
        F.coalesce("article", F.lit(""))).alias("model_summary"), F.lit("").alias("model"))
    summaries = read_table(spark, tables_dir, "eval_summaries")
    pairs = V.latest_summaries(summaries).select("pair_id", "model", "model_summary").join(
        fitting.select("pair_id", "highlights"), "pair_id")
    scored = M.rouge_f(pairs.unionByName(leads))
    own = scored.filter("model <> ''")
    base = scored.filter("model = ''").select("pair_id", *[F.col(m).alias(f"lead_{m}") for m in M.ROUGE_F])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("own"),
                                        F.col(f"lead_{m}").alias("lead")) for m in M.ROUGE_F])).alias("s")
    won = F.round("own", 6) - F.round("lead", 6)
    totals = (own.join(base, "pair_id").select("model", each).select("model", "s.*")
              .groupBy("model", "metric")
              .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("own").alias("mean_model"),
                   F.avg("lead").alias("mean_lead"), F.count_if(won > 0).alias("model_wins"),
                   F.count_if(won < 0).alias("lead_wins"), F.count_if(won == 0).alias("ties")))
    rows = summaries.select("model").distinct().select(
        "model", F.explode(F.array(*[F.lit(m) for m in M.ROUGE_F])).alias("metric"))
    counts = ["n_pairs", "model_wins", "lead_wins", "ties"]
    return (rows.join(totals, ["model", "metric"], "left").fillna(0, counts)
            .select("model", "metric", "n_pairs", "mean_model", "mean_lead", *counts[1:]))


def pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair-level score in one row per pair and model."""
    return M.pair_scores(_pairs(spark, tables_dir), _vectors(spark, tables_dir))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: pair count and the mean of every pair-level score."""
    return S.corpus_means(pair_scores(spark, tables_dir))


def rouge_bootstrap(spark: SparkSession, tables_dir: str, resamples: int = 1000,
                    seed: int = 42) -> DataFrame:
    """Mean ROUGE F per model with a seeded 95% bootstrap interval."""
    scores = M.rouge_f(_pairs(spark, tables_dir))
    return S.bootstrap(scores, {m: m for m in M.ROUGE_F}, resamples, seed)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired comparison of the two summarizers metric by metric."""
    return S.paired_comparison(pair_scores(spark, tables_dir), MODEL_A, MODEL_B)


def evaluate_summarizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate the corpus, score each model's saved summaries and report means."""
    corpus = read_table(spark, tables_dir, "eval_corpus")
    summaries = read_table(spark, tables_dir, "eval_summaries")
    root = work_path(spark, "evaluation")
    return run_evaluation(corpus, summaries, _vectors(spark, tables_dir), root)["model_scores"]


def run_evaluation(corpus: DataFrame, summaries: DataFrame, vectors: DataFrame,
                   out_root: str, max_tokens: int = V.MAX_TOKENS) -> dict[str, DataFrame]:
    """The evaluation job: score saved summaries of ungated pairs, write the
    pair table and the per-model table (with the backends named)."""
    spark = corpus.sparkSession
    gated = V.with_gate(corpus.select("pair_id", "article", "highlights"), max_tokens).select(
        "pair_id", "highlights", "gated_out").distinct()
    n_rejected = gated.agg(F.count_if("gated_out").alias("n_rejected"))
    latest = V.latest_summaries(summaries)
    pairs = latest.join(gated.filter(~F.col("gated_out")).drop("gated_out"), "pair_id")
    pair_table = materialize(M.pair_scores(pairs, vectors), f"{out_root}/pair_scores")
    means = S.corpus_means(pair_table).withColumnRenamed("n_pairs", "n_scored")
    models = latest.select("model").distinct()
    # n_rejected is a global aggregate: exactly one row.
    model_scores = (models.join(means, "model", "left")
                    .crossJoin(F.broadcast(n_rejected))
                    .select("model", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
                            "n_rejected", "rouge1", "rouge2", "rougeL", "rougeLsum", "meteor",
                            "bert_p", "bert_r", "bert_f1"))
    report = (model_scores.withColumn("tokenizer", F.lit(TOKENIZER_BACKEND))
              .withColumn("encoder", F.lit(ENCODER_BACKEND)))
    report.write.mode("overwrite").parquet(f"{out_root}/model_scores")
    written = spark.read.parquet(f"{out_root}/model_scores")
    return {"pair_scores": pair_table, "model_scores": written.drop("tokenizer", "encoder"),
            "report": written}


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables registered as views under their own names.

_WS = TOKEN_PATTERN
_METEOR_RE = METEOR_TOKEN_PATTERN

_PAIRS_SQL = r"""
corpus AS (SELECT DISTINCT ON (pair_id) pair_id, article, highlights FROM eval_corpus),
latest AS (
  SELECT * FROM eval_summaries
  QUALIFY row_number() OVER (PARTITION BY pair_id, model ORDER BY generated_at DESC) = 1),
pairs AS (
  SELECT l.pair_id, l.model, l.model_summary, l.generated_at, l.latency_ms, c.article,
         c.highlights
  FROM latest l JOIN corpus c USING (pair_id)),
toks AS (
  SELECT pair_id, model, regexp_extract_all(lower(coalesce(model_summary, '')), '[a-z0-9]+') AS p,
         regexp_extract_all(lower(coalesce(highlights, '')), '[a-z0-9]+') AS r
  FROM pairs)
"""

CONTEXT_WINDOW_GATE_SQL = r"""
WITH c AS (SELECT DISTINCT ON (pair_id) pair_id, article, highlights FROM eval_corpus),
n AS (SELECT *, CAST(len(regexp_extract_all(article, '""" + _WS + r"""')) AS INTEGER) AS n_tokens
      FROM c)
SELECT pair_id, n_tokens, article, highlights FROM n WHERE n_tokens <= 1024
"""

BUILD_EVAL_RESULTS_SQL = "WITH " + _PAIRS_SQL + """
SELECT pair_id, model, article, highlights, model_summary, generated_at FROM pairs
"""

EXPORT_EVAL_RESULTS_CSV_SQL = "WITH " + _PAIRS_SQL + """
SELECT pair_id, model, article, highlights, model_summary FROM pairs
"""

EVAL_GATE_REPORT_SQL = "WITH " + _PAIRS_SQL + r""",
g AS (SELECT pair_id, len(regexp_extract_all(article, '""" + _WS + r"""')) > 1024 AS gated_out
      FROM corpus),
tot AS (SELECT count(*) AS n_pairs, count(*) FILTER (WHERE gated_out) AS n_gated_out FROM g),
pm AS (
  SELECT l.model,
         count(*) FILTER (WHERE NOT g.gated_out AND l.model_summary IS NOT NULL) AS n_summarized,
         count(*) FILTER (WHERE g.gated_out) AS n_over_limit,
         sum(l.latency_ms) FILTER (WHERE NOT g.gated_out) AS latency_ms
  FROM latest l JOIN g USING (pair_id) GROUP BY l.model),
models AS (SELECT DISTINCT model FROM eval_summaries)
SELECT m.model, tot.n_pairs, tot.n_gated_out, coalesce(pm.n_summarized, 0) AS n_summarized,
       tot.n_pairs - tot.n_gated_out - coalesce(pm.n_summarized, 0) AS n_missing,
       coalesce(pm.n_over_limit, 0) AS n_over_limit,
       CAST(coalesce(pm.latency_ms, 0) AS BIGINT) AS latency_ms
FROM models m CROSS JOIN tot LEFT JOIN pm USING (model)
"""

ROUGE_N_SQL = "WITH " + _PAIRS_SQL + r""",
g AS (
  SELECT pair_id, model, p AS p1, r AS r1,
         list_transform(range(len(p) - 1), lambda i: p[i + 1] || ' ' || p[i + 2]) AS p2,
         list_transform(range(len(r) - 1), lambda i: r[i + 1] || ' ' || r[i + 2]) AS r2
  FROM toks),
h AS (
  SELECT pair_id, model, len(p1) AS np1, len(r1) AS nr1, len(p2) AS np2, len(r2) AS nr2,
    coalesce(list_sum(list_transform(list_distinct(p1), lambda x: least(
      len(list_filter(p1, lambda y: y = x)), len(list_filter(r1, lambda y: y = x))))), 0) AS m1,
    coalesce(list_sum(list_transform(list_distinct(p2), lambda x: least(
      len(list_filter(p2, lambda y: y = x)), len(list_filter(r2, lambda y: y = x))))), 0) AS m2
  FROM g),
prf AS (
  SELECT pair_id, model,
         CASE WHEN np1 > 0 THEN m1 / np1 ELSE 0.0 END AS rouge1_p,
         CASE WHEN nr1 > 0 THEN m1 / nr1 ELSE 0.0 END AS rouge1_r,
         CASE WHEN np2 > 0 THEN m2 / np2 ELSE 0.0 END AS rouge2_p,
         CASE WHEN nr2 > 0 THEN m2 / nr2 ELSE 0.0 END AS rouge2_r
  FROM h)
SELECT pair_id, model, rouge1_p, rouge1_r,
       CASE WHEN rouge1_p + rouge1_r > 0 THEN 2 * rouge1_p * rouge1_r / (rouge1_p + rouge1_r)
            ELSE 0.0 END AS rouge1_f,
       rouge2_p, rouge2_r,
       CASE WHEN rouge2_p + rouge2_r > 0 THEN 2 * rouge2_p * rouge2_r / (rouge2_p + rouge2_r)
            ELSE 0.0 END AS rouge2_f
FROM prf
"""

ROUGE_L_SQL = "WITH " + _PAIRS_SQL + r""",
l AS (
  SELECT pair_id, model, len(p) AS np, len(r) AS nr,
         list_reduce(r, lambda prev, tok: list_reduce(range(1, len(p) + 1), lambda acc, j:
             list_append(acc, CASE WHEN p[j] = tok THEN prev[j] + 1
                                   ELSE greatest(prev[j + 1], acc[j]) END), [0]),
           list_transform(range(len(p) + 1), lambda k: 0))[-1] AS lcs
  FROM toks),
prf AS (
  SELECT pair_id, model, CASE WHEN np > 0 THEN lcs / np ELSE 0.0 END AS rougeL_p,
         CASE WHEN nr > 0 THEN lcs / nr ELSE 0.0 END AS rougeL_r
  FROM l)
SELECT pair_id, model, rougeL_p, rougeL_r,
       CASE WHEN rougeL_p + rougeL_r > 0 THEN 2 * rougeL_p * rougeL_r / (rougeL_p + rougeL_r)
            ELSE 0.0 END AS rougeL_f
FROM prf
"""

METEOR_EXACT_SQL = "WITH " + _PAIRS_SQL + r""",
mt AS (
  SELECT pair_id, model,
         regexp_extract_all(lower(coalesce(model_summary, '')), '""" + _METEOR_RE + r"""') AS p,
         regexp_extract_all(lower(coalesce(highlights, '')), '""" + _METEOR_RE + r"""') AS r
  FROM pairs),
pp AS (
  SELECT pair_id, model, i AS pos, p[i] AS tok,
         row_number() OVER (PARTITION BY pair_id, model, p[i] ORDER BY i DESC) AS occ
  FROM mt, range(1, len(p) + 1) AS t(i)),
rp AS (
  SELECT pair_id, model, i AS pos, r[i] AS tok,
         row_number() OVER (PARTITION BY pair_id, model, r[i] ORDER BY i DESC) AS occ
  FROM mt, range(1, len(r) + 1) AS t(i)),
al AS (
  SELECT pp.pair_id, pp.model, pp.pos AS pi, rp.pos AS rj
  FROM pp JOIN rp USING (pair_id, model, tok, occ)),
br AS (
  SELECT *, coalesce(pi - lag(pi) OVER w <> 1 OR rj - lag(rj) OVER w <> 1, false) AS brk
  FROM al WINDOW w AS (PARTITION BY pair_id, model ORDER BY pi)),
ch AS (
  SELECT pair_id, model, count(*) AS m, 1 + count(*) FILTER (WHERE brk) AS chunks
  FROM br GROUP BY pair_id, model),
sc AS (
  SELECT mt.pair_id, mt.model, coalesce(ch.m, 0) AS m, coalesce(ch.chunks, 0) AS chunks,
         ch.m / len(mt.p) AS prec, ch.m / len(mt.r) AS rec
  FROM mt LEFT JOIN ch USING (pair_id, model))
SELECT pair_id, model,
       CASE WHEN m = 0 THEN 0.0
            ELSE prec * rec / (0.9 * prec + 0.1 * rec) * (1 - 0.5 * power(chunks / m, 3)) END
         AS meteor,
       CAST(m AS INTEGER) AS matches, CAST(chunks AS INTEGER) AS chunks
FROM sc
"""

BERTSCORE_SQL = "WITH " + _PAIRS_SQL + r""",
vec AS (
  SELECT token, CAST(vector AS DOUBLE[]) AS v,
         sqrt(list_sum(list_transform(CAST(vector AS DOUBLE[]), lambda x: x * x))) AS nrm
  FROM token_vectors),
bt AS (
  SELECT pair_id, model, 'p' AS side, i AS pos, p[i] AS tok FROM toks, range(1, len(p) + 1) AS t(i)
  UNION ALL
  SELECT pair_id, model, 'r', i, r[i] FROM toks, range(1, len(r) + 1) AS t(i)),
bv AS (SELECT bt.*, vec.v, vec.nrm FROM bt JOIN vec ON vec.token = bt.tok),
sim AS (
  SELECT a.pair_id, a.model, a.side, a.pos,
         max(CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
                  ELSE list_dot_product(a.v, b.v) / (a.nrm * b.nrm) END) AS best
  FROM bv a JOIN bv b ON a.pair_id = b.pair_id AND a.model = b.model AND a.side <> b.side
  GROUP BY a.pair_id, a.model, a.side, a.pos),
pr AS (
  SELECT pair_id, model, avg(best) FILTER (WHERE side = 'p') AS bp,
         avg(best) FILTER (WHERE side = 'r') AS br
  FROM sim GROUP BY pair_id, model),
s AS (
  SELECT t.pair_id, t.model, coalesce(pr.bp, 0.0) AS bert_p, coalesce(pr.br, 0.0) AS bert_r
  FROM toks t LEFT JOIN pr USING (pair_id, model))
SELECT pair_id, model, bert_p, bert_r,
       CASE WHEN bert_p + bert_r <> 0 THEN 2 * bert_p * bert_r / (bert_p + bert_r) ELSE 0.0 END
         AS bert_f1
FROM s
"""
