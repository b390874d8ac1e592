"""Evaluation queries against DuckDB, hand-worked metric cases and brute-force checks."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from newsflow.functions import kernels
from newsflow.functions.stemmer import porter_stem
from newsflow.operators import metrics as M
from newsflow.plans import evaluation as P

from oracle import assert_same, duck

CASES = [
    (P.context_window_gate, P.CONTEXT_WINDOW_GATE_SQL),
    (P.build_eval_results, P.BUILD_EVAL_RESULTS_SQL),
    (P.eval_gate_report, P.EVAL_GATE_REPORT_SQL),
    (P.export_eval_results_csv, P.EXPORT_EVAL_RESULTS_CSV_SQL),
    (P.rouge_n, P.ROUGE_N_SQL),
    (P.rouge_l, P.ROUGE_L_SQL),
    (P.meteor_exact, P.METEOR_EXACT_SQL),
    (P.bertscore, P.BERTSCORE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    n = assert_same(query(spark, tables_dir), duck(tables_dir), sql)
    if where == "sf_small":
        assert n > 0


def _pairs(spark, rows):
    return spark.createDataFrame(
        [(str(i), "m", pred, ref) for i, (pred, ref) in enumerate(rows)],
        "pair_id string, model string, model_summary string, highlights string")


SENTENCES = [("The cat is on the mat", "A cat is sitting on the mat"),
             ("There is a cat playing outside", "The cat is playing in the garden")]


def test_metric_cases(spark):
    pairs = _pairs(spark, SENTENCES + [("a a a", "a"), ("c d\na b", "a b\nc d"),
                                        ("w x y z", "w x y z"), ("", "a b")])
    rn = {r.pair_id: r for r in M.rouge_n(pairs).collect()}
    rl = {r.pair_id: r for r in M.rouge_l(pairs).collect()}
    ls = {r.pair_id: r for r in M.rouge_lsum(pairs).collect()}
    mt = {r.pair_id: r for r in M.meteor(pairs).collect()}
    assert rn["0"].rouge1_f == pytest.approx(0.769231, abs=1e-6)
    assert rn["0"].rouge2_f == pytest.approx(0.545455, abs=1e-6)
    assert rl["0"].rougeL_f == pytest.approx(0.769231, abs=1e-6)
    assert mt["0"].meteor == pytest.approx(0.701449, abs=1e-6)
    assert rn["1"].rouge1_f == pytest.approx(0.461538, abs=1e-6)
    assert rn["1"].rouge2_f == 0
    assert rl["1"].rougeL_f == pytest.approx(0.307692, abs=1e-6)
    assert mt["1"].meteor == pytest.approx(0.217391, abs=1e-6)
    assert (rn["2"].rouge1_p, rn["2"].rouge1_r, rn["2"].rouge1_f) == pytest.approx((1 / 3, 1, 0.5))
    assert rl["3"].rougeL_f == pytest.approx(0.5)
    assert ls["3"].rougeLsum_f == pytest.approx(1.0)
    assert ls["0"].rougeLsum_f == pytest.approx(rl["0"].rougeL_f)
    assert rn["4"].rouge1_f == 1 and rl["4"].rougeL_f == 1
    assert mt["4"].meteor == pytest.approx(0.9921875)
    for table in (rn, rl, ls, mt):
        row = table["5"].asDict()
        assert all(v == 0 for k, v in row.items() if k not in ("pair_id", "model"))


def test_bertscore_case(spark):
    # Two made-up 2-d vectors standing in for token embeddings.
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("z", [0.0, 0.0])],
                                    "token string, vector array<float>")
    pairs = _pairs(spark, [("a b", "a"), ("z", "a"), ("q", "a"), ("", "")])
    for bound in (10, 0):
        got = {r.pair_id: r for r in M.bertscore(pairs, vectors, bound).collect()}
        assert (got["0"].bert_p, got["0"].bert_r, got["0"].bert_f1) == pytest.approx(
            (0.5, 1, 2 / 3))
        assert (got["1"].bert_p, got["1"].bert_f1) == (0, 0)
        assert got["2"].bert_f1 == 0 and got["3"].bert_f1 == 0


def test_pair_scores_beyond_the_lookup_bound_agree(spark, odd_dir):
    pairs = P._pairs(spark, odd_dir)
    vectors = P._vectors(spark, odd_dir)
    looked_up = {(r.pair_id, r.model): r for r in M.pair_scores(pairs, vectors).collect()}
    joined = {(r.pair_id, r.model): r for r in M.pair_scores(pairs, vectors, 0).collect()}
    assert looked_up.keys() == joined.keys() and looked_up
    for key, row in joined.items():
        assert row.asDict() == pytest.approx(looked_up[key].asDict(), abs=1e-9)


def _lcs_dp(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            t[i + 1][j + 1] = t[i][j] + 1 if a[i] == b[j] else max(t[i][j + 1], t[i + 1][j])
    return t[-1][-1]


def _walked_positions(ref, cand):
    """The positions of one LCS by its definition, from the lengths of all pairs of beginnings."""
    i, j, found = len(ref), len(cand), []
    while i and j:
        if ref[i - 1] == cand[j - 1]:
            i, j = i - 1, j - 1
            found.insert(0, i)
        elif _lcs_dp(ref[:i], cand[:j - 1]) > _lcs_dp(ref[:i - 1], cand[:j]):
            j -= 1
        else:
            i -= 1
    return found


def test_lcs_positions_follow_their_definition():
    rng = random.Random(11)
    for _ in range(400):
        letters = "abcde"[:rng.randint(1, 5)]
        ref, cand = ([rng.choice(letters) for _ in range(rng.randint(0, 9))] for _ in range(2))
        assert kernels.lcs_positions(ref, cand) == _walked_positions(ref, cand)
    # Texts of one line of 20,000 words; a table of all pairs would take minutes.
    long = [str(rng.randint(0, 50)) for _ in range(20_000)]
    assert kernels.lcs_positions(long, long[5:]) == list(range(5, 20_000))


def test_bit_parallel_lcs_equals_dynamic_program():
    rng = random.Random(7)
    for _ in range(500):
        a = [rng.choice("abcde") for _ in range(rng.randint(0, 80))]
        b = [rng.choice("abcde") for _ in range(rng.randint(0, 80))]
        assert kernels.lcs_length(a, b) == _lcs_dp(a, b)


def test_porter_stems():
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed",
             "agreed": "agre", "plastered": "plaster", "motoring": "motor", "sing": "sing",
             "hopping": "hop", "filing": "file", "happy": "happi", "relational": "relat",
             "conditional": "condit", "generalization": "gener", "hopeful": "hope",
             "goodness": "good", "revival": "reviv", "adjustment": "adjust",
             "adoption": "adopt", "controll": "control", "rate": "rate", "earnings": "earn"}
    for word, stem in cases.items():
        assert porter_stem(word) == stem, word


def test_meteor_stem_stage_adds_matches(spark):
    pairs = _pairs(spark, [("rates rising", "rate rises")])
    exact = M.meteor(pairs).first()
    stemmed = M.meteor(pairs, stems=True).first()
    assert exact.matches == 0 and stemmed.matches == 2


def test_pair_scores_agree_with_single_metric_queries(spark, sf_small):
    ps = {(r.pair_id, r.model): r for r in P.pair_scores(spark, sf_small).collect()}
    ls = {(r.pair_id, r.model): r for r in P.rouge_lsum(spark, sf_small).collect()}
    rl = {(r.pair_id, r.model): r for r in P.rouge_l(spark, sf_small).collect()}
    assert ps and set(ps) == set(ls)
    for k, row in ps.items():
        assert row.rougeLsum_f == pytest.approx(ls[k].rougeLsum_f)
        assert row.rougeL_f <= row.rouge1_f + 1e-12
        assert row.rougeL_f == pytest.approx(rl[k].rougeL_f)
        for c in ("rouge1_f", "rouge2_f", "rougeL_f", "rougeLsum_f"):
            assert 0 <= getattr(row, c) <= 1
        if row.pred_tokens == 0 or row.ref_tokens == 0:
            assert row.rouge1_f == row.rougeL_f == row.bert_f1 == 0


def test_corpus_scores_are_means_of_pair_scores(spark, sf_small):
    rows = P.pair_scores(spark, sf_small).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, []).append(r)
    for c in P.corpus_scores(spark, sf_small).collect():
        mine = by_model[c.model]
        assert c.n_pairs == len(mine)
        assert c.rougeLsum == pytest.approx(sum(r.rougeLsum_f for r in mine) / len(mine))
        assert c.bert_f1 == pytest.approx(sum(r.bert_f1 for r in mine) / len(mine))


def test_bootstrap_interval_is_within_allowed_error(spark, sf_small):
    rows = P.rouge_bootstrap(spark, sf_small).collect()
    pairs = {(r.pair_id, r.model): r for r in P.pair_scores(spark, sf_small).collect()}
    assert len(rows) == 6
    for r in rows:
        col = {"rouge1": "rouge1_f", "rouge2": "rouge2_f", "rougeL": "rougeL_f"}[r.metric]
        vals = [getattr(p, col) for (pid, m), p in pairs.items() if m == r.model]
        n = len(vals)
        mean = sum(vals) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
        assert r.n_pairs == n and r.mean == pytest.approx(mean)
        assert r.low <= r.mid <= r.high
        assert abs(r.mid - mean) <= 0.01
        assert abs(r.low - (mean - 1.96 * sd / math.sqrt(n))) <= 0.02
        assert abs(r.high - (mean + 1.96 * sd / math.sqrt(n))) <= 0.02
    # A fixed seed repeats the draws; sums may differ only in the last bits.
    again = {(r.model, r.metric): r.low for r in P.rouge_bootstrap(spark, sf_small).collect()}
    first = {(r.model, r.metric): r.low for r in rows}
    assert again.keys() == first.keys()
    for k, v in first.items():
        assert again[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_resample_weights_are_poisson_draws():
    import numpy as np
    keys = np.arange(-1000, 1000)
    drawn = kernels.poisson_weights(keys, 1000)
    for k in range(8):
        chance = math.exp(-1) / math.factorial(k)
        assert abs((drawn == k).mean() - chance) < 5 * math.sqrt(chance / drawn.size)
    assert np.abs(np.corrcoef(drawn[:, :20].T) - np.eye(20)).max() < 0.12
    values = np.stack((keys, keys ** 2), axis=1) / 1000
    sums = kernels.resampled_sums(keys, values, 1000)
    assert np.allclose(sums[:, 0], drawn.sum(axis=0)) and np.allclose(sums[:, 1:], drawn.T @ values)


def test_model_comparison_counts(spark, sf_small):
    rows = {r.metric: r for r in P.model_comparison(spark, sf_small).collect()}
    assert set(rows) == {"rouge1", "rouge2", "rougeL", "rougeLsum", "meteor", "bert_f1"}
    for r in rows.values():
        assert r.b_wins + r.a_wins + r.ties == r.n_pairs
        assert r.mean_diff == pytest.approx(r.mean_b - r.mean_a)
    # Brute force over the pair table: pairs both models scored, metric by metric.
    scores = P.pair_scores(spark, sf_small).collect()
    by_model = {m: {r.pair_id: r for r in scores if r.model == m} for m in (P.MODEL_A, P.MODEL_B)}
    both = sorted(set(by_model[P.MODEL_A]) & set(by_model[P.MODEL_B]))
    columns = {"rouge1": "rouge1_f", "rouge2": "rouge2_f", "rougeL": "rougeL_f",
               "rougeLsum": "rougeLsum_f", "meteor": "meteor", "bert_f1": "bert_f1"}
    for metric, col in columns.items():
        a = [getattr(by_model[P.MODEL_A][p], col) for p in both]
        b = [getattr(by_model[P.MODEL_B][p], col) for p in both]
        got = rows[metric]
        assert got.n_pairs == len(both) > 0
        assert got.mean_a == pytest.approx(sum(a) / len(a))
        assert got.mean_b == pytest.approx(sum(b) / len(b))
        assert got.b_wins == sum(_round6(y) > _round6(x) for x, y in zip(a, b))
        assert got.ties == sum(_round6(y) == _round6(x) for x, y in zip(a, b))


def _round6(x):
    """Round half up at six decimals, from the exact binary value, as Spark's round does."""
    from decimal import ROUND_HALF_UP, Decimal
    return Decimal(x).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def test_evaluation_job_names_backends_and_gates(spark, sf_small, scratch):
    from newsflow.sources.tables import read_table
    out = P.run_evaluation(read_table(spark, sf_small, "eval_corpus"),
                           read_table(spark, sf_small, "eval_summaries"),
                           read_table(spark, sf_small, "token_vectors"), scratch)
    report = out["report"].collect()
    assert {r.tokenizer for r in report} == {"whitespace"}
    gate = {r.model: r for r in P.eval_gate_report(spark, sf_small).collect()}
    for r in report:
        assert r.n_rejected == gate[r.model].n_gated_out


def test_summarize_eval_corpus_gates_and_overwrites(spark, sf_small, scratch):
    from newsflow.functions.summarizers import LeadSummarizer
    from newsflow.sources.tables import read_table
    corpus = read_table(spark, sf_small, "eval_corpus")
    s = LeadSummarizer(n_words=5, name="lead5")
    first = P.run_summarize_eval_corpus(corpus, s, scratch)
    second = P.run_summarize_eval_corpus(corpus, s, scratch)
    gate = P.context_window_gate(spark, sf_small).count()
    assert first["n_summarized"] == second["n_summarized"] == gate
    assert first["invocations"] == second["invocations"] == gate
    rows = second["results"].collect()
    assert len({r.pair_id for r in rows}) == len(rows) == gate
    assert all(len((r.model_summary or "").split()) <= 5 for r in rows)


def test_contextual_bertscore_with_pluggable_encoder(spark):
    class NeighbourEncoder:
        """A made-up contextual encoder for the test: each token's vector is its
        hashed one-hot plus half of its neighbours' (so context changes it).
        Defined here so that it is shipped to the workers by value."""

        def encode(self, texts):
            import numpy as np
            out = []
            for t in texts:
                toks = t.lower().split()
                base = np.zeros((len(toks), 8))
                for i, w in enumerate(toks):
                    base[i, sum(map(ord, w)) % 8] = 1.0
                ctx = base.copy()
                ctx[1:] += 0.5 * base[:-1]
                ctx[:-1] += 0.5 * base[1:]
                out.append(ctx)
            return out

    pairs = _pairs(spark, [("a b c", "a b c"), ("a b", ""), ("x y z", "z y x")])
    got = {r.pair_id: r for r in M.contextual_bertscore(pairs, NeighbourEncoder()).collect()}
    assert got["0"].bert_f1 == pytest.approx(1.0)
    assert got["1"].bert_f1 == 0.0
    assert 0 < got["2"].bert_f1 <= 1.0


def test_vector_lookup_keeps_a_bounded_number_of_tables():
    import numpy as np

    class Held:
        def __init__(self, value):
            self.value = value

    for i in range(5):
        index, matrix = kernels.vector_lookup(Held((f"table-{i}", ["a", "b"], np.eye(2))))
        assert index == {"a": 0, "b": 1} and matrix.shape == (2, 2)
    assert len(kernels._LOOKUPS) <= kernels._MAX_LOOKUPS
    assert kernels.greedy_cosine(["a", "q"], ["a", "b"], index, matrix) == (1.0, 0.5)


def test_lead_baseline_by_hand(spark, sf_small):
    """Wins and means recomputed in Python from the pairs' texts."""
    import re

    from newsflow.functions import kernels
    from newsflow.plans import evaluation as E
    tokens = lambda text: re.findall("[a-z0-9]+", (text or "").lower())
    found = {(r.model, r.metric): r for r in E.lead_baseline_comparison(spark, sf_small).collect()}
    own, lead = {}, {}
    for r in E.build_eval_results(spark, sf_small).collect():
        if len(r.article.split()) > 1024:
            continue
        start = re.match(r"(?s)(?:.*?[.!?](?=\s|\Z)){3}", r.article)
        own.setdefault(r.model, []).append(kernels.rouge_n(tokens(r.model_summary), tokens(r.highlights), 1)[2])
        lead.setdefault(r.model, []).append(kernels.rouge_n(
            tokens(start.group() if start else r.article), tokens(r.highlights), 1)[2])
    for model, scores in own.items():
        row = found[model, "rouge1"]
        assert row.n_pairs == len(scores) == row.model_wins + row.lead_wins + row.ties
        assert abs(row.mean_model - sum(scores) / len(scores)) < 1e-9
        assert abs(row.mean_lead - sum(lead[model]) / len(scores)) < 1e-9
        assert row.model_wins == sum(round(a, 6) > round(b, 6) for a, b in zip(scores, lead[model]))


def test_contextual_scores_of_equal_texts(spark):
    """Made-up encodings: a text scores 1 against itself, and less against another."""
    from newsflow.operators.metrics import encoded_bertscore
    pairs = spark.createDataFrame([("1", "m", "a b", "a b"), ("2", "m", "a b", "c"), ("3", "m", None, "c")],
                                  "pair_id string, model string, model_summary string, highlights string")
    encodings = spark.createDataFrame([("a b", [[1.0, 0.0], [0.0, 2.0]]), ("c", [[1.0, 1.0]]), ("", [])],
                                      "text string, vectors array<array<float>>").selectExpr("sha1(text) text_sha1", "vectors")
    got = {r.pair_id: round(r.bert_f1, 6) for r in encoded_bertscore(pairs, encodings).collect()}
    assert got == {"1": 1.0, "2": 0.707107, "3": 0.0}
