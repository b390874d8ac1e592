"""Document likelihood against plain counting, and the recurrent model's arithmetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from newsflow.llm import likelihood
from newsflow.llm.gated_model import GatedModel

SCHEMA = "doc_id long, text string, word string, n long, row int"


def small_model(kind=np.float32):
    rng = np.random.default_rng(3)
    model = GatedModel(rng.integers(1, 50, 100), rng.integers(1, 50, 3), hidden=5)
    model.weights = {k: (w + rng.normal(0, .2, w.shape) * (w > -1e8)).astype(kind) for k, w in model.weights.items()}
    return model, rng


def test_gradient_matches_differences():
    model, rng = small_model(np.float64)
    codes, state = rng.integers(0, 103, (4, 7)), np.zeros((4, 5))
    codes[1, 3] = 0
    _, gradient, _ = model.gradient(state, codes)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-4
        up = model.gradient(state, codes)[0]
        weight[at] = kept - 1e-4
        down = model.gradient(state, codes)[0]
        weight[at] = kept
        assert abs((up - down) / 2e-4 - gradient[name][at]) < 1e-5, name


def test_gradient_sums_over_repeated_tokens():
    model, rng = small_model(np.float64)
    codes = rng.integers(0, 4, (6, 30))
    _, whole, _ = model.gradient(np.zeros((6, 5)), codes)
    rows = [model.gradient(np.zeros((1, 5)), row[None])[1] for row in codes]
    for name, found in whole.items():
        assert np.allclose(found, np.mean([r[name] for r in rows], axis=0)), name


def test_chances_add_up_and_windows_make_no_difference():
    model, rng = small_model(np.float64)
    state = np.repeat(rng.normal(size=(1, 5)), 103, axis=0)
    assert abs(np.exp(model.log_chance(state, np.arange(103))).sum() - 1) < 1e-5
    texts = [np.append(rng.integers(1, 103, n), 0) for n in (0, 5, 70, 1, 33, 31, 32)]
    whole = model.score(texts, window=1000)
    assert np.allclose(whole, model.score(texts, together=2, window=4), atol=1e-3)
    for text, found in zip(texts, whole):
        states = model.read(np.zeros((1, 5)), np.append(0, text[:-1])[None])[:, 0]
        assert abs(model.log_chance(states, text).sum() - found) < 1e-3


def test_words_of_odd_texts():
    rng = random.Random(2)
    texts = [None, "", " ", *["".join(rng.choices("aB \t\n\v\f\r\x1c\x85\xa0É漢", k=rng.randint(0, 9))) for _ in range(500)]]
    expected = [[w.translate({66: 98}) for w in re.findall("[^\x20\x09-\x0d]+", t or "")] for t in texts]
    rows, words = likelihood.split_words(pa.array(texts))
    assert words.to_pylist() == [w for own in expected for w in own]
    assert rows.tolist() == [i for i, own in enumerate(expected) for _ in own]
    known = ["a", "b", "É"]
    scorer = likelihood.Scorer(GatedModel(np.array([9, 5]), np.ones(64)), pa.array([" ", *known]), np.array([0, 1, 2, 3]),
                               np.array([9, 5, 3, 2]), np.ones(64))
    codes, sums, rest = scorer.encode(pa.array(texts))
    assert [len(c) for c in codes] == [len(own) + 1 for own in expected] and all(c[-1] == 0 for c in codes)
    assert sums[:, 0].tolist() == [1 + sum(w in known for w in own) for own in expected]
    assert rest.to_pylist() == [[w for w in own if w not in known] for own in expected]


def test_scores_of_documents(spark):
    rng = random.Random(5)
    names = {0: ["ka", "ro", "mi", "lu"], 1: ["sch", "ung", "bel", "kt"]}

    def text(n):
        own = names[rng.randrange(2)]
        return " ".join("".join(rng.choices(own, k=rng.randint(1, 2))) + rng.choice(["", "", "x%d" % rng.randrange(300)])
                        for _ in range(n))

    train = [(i, text(40), "", 0, 0) for i in range(300)]
    test = [(1000 + i, text(60), "", 0, 0) for i in range(40)]
    odd = [(2000, None, "", 0, 0), (2001, "", "", 0, 0), (2002, "UNSEEN\x0bÉÉ", "", 0, 0), (2003, text(30000), "", 0, 0)]
    docs = spark.createDataFrame(test + odd + [odd[2], test[0]], SCHEMA)
    table = spark.createDataFrame(train, SCHEMA)
    counts = likelihood.word_counts(spark, table)
    scorer = likelihood.fit(spark, table, counts, frequent_words=100, known_words=200, steps=150)
    rows = likelihood.score(spark, docs, counts, scorer).collect()
    assert len(rows) == len(test) + len(odd) + 2
    seen = Counter(w for _, t, *_ in train for w in [*t.split(), None])
    total = sum(seen.values())
    texts = {r[0]: r[1] for r in test + odd}
    for r in rows:
        own = [*likelihood.tokens(texts[r.doc_id]), None]
        own = [w and w.decode() for w in own]
        expected = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)
    held_out = [r for r in rows if 1000 <= r.doc_id < 2000]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 5 * len(held_out)


def test_model_learns_from_every_text(spark):
    table = spark.createDataFrame([(i, "a b c d" if i % 2 else "b a", "", 0, 0) for i in range(6000)], SCHEMA)
    counts = likelihood.word_counts(spark, table)
    scorer = likelihood.fit(spark, table.repartition(40, "doc_id"), counts, steps=1)
    assert scorer.learned_tokens == 3000 * 5 + 3000 * 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    counts = likelihood.word_counts(spark, none)
    scorer = likelihood.fit(spark, none, counts)
    assert likelihood.score(spark, none, counts, scorer).count() == 0
    one = likelihood.score(spark, spark.createDataFrame([(1, "a b", "", 0, 0)], SCHEMA), counts, scorer).first()
    assert (one.n_tokens, one.n_known, one.train_tokens, one.base_score) == (3, 0, 0, 0.0)
