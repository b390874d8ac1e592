"""Personal-data spans.  All names, numbers and texts here are made up for the tests."""

import random
import re

import numpy as np

from newsflow.llm import personal_data
from newsflow.llm.tagger import Tagger

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
SCHEMA = "doc_id long, text string, spans string, kind int"


def plain_rules(text):
    return [(kind, m.start(), m.end()) for kind, rule in RULES.items() for m in re.finditer(rule, text)
            if personal_data._sound(kind, m.group())]


def test_base_rules_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a@b.co", "@", ".", "1.2.3.4", "300", "4111 1111 1111 1111", "-", " ", "+1 (555) 010-9999",
             "5", "x", "%", "é", "4111111111111111", "+", "(", "a.b", "@c.d"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert personal_data.base_spans(text) == plain_rules(text), text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "+1" + " " * 300_000, "@" * 300_000, "1." * 150_000):
        personal_data.base_spans(text)


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(3, hidden=4)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    chars, tags = rng.integers(0, 131, (3, 6)), rng.integers(0, 3, (3, 6))
    _, gradient = tagger.gradient(chars, tags)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-3
        up, _ = tagger.gradient(chars, tags)
        weight[at] = kept - 1e-3
        down, _ = tagger.gradient(chars, tags)
        weight[at] = kept
        assert abs((up - down) / 2e-3 - gradient[name][at]) < 1e-3, name


def made_up_corpus(rng, n):
    words = "the and of report city market plain river".split()
    rows = []
    for _ in range(n):
        text = [rng.choice(words) for _ in range(20)]
        text.insert(rng.randrange(20), rng.choice([
            f"+1 (555) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}", f"user{rng.randrange(99)}@mail.example.org",
            ".".join(str(rng.randrange(256)) for _ in range(4)), "version 4.0", "key=" + "%032x" % rng.getrandbits(128)]))
        rows.append(" ".join(text))
    return rows


def test_added_spans_and_redaction(spark):
    rng = random.Random(1)
    train = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(made_up_corpus(rng, 600))], SCHEMA)
    tagger = personal_data.fit(spark, train, steps=200)
    texts = ["call (555) 010-9999 or user7@mail.example.org now", None, "", "plain words 4.0 only",
             "call (555) 010-9999 or user7@mail.example.org now"]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r.spans for r in personal_data.find(spark, docs, tagger).collect()}
    assert [(s.kind, s.start, s.end, s.added) for s in rows[0]] == [("email", 23, 45, False), ("phone", 5, 19, True)]
    assert rows[4] == rows[0] and not rows[1] and not rows[2] and not rows[3]
    clean = {r.doc_id: r.text for r in personal_data.redact(spark, docs, tagger).collect()}
    assert clean[0] == "call [PHONE] or [EMAIL] now"
    assert [clean[i] for i in (1, 2, 3)] == texts[1:4]


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([(1, "no numbers", "", 0), (2, None, "", 0)], SCHEMA)
    assert personal_data.fit(spark, none) is None
    assert personal_data.find(spark, none, None).count() == 2
    assert personal_data.find(spark, none.limit(0), None).count() == 0
