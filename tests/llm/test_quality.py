"""Document counts against a plain count, and outliers planted in made-up sources."""

import random
import re
from collections import Counter

import numpy as np

from newsflow.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, distance string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    return spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).repartition(3)


def counted(text):
    words = WORD.findall(text)
    times = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ["", " ", "\n\n", "one", "a b", "a a a a a", "x y z x y z", "é 😀 #1 $%\n \nsame\nsame\nsame ", "a\x0bb\x0cc\rd"]
    texts += ["".join(rng.choice(["a", "b", "c", "dd", " ", " ", "\n", "|"]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    texts.append(" ".join(str(i % 70_001) for i in range(100_000)))
    got = {r.doc_id: tuple(r[3:]) for r in quality.statistics(table(spark, [
        (i, t, "en", None) for i, t in enumerate(texts)])).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def prose(rng, words=120, letters=5):
    return " ".join("".join(rng.choices("abcdefgh", k=max(1, round(rng.gauss(letters, 1.5))))) for _ in range(words)) + "."


def test_rejects_texts_unlike_their_source_only(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng), "en", "short words") for i in range(300)]
    rows += [(1000 + i, prose(rng, letters=9), "de", "long words") for i in range(300)]
    # A third of one source is unlike the rest; long words are usual in the other source.
    rows += [(2000 + i, prose(rng, letters=9), "en", "short words") for i in range(100)]
    rows += [(3000 + i, prose(rng).replace(" ", " # "), "de", "long words") for i in range(30)]
    got = {r.doc_id: r for r in quality.judge(spark, table(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept == (i < 2000) and not got[i].base_failed for i in got)


def test_distances_are_those_of_the_closest_three_quarters(spark):
    rng = np.random.default_rng(5)
    made = rng.multivariate_normal([0, 1, 2, 3], np.diag([1.0, 2, 3, 4]) + 0.5, 400)
    made[:60] += 30
    names = list(quality.STATISTICS)
    points = spark.createDataFrame([("g", *map(float, p)) for p in made], "group string, " + ", ".join(f"{n} double" for n in names))
    core = quality.fit(spark, points, steps=30).first()
    mean = np.array([core[f"m_{i}"] for i in range(4)])
    lower = np.array([[core[f"l_{i}_{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
    far = (np.linalg.solve(lower, (made - mean).T) ** 2).sum(0)
    near = made[far <= np.sort(far)[299]]
    floors = np.diag([floor ** 2 for _, floor in quality.STATISTICS.values()])
    assert far[:60].min() > far[60:].max()
    assert np.abs(near.mean(0) - mean).max() < 1e-6
    assert np.abs(np.cov(near.T, bias=True) + floors - lower @ lower.T).max() < 1e-6


def test_nulls_small_groups_and_empty_tables(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng), rng.choice(["en", None]), rng.choice([f"s{i}", None])) for i in range(150)]
    rows += [(None, None, None, None), (500, "", "en", "s1"), (501, "too short", "en", "s1"), (3, *rows[3][1:]),
             (502, "again and again " * 40, "en", "s1")]
    got = quality.judge(spark, table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {None, 500, 501, 502}
    assert quality.judge(spark, table(spark, [])).count() == 0
