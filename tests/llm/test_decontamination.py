"""Benchmark overlaps against a brute-force alignment of made-up texts."""

import random
import re

from newsflow.llm import decontamination

DOCS = "doc_id long, text string, item_id string, words int"
ITEMS = "item_id long, text string, doc_id int"


def text(rng, n):
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < .3 else f"w{rng.randrange(5000)}"
                    for _ in range(n))


def test_finds_exact_and_edited_passages_only(spark, monkeypatch):
    rng = random.Random(2)
    items = [text(rng, n) for n in (11, 15, 30, 60, 5)]
    docs, planted = [], set()
    for i in range(60):
        parts = [text(rng, rng.randrange(0, 80)), text(rng, 10)]
        if i % 3:
            item = i % 5
            words = items[item].split()
            if i % 2:  # every twelfth word is replaced
                words[6::12] = ["changed"] * len(words[6::12])
            parts.insert(1, re.sub("^w", "W", " ".join(words)).replace(" of ", " of,\n"))
            planted.add((i, item))
        docs.append((i, " ".join(parts), "x", 1))
    docs += [(100, None, "", 0), (101, "", "", 0), docs[1], (102, items[3][:len(items[3]) // 2], "", 0)]
    planted.add((102, 3))
    benchmark = [(i, t, 0) for i, t in enumerate(items)] + [(9, None, 0), (2, items[2], 0)]
    for block in (10**6, 40):
        monkeypatch.setattr(decontamination, "BLOCK_SEEDS", block)
        rows = decontamination.overlaps(spark, spark.createDataFrame(docs, DOCS),
                                        spark.createDataFrame(benchmark, ITEMS)).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == planted
        assert len(rows) == len(planted)
    for r in rows:
        words = re.split(r"[^\w]+", dict((d[0], d[1]) for d in docs)[r.doc_id].lower())
        item = items[r.item_id].split()
        same = sum(a == b for a, b in zip(words[max(0, r.doc_position):], item[max(0, -r.doc_position):]))
        assert same == r.matched_words and len(item) == r.item_words


def test_finds_short_items_with_a_quarter_replaced(spark):
    rng = random.Random(4)
    items, docs = [], []
    for i in range(120):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((11, 15, 18)))]
        items.append((i, " ".join(words), 0))
        for at in rng.sample(range(len(words)), len(words) // 4):
            words[at] = "changed"
        docs.append((i, " ".join([text(rng, 30), *words, text(rng, 30)]), "", 0))
    rows = decontamination.overlaps(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(120)}


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a " * 20, "", 0)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert decontamination.overlaps(spark, some, none).count() == 0
    assert decontamination.overlaps(spark, some.limit(0), spark.createDataFrame([(1, "a " * 20, 0)], ITEMS)).count() == 0


def test_memory_does_not_grow_with_the_hits_of_a_long_text(spark):
    rng = random.Random(6)
    items = [text(rng, 40) for _ in range(60)]
    docs = [(1, " ".join([text(rng, 400_000), *items, text(rng, 1000)]), "", 0)]
    rows = decontamination.overlaps(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        [(i, t, 0) for i, t in enumerate(items)], ITEMS)).collect()
    assert {(r.item_id, r.matched_words, r.doc_position) for r in rows} == {
        (i, 40, 400_000 + 40 * i) for i in range(60)}


def test_pieces_of_a_text_give_the_same_rows_at_any_size(spark, monkeypatch):
    rng = random.Random(8)
    items = [text(rng, n) for n in (3, 12, 30, 70)]
    docs = [(i, " ".join([text(rng, i), item, text(rng, 5), item[:len(item) // 2]]), "", 0)
            for i in range(12) for item in items]
    found = []
    for size in (512, 7):
        monkeypatch.setattr(decontamination, "PIECE", size)
        rows = decontamination.overlaps(spark, spark.createDataFrame(docs, DOCS), spark.createDataFrame(
            [(i, t, 0) for i, t in enumerate(items)], ITEMS)).collect()
        found.append(sorted(map(tuple, rows)))
    assert found[0] == found[1] and len(found[0]) >= 48
