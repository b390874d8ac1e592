"""The corpus pipeline on documents that are made up for this test."""

import random

import numpy as np

import corpus_pipeline
from newsflow.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(6)

    def text(n=120):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))

    item, original = text(20), text()
    texts = {1: original, 2: original, 3: original + " end", 4: text() + " " + item + " " + text(),
             5: "12 34", 6: None, 7: text() + " mail user7@mail.example.org now", **{i: text() for i in range(8, 40)}}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    rows += [rows[9]]  # ingested twice
    rows += [(None, text(), None, None, None) for _ in range(2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(r.doc_id is None and r.start == 0 for r in pieces) == 2
    for r in sorted((r for r in pieces if r.doc_id is not None), key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    tokenizer = packing.encoder(packing.read_tokenizer()).tokenizer
    decoded = {i: tokenizer.decode(ids[:-1]) for i, ids in found.items()}
    assert decoded.pop(7) == texts[7].replace("user7@mail.example.org", "[EMAIL]")
    assert decoded == {i: t for i, t in texts.items() if i not in (2, 3, 4, 5, 6, 7)}


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_stages_decide_by_row_not_by_id(spark, tmp_path):
    rng = random.Random(7)
    item = words(rng, 20)
    spark.createDataFrame([(1, item), (2, "paris")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    twice, leak, leak_too = words(rng, 90), f"{words(rng, 40)} {item}", f"{item} {words(rng, 40)}"
    city = "we went to paris by train " + words(rng, 60)
    texts = [(1, twice), (1, words(rng, 80)), (None, twice), (None, leak), (2, leak_too), (2, city), (None, words(rng, 70))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.where(f"doc_id is not null or text <> '{twice}'").collect()))
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in texts if t not in (leak, leak_too))


def test_missing_labels_and_empty_tables(spark, tmp_path):
    rng = random.Random(8)
    rows = [(1, words(rng, 30), None), (2, "12 34", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
