"""Packing: every id lies in one piece, and ids equal the tokenizer's own."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm import packing

SCHEMA = "doc_id long, text string, n long, ids string"


def own_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_pieces_rebuild_every_document(spark):
    texts = ["", None, "one two", "x" * 300, "Größe it's\t\n 12 <|endoftext|>", "one two", "a b " * 400]
    docs = spark.createDataFrame([(i, t, 5, "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    pieces = packing.pack(spark, docs, packing.read_tokenizer(), sequence_length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    found = {i: [] for i in range(len(texts))}
    filled = {}
    for r in rows:
        assert r.start == len(found[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(r.token_ids) == 4 * r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: own_ids(t) for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)
    for sequence, parts in filled.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 64 or sequence == max(filled)
    whole = packing.sequences(pieces, 64)
    assert whole.where(F.length("token_ids") != 256).count() == 0
    assert whole.count() == len(filled)


def test_ids_match_the_tokenizer_on_odd_white_space():
    encoder = packing.encoder(packing.read_tokenizer())
    rng = random.Random(1)
    letters = "ab1'sS .\t\n\r\x0b\x0c\x1c\x1f\x85\xa0 é漢!​\x00🙂"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_special_tokens_and_long_blank_runs():
    encoder = packing.encoder(packing.read_tokenizer())
    for text in ("one<|endoftext|> two", "a  <|endoftext|>\n<|endoftext|>", "a" + " " * 1_000_000 + "b", " " * 1_000_000):
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == own_ids(text)[:-1]
    assert 50256 in own_ids("one<|endoftext|> two")


def test_empty_table_and_null_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(spark, empty, packing.read_tokenizer()).count() == 0
    null_id = spark.createDataFrame([(None, "a", 1, "")] * 2, SCHEMA)
    assert packing.pack(spark, null_id, packing.read_tokenizer()).count() == 2


def test_common_pieces_stay_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "HELD_CHARACTERS", 2000)
    encoder = packing.Encoder(packing.read_tokenizer())
    common = " the of and"
    encoder.encode(common)
    for i in range(2000):
        text = f"w{i} é{i}"
        ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert {" the", " of", " and"} <= encoder.held.keys()
    assert encoder.characters <= 2100 and len(encoder.held) < 1000


def test_punctuation_leaves_a_word_one_piece():
    encoder = packing.Encoder(packing.read_tokenizer())
    for text in (" word word. word, word; word: word! word?", " Größe. Größe.), a.b 3.14 it's. \"x,\" é.\x1c z._. a?!.. b",
                 "one.<|endoftext|>.two!"):
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == own_ids(text)[:-1]
    assert [p for p in encoder.held if "word" in p] == [" word"]
