"""The columns that the corpus queries derive from their operators, against plain Python.

All documents, addresses and pages are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from newsflow.llm import packing, queries

MAIL = "Write to user1@mail.example.org or call +49 (30) 1234-5678, server 10.0.0.7. Pay by 4111 1111 1111 1111 today."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("tables"))
    letters = {"en": "abcdefgh", "de": "mnopqrst"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(80)) + ".", lang, "s")
            for i in range(60) for lang in ["en" if i % 2 else "de"]]
    rows += [(60, MAIL, None, None), (61, None, "en", "s"), (62, "A b", "en", "s"), (63, rows[0][1], "de", "s")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    pages = [(1, "u", "<p>é</p>"), (2, "u", None), (3, "v", "<p>é</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(10)]) for i in range(120)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, {i: text or "" for i, text, *_ in rows}


def test_packed_pieces_hold_the_tokenizer_ids(spark, tables):
    folder, texts = tables
    tokenizer = Tokenizer.from_buffer(packing.read_tokenizer())
    for r in queries.pack_documents(spark, folder).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        piece = np.array(ids[r.start:r.start + r.length], "<u4").tobytes()
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece), len(ids))


def test_fingerprints_are_majorities_of_shingle_hashes(spark, tables):
    folder, texts = tables
    got = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{bits:016x}"
    assert got[63].component_id == got[0].component_id == 0


def test_archive_digests_and_revisits(spark, tables):
    got = {r.page_id: r for r in queries.archive_pages(spark, tables[0]).collect()}
    for i, html in ((1, "<p>é</p>"), (2, ""), (3, "<p>é</p>")):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(html.encode()), digest)
    assert [(got[i].record_type, got[i].refers_to) for i in (1, 2, 3)] == [("response", None), ("response", None), ("revisit", 1)]


def test_personal_data_digest_lists_the_base_spans(spark, tables):
    row = {r.doc_id: r for r in queries.personal_data_spans(spark, tables[0]).collect()}[60]
    spans = [("email", "user1@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    listed = ",".join(f"{kind}:{MAIL.index(s)}:{MAIL.index(s) + len(s)}" for kind, s in spans)
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_languages_are_judged_on_held_out_documents(spark, tables):
    folder, texts = tables
    for r in queries.document_languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        if r.doc_id < 60:
            assert r.lang_pred == ("en" if r.doc_id % 2 else "de")
        assert (r.lang_pred == "und") == (r.doc_id == 61)


def test_quality_and_whitening_columns(spark, tables):
    folder, texts = tables
    judged = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert {i for i, r in judged.items() if r.base_failed} == {60, 61, 62} and all(judged[i].kept for i in range(60))
    white = queries.whitened_vectors(spark, folder)
    assert white.count() == 120 * 8 and dict(white.dtypes)["deviation"] == "bigint"
