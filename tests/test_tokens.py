"""Token windows: laws of the chunker, approximate quantiles within their
allowed error, and the subword tokenizer's windows."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from newsflow.operators import chunks as K
from newsflow.plans import enrichment as E

from oracle import duck


def _windows(spark, texts, window=1024, overlap=100):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return K.token_chunks(df, "text", window, overlap).orderBy("id", "chunk_no").collect()


@pytest.mark.parametrize("n,lengths", [
    (1024, [1024]), (1025, [1024, 101]), (1848, [1024, 924]), (1849, [1024, 925, 1]),
    (1948, [1024, 1024, 100]), (1949, [1024, 1024, 101]), (2773, [1024, 1024, 925, 1])])
def test_window_boundaries(spark, n, lengths):
    text = " ".join(f"w{i}" for i in range(n))
    rows = _windows(spark, [text])
    assert [r.n_tokens for r in rows] == lengths
    assert [len(r.chunk_text.split()) for r in rows] == lengths
    assert all(r.n_chunks == len(lengths) for r in rows)
    if n <= 1024:
        assert rows[0].chunk_text == text


def test_short_text_passes_through_verbatim(spark):
    text = "  Fed holds\n\n rates  "
    rows = _windows(spark, [text, "", None])
    assert rows[0].chunk_text == text and rows[0].n_tokens == 3
    assert rows[1].n_tokens == 0 and rows[1].n_chunks == 1


def test_overlap_must_be_below_window(spark):
    with pytest.raises(ValueError):
        K.token_chunks(spark.range(1).selectExpr("'a' AS text"), "text", 10, 10)


@settings(max_examples=25, deadline=None)
@given(n=st.integers(min_value=0, max_value=400), window=st.integers(min_value=2, max_value=60),
       overlap_frac=st.floats(min_value=0, max_value=0.9))
def test_windows_cover_every_token(spark, n, window, overlap_frac):
    overlap = min(window - 1, int(window * overlap_frac))
    tokens = [f"t{i}" for i in range(n)]
    rows = _windows(spark, [" ".join(tokens)], window, overlap)
    if n <= window:
        assert len(rows) == 1
        return
    stride = window - overlap
    assert len(rows) == math.ceil(n / stride)
    covered = set()
    prev = None
    for r in rows:
        part = r.chunk_text.split()
        assert part == tokens[r.token_start:r.token_start + window]
        covered.update(range(r.token_start, r.token_start + len(part)))
        if prev is not None:
            assert r.token_start - prev == stride
        prev = r.token_start
    assert covered == set(range(n))


def test_approx_quantiles_within_allowed_error(spark, sf_small):
    con = duck(sf_small)
    got = {r.lang: r for r in E.approx_token_length_quantiles(spark, sf_small).collect()}
    sql = ("SELECT lang, list(len(regexp_extract_all(content, '" + E.TOKEN_PATTERN + "')) "
           "ORDER BY 1) FROM (SELECT DISTINCT ON (article_id) * FROM news_articles "
           "WHERE content IS NOT NULL) GROUP BY lang")
    exact = {lang: sorted(v) for lang, v in con.execute(sql).fetchall()}
    assert set(got) == set(exact)
    for lang, vals in exact.items():
        row = got[lang]
        n = len(vals)
        assert row.n_articles == n
        assert row.p50 <= row.p90 <= row.p99
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_jvm_token_patterns_equal_the_explicit_classes(spark):
    from pyspark.sql import functions as F
    from newsflow.functions import text as X
    # Every code point up to U+3100 and a few beyond (zero-width space, byte
    # order mark, the Mongolian vowel separator, a supplementary letter), each
    # between letters, so any disagreement about whitespace changes the tokens.
    points = list(range(1, 0x3101)) + [0x180E, 0x200B, 0xFEFF, 0x1D400]
    texts = ["a" + chr(p) + "b" for p in points if not 0xD800 <= p <= 0xDFFF]
    texts.append("".join(texts))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    pairs = [(X.TOKEN_PATTERN, X.JVM_TOKEN_PATTERN),
             (X.METEOR_TOKEN_PATTERN, X.JVM_METEOR_TOKEN_PATTERN)]
    for explicit, jvm in pairs:
        differing = df.filter(F.regexp_extract_all("t", F.lit(explicit), 0)
                              != F.regexp_extract_all("t", F.lit(jvm), 0))
        assert differing.count() == 0
