"""Collection queries against their DuckDB statements, plus edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from newsflow.functions.dates import parse_date_range, parse_run_date
from newsflow.plans import collection as C

from oracle import assert_same, duck

CASES = [
    (C.topic_day_grid, C.TOPIC_DAY_GRID_SQL),
    (C.day_window_filter, C.DAY_WINDOW_FILTER_SQL),
    (C.locale_required_filter, C.LOCALE_REQUIRED_FILTER_SQL),
    (C.topic_match, C.TOPIC_MATCH_SQL),
    (C.relevance_score, C.RELEVANCE_SCORE_SQL),
    (C.top_k, C.TOP_K_PER_TOPIC_DAY_SQL),
    (C.staged_articles, C.STAGE_ARTICLES_SQL),
    (C.collect_news, C.COLLECT_NEWS_SQL),
    (C.collect_news_backfill, C.COLLECT_NEWS_BACKFILL_SQL),
    (C.staged_key_collisions, C.STAGED_KEY_COLLISIONS_SQL),
    (C.multi_topic_articles, C.MULTI_TOPIC_ARTICLES_SQL),
    (C.topic_clause_yield, C.TOPIC_CLAUSE_YIELD_SQL),
    (C.daily_topic_coverage, C.DAILY_TOPIC_COVERAGE_SQL),
    (C.source_topic_share, C.SOURCE_TOPIC_SHARE_SQL),
    (C.late_arrivals, C.LATE_ARRIVALS_SQL),
    (C.run_accounting, C.RUN_ACCOUNTING_SQL),
    (C.last_write_wins, C.LAST_WRITE_WINS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_matches_duckdb_statement(spark, request, where, query, sql):
    tables_dir = request.getfixturevalue(where)
    n = assert_same(query(spark, tables_dir), duck(tables_dir), sql)
    if where == "sf_small" and query is not C.staged_key_collisions:
        assert n > 0


def test_date_parameters():
    assert str(parse_run_date("2024-02-28")) == "2024-02-28"
    first, last = parse_date_range("2025-12-31")
    assert first == last
    for bad in ("2025-9-1", "2025-02-30", "2026-04-31", "20250901", None):
        with pytest.raises(ValueError):
            parse_run_date(bad)
    with pytest.raises(ValueError):
        parse_date_range("2026-03-05", "2026-03-04")


def test_grid_rolls_over_month_and_leap_day(spark, sf_small):
    rows = C.topic_day_grid(spark, sf_small, "2024-02-28", "2024-03-01").collect()
    ends = {(str(r.run_date), r.to_ts) for r in rows}
    assert ("2024-02-28", "2024-02-29T00:00:00.000Z") in ends
    assert ("2024-02-29", "2024-03-01T00:00:00.000Z") in ends
    assert len(rows) == 3 * 7


def test_approx_sources_within_bound(spark, sf_small):
    con = duck(sf_small)
    exact = dict(((str(d), t), n) for d, t, n in con.execute(
        "WITH " + C._ELIGIBLE_SQL + " SELECT run_date, topic, count(DISTINCT source_name) "
        "FROM matched GROUP BY ALL").fetchall())
    rows = C.approx_distinct_sources(spark, sf_small).collect()
    assert rows
    for r in rows:
        e = exact[(str(r.run_date), r.topic)]
        assert abs(r.approx_sources - e) <= max(1, 0.05 * e)
        assert 1 <= r.approx_sources <= r.n_articles


def test_top_k_uses_group_limit_and_broadcast_rules(spark, sf_small):
    plan = C.top_k(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    df = C.top_k(spark, sf_small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "WindowGroupLimit" in final
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastNestedLoopJoin" in final


def test_collect_job_is_idempotent_and_keeps_other_keys(spark, sf_small, scratch):
    from newsflow.sources.tables import read_table
    articles = read_table(spark, sf_small, "news_articles")
    rules = read_table(spark, sf_small, "topic_rules")
    out = scratch + "/staged"
    want = sorted(r.object_key for r in C.collect_news(spark, sf_small).collect())
    first = C.run_collect_news(articles, rules, out)
    assert sorted(r.object_key for r in first["staged"].collect()) == want
    again = C.run_collect_news(articles, rules, out)
    assert sorted(r.object_key for r in again["staged"].collect()) == want
    acc = {r.run_date: r for r in again["accounting"].collect()}
    assert sum(r.n_staged for r in acc.values()) == len(want)
    with pytest.raises(ValueError):
        C.run_collect_news(articles, rules, out, "2026-04-31")


def test_backfill_resumes_without_gaps_or_doubles(spark, sf_small, scratch):
    from newsflow.sources.tables import read_table
    articles = read_table(spark, sf_small, "news_articles")
    rules = read_table(spark, sf_small, "topic_rules")
    out = scratch + "/backfill"
    C.run_backfill(articles, rules, out, "2026-03-02", "2026-04-15", days_per_run=15,
                   max_runs=1)
    got = C.run_backfill(articles, rules, out, "2026-03-02", "2026-04-15", days_per_run=15)
    want = [r for r in C.collect_news(spark, sf_small).collect()
            if str(r.run_date) <= "2026-04-15"]
    rows = got.collect()
    assert len(rows) == len(want) > 0
    assert sorted((r.object_key, r.rank) for r in rows) == sorted(
        (r.object_key, r.rank) for r in want)
    with pytest.raises(ValueError):
        C.run_backfill(articles, rules, out, "2026-04-15", "2026-03-02")


def test_backfill_redoes_days_that_had_no_articles_yet(spark, sf_tiny, scratch):
    from newsflow.sources.tables import read_table
    articles = read_table(spark, sf_tiny, "news_articles")
    rules = read_table(spark, sf_tiny, "topic_rules")
    days, out = ("2026-03-02", "2026-05-30"), scratch + "/backfill"
    assert C.run_backfill(articles.limit(0), rules, out, *days, days_per_run=100).count() == 0
    assert (C.run_backfill(articles, rules, out, *days, days_per_run=100).count()
            == C.collect_news_backfill(spark, sf_tiny, *days).count() > 0)


def test_term_join_matching_equals_broadcast_matching(spark, sf_small, monkeypatch):
    from newsflow.operators import topics
    want = sorted(tuple(r) for r in C.topic_match(spark, sf_small).collect())
    monkeypatch.setattr(topics, "MAX_BROADCAST_TOPICS", 0)
    got = sorted(tuple(r) for r in C.topic_match(spark, sf_small).collect())
    assert got == want and want


def test_any_topic_flag_by_term_join_equals_broadcast_flag(spark, sf_small):
    from newsflow.functions.text import search_words
    from newsflow.operators import topics
    from newsflow.sources.tables import read_table
    docs = (read_table(spark, sf_small, "news_articles")
            .select("article_id", "title", "description").distinct()
            .withColumn("words", search_words("title", "description")))
    rules = read_table(spark, sf_small, "topic_rules")

    def flags(max_clauses):
        out = topics.matches_any_topic(docs, rules, max_clauses=max_clauses)
        return sorted((r.article_id, r.matched) for r in out.select("article_id", "matched")
                      .collect())

    broadcast, joined = flags(10_000), flags(0)
    assert broadcast == joined
    assert any(m for _, m in joined) and not all(m for _, m in joined)


def test_bm25_by_hand(spark):
    """Two made-up articles of one day: a term in one of them, once in three words."""
    import math

    from newsflow.operators.relevance import relevance_score
    day = dt.date(2026, 3, 2)
    docs = spark.createDataFrame([(1, day, ["rate", "cut", "now"], 3), (2, day, ["snow"], 1)],
                                 "article_id bigint, run_date date, words array<string>, dl int")
    rules = spark.createDataFrame([("t", ["rate"])], "topic string, terms array<string>")
    matched = docs.filter("article_id = 1").crossJoin(rules)
    score = relevance_score(matched, docs, rules).first().score
    idf = math.log(1 + (2 - 1 + 0.5) / (1 + 0.5))
    assert abs(score - idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 3 / 2))) < 1e-12


def test_resumed_backfill_report(spark, sf_small):
    """A skipped day keeps its rows, and the result equals a backfill in one go."""
    rows = C.collect_news_restartable_backfill_report(spark, sf_small).collect()
    whole = {r.run_date: r.n for r in C.collect_news_backfill(spark, sf_small)
             .groupBy("run_date").agg({"object_key": "count"}).toDF("run_date", "n").collect()}
    assert len(rows) == 90 and {r.run_date: r.n_after for r in rows if r.n_after} == whole
    late = {r[0] for r in C.eligible_articles(C.read_table(spark, sf_small, "news_articles"))
            .filter("ingested_at >= timestamp'2026-04-09'").select("run_date").distinct().collect()}
    for r in rows:
        expected = ("finished" if r.run_date >= dt.date(2026, 4, 9)
                    else "rewritten" if r.run_date in late else "skipped")
        assert r.status == expected
        assert r.status != "skipped" or (r.n_before == r.n_after and r.n_removed == 0)


def test_thousands_of_clauses_match_as_by_definition(spark, monkeypatch):
    import random

    from newsflow.operators import topics
    rng = random.Random(3)
    # Made-up words; "the" is in every article and in a third of the clauses.
    vocabulary = [f"w{i}" for i in range(400)]
    docs = [(i, ["the", *rng.choices(vocabulary, k=30)]) for i in range(200)]
    clauses = [(f"t{i % 500}", i % 500, i, (["the"] if i % 3 == 0 else []) + rng.choices(vocabulary, k=rng.randint(1, 3)), "")
               for i in range(10_000)] + [("t0", 0, 10_000, [], ""), ("t1", 1, 10_001, ["nowhere", "the"], "")]
    articles = spark.createDataFrame(docs, "article_id long, words array<string>")
    rules = spark.createDataFrame(clauses, "topic string, topic_order int, clause_id long, terms array<string>, query string")
    want = Counter((i, topic) for i, words in docs for topic, _, _, terms, _ in clauses if terms and set(terms) <= set(words))
    got = topics.topic_match(articles, rules)
    assert {(r.article_id, r.topic): r.n_clauses for r in got.collect()} == want
    held = topics.clauses_held(articles, rules).collect()
    assert Counter((r.article_id, r.topic) for r in held) == want
    assert all(r.only == (want[r.article_id, r.topic] == 1) for r in held)


def test_staging_matches_repeated_and_odd_articles(spark):
    """Made-up articles: exact copies count once, rows that differ under one id all stay."""
    from newsflow.operators.staging import stage_articles
    when, seen = "2026-03-02T10:00:00Z", dt.datetime(2026, 3, 2, 12)
    rows = [(1, "Rate CUT", "tax", "a", when), (1, "Rate CUT", "tax", "a", when), (1, "Rate CUT", "tax", "b", when),
            (2, "Rates cut", "none", "a", when), (3, "", "", "a", when), (4, "tax", None, "a", when),
            (5, "Tax", "x", "a", None), (6, "tax", "tax", None, when), (None, "tax", "", "a", when)]
    articles = spark.createDataFrame(
        [(*row, "en", "us", "outlet", seen) for row in rows],
        "article_id long, title string, description string, content string, published_at string, lang string, "
        "country string, source_name string, ingested_at timestamp")
    rules = spark.createDataFrame(
        [("money", 1, ["rate", "cut"], ""), ("money", 1, ["rate", None], ""), ("public", 2, ["tax"], ""),
         ("public", 2, [], ""), ("public", 2, None, ""), ("other", 3, ["snow"], "")],
        "topic string, topic_order int, terms array<string>, query string")
    staged = stage_articles(C.matched_eligible(articles, rules, with_content=True))
    assert Counter((r.article_id, r.topic, r.content, r.n_clauses) for r in staged.collect()) == Counter(
        [(1, "money", "a", 1), (1, "money", "b", 1), (1, "public", "a", 1), (1, "public", "b", 1), (None, "public", "a", 1)])


def test_late_days_are_sought_among_newer_articles(spark, sf_tiny, scratch, monkeypatch):
    """Made-up articles; a day that was collected without any articles has no time to compare with."""
    days = [dt.date(2026, 3, d) for d in range(2, 7)]
    hour = lambda h: dt.datetime(2026, 3, 10, h)
    rows = [(1, days[0], hour(1)), (2, days[0], hour(2)), (3, days[1], hour(3)), (4, days[2], None), (5, days[3], hour(9)), (5, days[3], hour(9))]
    articles = spark.createDataFrame(
        [(i, "t", "d", "c", f"{day}T10:00:00Z", "en", "us", "outlet", at) for i, day, at in rows],
        "article_id long, title string, description string, content string, published_at string, lang string, "
        "country string, source_name string, ingested_at timestamp")
    seen = lambda *times: spark.createDataFrame(list(zip(days, times)), "run_date date, seen_until timestamp")
    sought = []

    def recorded(frame, *rest):
        sought.append(frame)
        return eligible(frame, *rest)

    eligible = C.eligible_articles
    monkeypatch.setattr(C, "eligible_articles", recorded)
    found = lambda done: C.late_days(articles, done, days[0], days[-1])
    assert found(seen(hour(2), hour(2), hour(2), hour(9))) == {days[1]}
    assert {r.article_id for r in sought[-1].collect()} == {3, 5}
    assert found(seen(hour(2), hour(3), None, None)) == {days[2], days[3]}
    # A first run has no finished days, so it looks for no late articles.
    monkeypatch.setattr(C, "late_days", None)
    tables = [C.read_table(spark, sf_tiny, name) for name in ("news_articles", "topic_rules")]
    C.run_backfill(*tables, scratch + "/backfill", "2026-03-02", "2026-03-03")
