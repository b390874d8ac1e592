"""Physical plans: filters reach the scan, columns are pruned, small tables
are broadcast, top-k is limited before the shuffle, and copies are removed by
hash aggregation."""

from __future__ import annotations

from newsflow.operators.relevance import relevance_score
from newsflow.operators.topics import topic_match
from newsflow.plans import collection, enrichment, evaluation


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_locale_filters_reach_the_scan(spark, sf_small):
    df = collection.locale_required_filter(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), IsNotNull(country)" in text
    assert "EqualTo(lang,en)" in text and "EqualTo(country,us)" in text


def test_top_k_limits_groups_before_the_shuffle(spark, sf_small):
    text = _plan(collection.top_k(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 2
    assert "BroadcastNestedLoopJoin" in text
    assert "SortAggregate" not in text


def test_collect_news_does_not_sort_article_bodies(spark, sf_small):
    df = collection.collect_news(spark, sf_small)
    text = _plan(df)
    assert "SortAggregate" not in text
    assert "BroadcastHashJoin" in text


def test_prefix_scan_pushes_the_prefix(spark, sf_small):
    df = enrichment.staged_json_scan(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(object_key,2026-04)" in text


def test_metric_pairs_read_only_needed_columns(spark, sf_small):
    df = evaluation.rouge_n(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<pair_id:string,highlights:string>" in text
    assert "article" not in text.split("eval_corpus")[1].split("ReadSchema")[1].split("\n")[0]


def test_matches_are_not_shuffled_by_day(spark, sf_small):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        text = _plan(collection.top_k(spark, sf_small)).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "hashpartitioning(run_date" in text
    assert all("topic" in part.split(")")[0] for part in text.split("hashpartitioning(run_date")[1:])
    # The group limit runs on both sides of the exchange by day and topic.
    assert text.count("WindowGroupLimit") >= 2


def test_counts_shuffle_no_text(spark, sf_small):
    for query, column in ((enrichment.token_count, "article"), (enrichment.token_length_histogram, "content"),
                          (enrichment.redundant_tail_chunks, "content"),
                          (enrichment.approx_token_length_quantiles, "content"),
                          (evaluation.eval_gate_report, "article")):
        text = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in text.split("\n") if " Exchange " in line or "hashpartitioning" in line]
        assert exchanges and not any(f"{column}#" in line for line in exchanges), query.__name__


def test_date_ranges_reach_the_scan(spark, sf_small):
    for query in (collection.day_window_filter, collection.collect_news_backfill):
        text = query(spark, sf_small, "2026-03-05", "2026-03-06")._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters" in text and "GreaterThanOrEqual(published_at" in text
        assert "< 2026-03-07)" in text and ">= 2026-03-05)" in text


def test_only_matching_articles_have_their_text_shuffled(spark, sf_small):
    text = collection.staged_articles(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    copies_removed = text.index("Aggregate [")
    assert "Join LeftSemi" in text[copies_removed:]


def test_scores_of_known_days_read_articles_once(spark, sf_small):
    articles, rules = (collection.read_table(spark, sf_small, name) for name in ("news_articles", "topic_rules"))
    eligible = collection.eligible_articles(articles)
    matched = topic_match(eligible, rules)
    scored = relevance_score(matched, eligible, rules, max_days=100).select("article_id", "topic", "score")
    want = relevance_score(matched, eligible, rules).select("article_id", "topic", "score")
    assert sorted(scored.collect()) == sorted(want.collect())
    ran = scored._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("news_articles.parquet") == 1 and "ReusedExchange" in ran
