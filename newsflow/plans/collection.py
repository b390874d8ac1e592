"""The collection job and the reports around it.

``collect_news`` answers "for each publication day and topic, which ten
eligible articles are most relevant?" and stages them under
``date/topic/title`` keys.  The query functions here take a Spark session and
a folder of tables; the ``run_*`` functions are the jobs that also validate
parameters, write the staged table and count what they did.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.dates import parse_date_range, utc_midnight_micros
from newsflow.operators.articles import (day_window_filter as _day_window,
                                         eligible_articles, locale_required_filter as _locale,
                                         published_in,
                                         with_publication)
from newsflow.operators.common import broadcast_if_bounded
from newsflow.operators.relevance import relevance_score as _relevance, score_matches, top_k_per_topic_day
from newsflow.operators.staging import (STAGED_COLUMNS, STAGED_SCHEMA, keep_last_rank_per_key,
                                        key_collisions, last_write_wins as _last_write_wins,
                                        stage_articles)
from newsflow.operators.topics import clauses_held, date_range_frame, matches_any_topic, topic_match as _match
from newsflow.operators.topics import topic_day_grid as _grid
from newsflow.session import checkpoint_root, work_path
from newsflow.sources.tables import read_table
from newsflow.functions.text import search_words

# The collection span of the news tables and the ten articles kept per topic.
SPAN_START = "2026-03-02"
SPAN_END = "2026-05-30"
TOP_K = 10
# Winner ids are broadcast to the article scan up to this many (8 bytes each).
MAX_BROADCAST_IDS = 2_000_000


# ---------------------------------------------------------------- building blocks

def matched_eligible(articles: DataFrame, rules: DataFrame,
                     with_content: bool = False) -> DataFrame:
    """Every (eligible article, topic) match, with words and the topic's terms.

    Where ``content`` is carried, articles without a topic go before the copies are removed: a
    second look at the words costs less than shuffling their text.
    """
    eligible = eligible_articles(articles, with_content=with_content, rules=rules if with_content else None)
    return _match(eligible, rules)


def scored_matches(articles: DataFrame, rules: DataFrame, with_content: bool = False,
                   check_content: bool = True, stats: DataFrame | None = None) -> DataFrame:
    """Matched eligible articles with their BM25 score per topic, under ``stats`` if they are given."""
    eligible = eligible_articles(articles, with_content=with_content,
                                 check_content=check_content)
    matched = _match(eligible, rules)
    return _relevance(matched, eligible, rules) if stats is None else score_matches(matched, stats)


def collect_news_frame(articles: DataFrame, rules: DataFrame, k: int = TOP_K,
                       check_content: bool = True, stats: DataFrame | None = None) -> DataFrame:
    """The staged rows: top k per (run_date, topic), one row per object key.

    Ranking runs on slim rows; ``content`` (most of an article's bytes) is
    joined back only for the winners, so it is never shuffled for the rest.
    The winners (at most k per day and topic) are checkpointed to the shared
    checkpoint folder, so the ranking runs once although the content join
    uses them twice.  ``check_content=False`` is for inputs that hold only
    eligible rows, whose content the ranking then never reads.
    """
    checkpoint_root(articles.sparkSession)
    top = top_k_per_topic_day(scored_matches(articles, rules, check_content=check_content, stats=stats), k)
    winners = keep_last_rank_per_key(stage_articles(top)).drop("words", "terms").checkpoint()
    return with_content(winners, articles).select(*STAGED_COLUMNS)


def with_content(rows: DataFrame, articles: DataFrame) -> DataFrame:
    """``rows`` plus each article's ``content``.

    The articles are first reduced to the ids in ``rows`` by a semi-join, so
    only those articles' text reaches the shuffles that follow.
    """
    ids = broadcast_if_bounded(rows.select("article_id").distinct(), MAX_BROADCAST_IDS)
    content = (articles.select("article_id", "content")
               .join(ids, "article_id", "left_semi")
               .distinct())
    return rows.join(content, "article_id")


# ---------------------------------------------------------------- queries

def topic_day_grid(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                   end: str = SPAN_END) -> DataFrame:
    """Each day of the span with each topic, rule, ISO bounds and folder."""
    first, last = parse_date_range(start, end)
    return _grid(spark, read_table(spark, tables_dir, "topic_rules"), first, last)


def day_window_filter(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                      end: str = SPAN_END) -> DataFrame:
    """Articles published in the span of whole UTC days, tagged with their day."""
    first, last = parse_date_range(start, end)
    articles = read_table(spark, tables_dir, "news_articles").select("article_id",
                                                                     "published_at")
    return _day_window(articles, first, last).select("article_id", "published_at",
                                                     "published_ts", "run_date")


def locale_required_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct English-language US articles with every required field present."""
    articles = read_table(spark, tables_dir, "news_articles")
    return _locale(articles).select("article_id", "source_name")


def topic_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct article with every topic whose rule holds on title and description."""
    articles = (read_table(spark, tables_dir, "news_articles")
                .select("article_id", "title", "description")
                .distinct()
                .withColumn("words", search_words("title", "description")))
    rules = read_table(spark, tables_dir, "topic_rules")
    return _match(articles, rules).select("article_id", "topic", "n_clauses")


def relevance_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 of each eligible article for each topic it matches, stats per day."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return scored_matches(articles, rules).select("run_date", "topic", "article_id", "score")


def top_k(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k best-scored eligible matching articles per day and topic."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return (top_k_per_topic_day(scored_matches(articles, rules), k)
            .select("run_date", "topic", F.col("rank").cast("int").alias("rank"),
                    "article_id", "score"))


def staged_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All matched eligible articles projected to the staged fields and key."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return (stage_articles(matched_eligible(articles, rules, with_content=True))
            .select("article_id", "topic", "run_date", "object_key", "title", "description",
                    "published_at", "content"))


def collect_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged top-ten table over every publication day present."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return collect_news_frame(articles, rules).withColumn("rank", F.col("rank").cast("int"))


def staged_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that two or more distinct matched eligible articles would share."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return key_collisions(stage_articles(matched_eligible(articles, rules)))


def multi_topic_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible articles matching two or more topics, topics in catalogue order."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    m = matched_eligible(articles, rules)
    return (m.groupBy("article_id", "run_date")
            .agg(F.count(F.lit(1)).cast("int").alias("n_topics"),
                 F.array_sort(F.collect_list(F.struct("topic_order", "topic"))).alias("_t"))
            .filter(F.col("n_topics") >= 2)
            .select("article_id", "run_date", "n_topics",
                    F.transform("_t", lambda s: s["topic"]).alias("topics")))


def daily_topic_coverage(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                         end: str = SPAN_END, k: int = TOP_K) -> DataFrame:
    """Every day and topic of the span: matches, distinct outlets, fewer than k."""
    first, last = parse_date_range(start, end)
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    counts = (matched_eligible(articles, rules)
              .groupBy("run_date", "topic")
              .agg(F.count(F.lit(1)).alias("n_matches"),
                   F.count_distinct("source_name").alias("n_sources")))
    grid = _grid(spark, rules, first, last).select("run_date", "topic")
    return (grid.join(counts, ["run_date", "topic"], "left")
            .select("run_date", "topic",
                    F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
                    F.coalesce("n_sources", F.lit(0)).alias("n_sources"))
            .withColumn("below_k", F.col("n_matches") < k))


def source_topic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outlet's share of a topic's matched eligible articles."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    per_source = (matched_eligible(articles, rules)
                  .groupBy("topic", "source_name").agg(F.count(F.lit(1)).alias("n_articles")))
    totals = per_source.groupBy("topic").agg(F.sum("n_articles").alias("_total"))
    return (per_source.join(totals, "topic")
            .select("topic", "source_name", "n_articles",
                    (F.col("n_articles") / F.col("_total")).alias("share")))


def approx_distinct_sources(spark: SparkSession, tables_dir: str,
                            rsd: float = 0.01) -> DataFrame:
    """Matches per day and topic with a HyperLogLog++ estimate of distinct outlets."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return (matched_eligible(articles, rules)
            .groupBy("run_date", "topic")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.approx_count_distinct("source_name", rsd).alias("_approx"))
            .select("run_date", "topic", "n_articles",
                    F.least(F.greatest(F.col("_approx"), F.lit(1)),
                            F.col("n_articles")).alias("approx_sources")))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day: matched eligible articles, how many arrived after the
    day closed, and the greatest lateness in hours."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    matched = matches_any_topic(eligible_articles(articles), rules).filter("matched")
    late_s = F.unix_micros("ingested_at") - utc_midnight_micros("run_date", days_after=1)
    return (matched.withColumn("_late_us", late_s)
            .groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("n_matched"),
                 F.count_if(F.col("_late_us") > 0).alias("n_late"),
                 F.max(F.when(F.col("_late_us") > 0, F.col("_late_us"))).alias("_max_us"))
            .select("run_date", "n_matched", "n_late",
                    (F.col("_max_us") / F.lit(3_600_000_000.0)).alias("max_late_hours")))


def run_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day: articles read, eligible, matched and staged."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return accounting_frame(articles, rules, collect_news_frame(articles, rules))


def accounting_frame(articles: DataFrame, rules: DataFrame, staged: DataFrame) -> DataFrame:
    """Read / eligible / matched counts per day joined with staged row counts."""
    eligible = ((F.col("lang") == "en") & (F.col("country") == "us")
                & F.col("title").isNotNull() & F.col("description").isNotNull()
                & F.col("content").isNotNull())
    # The eligibility flag is taken before copies are removed, so the wide
    # content column never enters the de-duplicating aggregate.
    dated = (with_publication(articles.select("article_id", "title", "description",
                                              "content", "published_at", "lang", "country"))
             .filter(F.col("published_ts").isNotNull())
             .select("article_id", "title", "description", "run_date",
                     eligible.alias("eligible"))
             .distinct())
    flagged = matches_any_topic(
        dated.withColumn("words", search_words("title", "description")), rules)
    per_day = (flagged.groupBy("run_date")
               .agg(F.count(F.lit(1)).alias("n_articles"),
                    F.count_if("eligible").alias("n_eligible"),
                    F.count_if(F.col("eligible") & F.col("matched")).alias("n_matched")))
    staged_counts = staged.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_staged"))
    return (per_day.join(staged_counts, "run_date", "left")
            .select("run_date", "n_articles", "n_eligible", "n_matched",
                    F.coalesce("n_staged", F.lit(0)).alias("n_staged")))


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the staging bucket: the latest put of every key."""
    puts = read_table(spark, tables_dir, "staged_objects").select(
        "object_key", "last_modified", "size", "etag")
    return _last_write_wins(puts).select("object_key", "last_modified", "size", "etag",
                                         "n_puts")


def collect_news_backfill(spark: SparkSession, tables_dir: str, start: str = SPAN_START,
                          end: str = SPAN_END) -> DataFrame:
    """Collection over every day of a range: the collect_news rows of those days.

    Statistics belong to each day alone, so restricting eligible articles to
    the range before scoring gives exactly the daily runs' rows.
    """
    first, last = parse_date_range(start, end)
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    return backfill_frame(articles, rules, first, last)


def backfill_frame(articles: DataFrame, rules: DataFrame, first: dt.date,
                   last: dt.date) -> DataFrame:
    articles = articles.filter(published_in(first, last))
    eligible = eligible_articles(articles).filter(
        F.col("run_date").between(F.lit(first), F.lit(last)))
    scored = _relevance(_match(eligible, rules), eligible, rules, max_days=(last - first).days + 1)
    top = top_k_per_topic_day(scored, TOP_K)
    checkpoint_root(articles.sparkSession)
    winners = keep_last_rank_per_key(stage_articles(top)).drop("words", "terms").checkpoint()
    staged = with_content(winners, articles)
    return staged.select(*STAGED_COLUMNS).withColumn("rank", F.col("rank").cast("int"))


def collect_news_restartable_backfill_report(
        spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END,
        stop: dt.datetime = dt.datetime(2026, 4, 9, tzinfo=dt.timezone.utc)) -> DataFrame:
    """What a resumed backfill does to each day.

    The first run sees what was ingested before ``stop`` and finishes the days before it; the
    second resumes over everything.  Per day: 'finished' by the second run, 'rewritten' because
    of late articles, or 'skipped', with its staged rows before and after.
    """
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    first, last = parse_date_range(start, end)
    out, done_until = work_path(spark, "backfill"), stop.date() - dt.timedelta(days=1)
    early = articles.filter(F.col("ingested_at") < F.lit(stop))
    run_backfill(early, rules, out, start, done_until.isoformat(), days_per_run=1000)
    keys = ["run_date", "object_key"]
    before = read_staged_table(spark, out).select(*keys).checkpoint()
    after = run_backfill(articles, rules, out, start, end, days_per_run=1000).select(*keys)
    both = (before.withColumn("b", F.lit(1)).join(after.withColumn("a", F.lit(1)), keys, "full")
            .groupBy("run_date").agg(F.count("b").alias("n_before"), F.count("a").alias("n_after"),
                                     F.count_if(F.col("a").isNull()).alias("n_removed")))
    runs = (spark.read.parquet(f"{out}/_progress").groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("_runs")))
    status = (F.when(F.col("run_date") > F.lit(done_until), "finished")
              .when(F.col("_runs") > 1, "rewritten").otherwise("skipped"))
    return (date_range_frame(spark, first, last).join(runs, "run_date", "left")
            .join(both, "run_date", "left").fillna(0, ["n_before", "n_after", "n_removed"])
            .select("run_date", status.alias("status"), "n_before", "n_after", "n_removed"))


def topic_clause_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each clause of the topic rules adds to matching and to the staged top ten, alone and
    together with the topic's other clauses."""
    articles = read_table(spark, tables_dir, "news_articles")
    rules = read_table(spark, tables_dir, "topic_rules")
    clauses = rules.select("clause_id", "topic", "terms").distinct()
    held = clauses_held(eligible_articles(articles), clauses)
    staged = (collect_news_frame(articles, rules).select("article_id", "topic")
              .withColumn("_staged", F.lit(True)))
    counts = (held.join(staged, ["article_id", "topic"], "left").groupBy("clause_id")
              .agg(F.count_distinct("article_id").alias("n_matched"),
                   F.count_distinct(F.when(F.col("only"), F.col("article_id"))).alias("n_only"),
                   F.count_if("_staged").alias("n_staged"),
                   F.count_if(F.col("_staged") & F.col("only")).alias("n_staged_only")))
    return clauses.select("clause_id", "topic").join(counts, "clause_id", "left").fillna(0)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the tables registered as views under their own names.
# Each states what its query returns; tests compare the two.

_ELIGIBLE_SQL = r"""
arts AS (SELECT DISTINCT ON (article_id) * FROM news_articles),
dated AS (
  SELECT *, CASE WHEN regexp_matches(published_at,
                   '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
            THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_ts
  FROM arts),
elig AS (
  SELECT *, CAST(published_ts AS DATE) AS run_date,
         list_transform(regexp_extract_all(concat_ws(' ', title, description),
                                           '[\p{L}\p{N}]+'), lambda x: lower(x)) AS words
  FROM dated
  WHERE lang = 'en' AND country = 'us' AND title IS NOT NULL AND description IS NOT NULL
    AND content IS NOT NULL AND published_ts IS NOT NULL),
topics AS (
  SELECT topic, min(topic_order) AS topic_order, list(terms) AS clauses,
         list_distinct(flatten(list(terms))) AS terms
  FROM topic_rules GROUP BY topic),
matched AS (
  SELECT e.*, t.topic, t.topic_order, t.terms
  FROM elig e, topics t
  WHERE len(list_filter(t.clauses, lambda c: list_has_all(e.words, c))) > 0)
"""

_SCORED_SQL = _ELIGIBLE_SQL + r""",
day_stats AS (SELECT run_date, count(*) AS n, avg(len(words)) AS avgdl FROM elig GROUP BY run_date),
dfs AS (
  SELECT run_date, w AS term, count(*) AS df
  FROM (SELECT run_date, unnest(list_distinct(words)) AS w FROM elig) GROUP BY run_date, w),
per_term AS (
  SELECT m.article_id, m.topic, m.run_date, m.published_ts, t.term,
         len(list_filter(m.words, lambda w: w = t.term)) AS tf, len(m.words) AS dl
  FROM matched m, unnest(m.terms) AS t(term)),
scored AS (
  SELECT p.run_date, p.topic, p.article_id, p.published_ts,
         sum(CASE WHEN p.tf > 0 THEN
               ln(1 + (s.n - coalesce(d.df, 0) + 0.5) / (coalesce(d.df, 0) + 0.5))
               * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl))
             ELSE 0 END) AS score
  FROM per_term p JOIN day_stats s USING (run_date)
  LEFT JOIN dfs d ON d.run_date = p.run_date AND d.term = p.term
  GROUP BY p.run_date, p.topic, p.article_id, p.published_ts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_date, topic
                               ORDER BY round(score, 6) DESC, published_ts DESC,
                                        article_id) AS rank
  FROM scored)
"""

_COLLECT_SQL = _SCORED_SQL + r""",
top AS (
  SELECT r.*, strftime(r.run_date, '%Y-%m-%d') || '/' || r.topic || '/'
              || replace(e.title, ' ', '_') || '.json' AS object_key,
         e.title, e.description, e.published_at, e.content
  FROM ranked r JOIN elig e USING (article_id) WHERE r.rank <= 10),
staged AS (
  SELECT * FROM top
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY rank DESC) = 1)
"""

TOPIC_DAY_GRID_SQL = r"""
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '2026-03-02', DATE '2026-05-30', INTERVAL 1 DAY) AS g(d)),
topics AS (SELECT topic, min(topic_order) AS topic_order, min(query) AS query
           FROM topic_rules GROUP BY topic)
SELECT run_date, topic, topic_order, query,
       strftime(run_date, '%Y-%m-%d') || 'T00:00:00.000Z' AS from_ts,
       strftime(run_date + 1, '%Y-%m-%d') || 'T00:00:00.000Z' AS to_ts,
       strftime(run_date, '%Y-%m-%d') || '/' || topic AS folder
FROM days, topics
"""

DAY_WINDOW_FILTER_SQL = r"""
WITH t AS (
  SELECT article_id, published_at,
         CASE WHEN regexp_matches(published_at,
                   '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
              THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_ts
  FROM news_articles)
SELECT article_id, published_at, published_ts, CAST(published_ts AS DATE) AS run_date
FROM t
WHERE published_ts >= TIMESTAMP '2026-03-02 00:00:00'
  AND published_ts < TIMESTAMP '2026-05-31 00:00:00'
"""

LOCALE_REQUIRED_FILTER_SQL = r"""
SELECT DISTINCT article_id, source_name FROM news_articles
WHERE lang = 'en' AND country = 'us' AND title IS NOT NULL AND description IS NOT NULL
  AND content IS NOT NULL AND published_at IS NOT NULL
"""

TOPIC_MATCH_SQL = r"""
WITH arts AS (
  SELECT DISTINCT ON (article_id) article_id,
         list_transform(regexp_extract_all(concat_ws(' ', title, description),
                                           '[\p{L}\p{N}]+'), lambda x: lower(x)) AS words
  FROM news_articles),
topics AS (SELECT topic, list(terms) AS clauses FROM topic_rules GROUP BY topic),
m AS (
  SELECT a.article_id, t.topic,
         CAST(len(list_filter(t.clauses, lambda c: list_has_all(a.words, c))) AS INTEGER) AS n_clauses
  FROM arts a, topics t)
SELECT * FROM m WHERE n_clauses > 0
"""

RELEVANCE_SCORE_SQL = "WITH " + _SCORED_SQL + """
SELECT run_date, topic, article_id, score FROM scored
"""

TOP_K_PER_TOPIC_DAY_SQL = "WITH " + _SCORED_SQL + """
SELECT run_date, topic, CAST(rank AS INTEGER) AS rank, article_id, score
FROM ranked WHERE rank <= 10
"""

STAGE_ARTICLES_SQL = "WITH " + _ELIGIBLE_SQL + r"""
SELECT article_id, topic, run_date,
       strftime(run_date, '%Y-%m-%d') || '/' || topic || '/' || replace(title, ' ', '_')
         || '.json' AS object_key,
       title, description, published_at, content
FROM matched
"""

COLLECT_NEWS_SQL = "WITH " + _COLLECT_SQL + """
SELECT object_key, run_date, topic, CAST(rank AS INTEGER) AS rank, score, article_id,
       title, description, published_at, content
FROM staged
"""

COLLECT_NEWS_BACKFILL_SQL = COLLECT_NEWS_SQL + """
WHERE run_date BETWEEN DATE '2026-03-02' AND DATE '2026-05-30'
"""

STAGED_KEY_COLLISIONS_SQL = "WITH " + _ELIGIBLE_SQL + r""",
keyed AS (
  SELECT strftime(run_date, '%Y-%m-%d') || '/' || topic || '/' || replace(title, ' ', '_')
           || '.json' AS object_key, article_id
  FROM matched)
SELECT object_key, count(DISTINCT article_id) AS n_articles,
       list_sort(list(DISTINCT article_id)) AS article_ids
FROM keyed GROUP BY object_key HAVING count(DISTINCT article_id) >= 2
"""

MULTI_TOPIC_ARTICLES_SQL = "WITH " + _ELIGIBLE_SQL + """
SELECT article_id, run_date, CAST(count(*) AS INTEGER) AS n_topics,
       list(topic ORDER BY topic_order) AS topics
FROM matched GROUP BY article_id, run_date HAVING count(*) >= 2
"""

DAILY_TOPIC_COVERAGE_SQL = "WITH " + _ELIGIBLE_SQL + """,
days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '2026-03-02', DATE '2026-05-30', INTERVAL 1 DAY) AS g(d)),
c AS (SELECT run_date, topic, count(*) AS n_matches, count(DISTINCT source_name) AS n_sources
      FROM matched GROUP BY run_date, topic)
SELECT d.run_date, t.topic, coalesce(c.n_matches, 0) AS n_matches,
       coalesce(c.n_sources, 0) AS n_sources, coalesce(c.n_matches, 0) < 10 AS below_k
FROM days d CROSS JOIN topics t
LEFT JOIN c ON c.run_date = d.run_date AND c.topic = t.topic
"""

SOURCE_TOPIC_SHARE_SQL = "WITH " + _ELIGIBLE_SQL + """,
c AS (SELECT topic, source_name, count(*) AS n_articles FROM matched GROUP BY topic, source_name)
SELECT topic, source_name, n_articles,
       n_articles / sum(n_articles) OVER (PARTITION BY topic) AS share
FROM c
"""

LATE_ARRIVALS_SQL = "WITH " + _ELIGIBLE_SQL + """,
mm AS (SELECT DISTINCT article_id, run_date, ingested_at FROM matched),
l AS (SELECT run_date,
             epoch_us(ingested_at) - epoch_us(CAST(run_date + 1 AS TIMESTAMP)) AS late_us
      FROM mm)
SELECT run_date, count(*) AS n_matched, count(*) FILTER (WHERE late_us > 0) AS n_late,
       max(late_us) FILTER (WHERE late_us > 0) / 3600000000.0 AS max_late_hours
FROM l GROUP BY run_date
"""

RUN_ACCOUNTING_SQL = "WITH " + _COLLECT_SQL + r""",
acc AS (
  SELECT d.run_date, count(*) AS n_articles,
         count(*) FILTER (WHERE d.lang = 'en' AND d.country = 'us' AND d.title IS NOT NULL
                          AND d.description IS NOT NULL AND d.content IS NOT NULL) AS n_eligible,
         count(*) FILTER (WHERE d.article_id IN (SELECT article_id FROM matched)) AS n_matched
  FROM (SELECT *, CAST(published_ts AS DATE) AS run_date FROM dated
        WHERE published_ts IS NOT NULL) d
  GROUP BY d.run_date),
st AS (SELECT run_date, count(*) AS n_staged FROM staged GROUP BY run_date)
SELECT acc.run_date, n_articles, n_eligible, n_matched, coalesce(n_staged, 0) AS n_staged
FROM acc LEFT JOIN st USING (run_date)
"""

TOPIC_CLAUSE_YIELD_SQL = "WITH " + _COLLECT_SQL + r""",
rules AS (SELECT DISTINCT clause_id, topic, terms FROM topic_rules),
held AS (
  SELECT e.article_id, r.topic, r.clause_id,
         count(*) OVER (PARTITION BY e.article_id, r.topic) = 1 AS only
  FROM elig e, rules r WHERE list_has_all(e.words, r.terms))
SELECT r.clause_id, r.topic, count(h.article_id) AS n_matched,
       count(h.article_id) FILTER (WHERE h.only) AS n_only, count(s.article_id) AS n_staged,
       count(s.article_id) FILTER (WHERE h.only) AS n_staged_only
FROM rules r LEFT JOIN held h USING (clause_id)
LEFT JOIN staged s ON s.article_id = h.article_id AND s.topic = h.topic
GROUP BY r.clause_id, r.topic
"""

LAST_WRITE_WINS_SQL = r"""
SELECT object_key, arg_max(last_modified, last_modified) AS last_modified,
       arg_max(size, last_modified) AS size, arg_max(etag, last_modified) AS etag,
       count(DISTINCT last_modified) AS n_puts
FROM staged_objects GROUP BY object_key
"""


# ---------------------------------------------------------------- jobs

STAGED_PARTITIONS = ["run_date", "topic"]


def read_staged_table(spark: SparkSession, path: str) -> DataFrame:
    """A staged table written by the jobs below, without tombstone rows."""
    from newsflow.streaming.upsert import read_table_or_empty
    table = read_table_or_empty(spark, path, STAGED_SCHEMA)
    return table.filter(F.col("object_key").isNotNull()).select(*STAGED_COLUMNS)


def run_collect_news(articles: DataFrame, rules: DataFrame, out_path: str,
                     start: str | None = None, end: str | None = None) -> dict:
    """The collection job: stage the top articles into ``out_path``.

    Dates are validated before any Spark work.  The table is partitioned by
    run_date and topic; rows of touched partitions whose object key is written
    again are replaced, other keys stay (a bucket keeps objects nobody
    rewrites).  Returns the staged rows and per-day counts of articles read,
    eligible, matched and staged.
    """
    from newsflow.operators.staging import replace_by_key
    from newsflow.streaming.upsert import overwrite_partitions

    spark = articles.sparkSession
    if start is not None:
        first, last = parse_date_range(start, end)
        staged = backfill_frame(articles, rules, first, last)
    else:
        staged = collect_news_frame(articles, rules).withColumn("rank",
                                                               F.col("rank").cast("int"))
    staged = staged.checkpoint()
    cells = staged.select(*STAGED_PARTITIONS).distinct()
    existing = read_staged_table(spark, out_path).join(cells, STAGED_PARTITIONS, "left_semi")
    merged = replace_by_key(existing, staged)
    overwrite_partitions(merged.select(*[f.name for f in STAGED_SCHEMA]), out_path,
                         STAGED_PARTITIONS, "collect_merge")
    return {"staged": read_staged_table(spark, out_path),
            "accounting": accounting_frame(articles, rules, staged)}


def late_days(articles: DataFrame, done: DataFrame, first: dt.date, last: dt.date) -> set[dt.date]:
    """Days of ``done`` (run_date, seen_until) with eligible articles ingested after ``seen_until``.

    Only articles newer than the earliest ``seen_until`` are looked at.  A day without one was
    collected before there were any articles, so for it all of them are new.
    """
    since, unseen = done.agg(F.min(F.unix_micros("seen_until")), F.count_if(F.col("seen_until").isNull())).first()
    arrived = articles.filter(published_in(first, last))
    if not unseen:
        arrived = arrived.filter(F.col("ingested_at") > F.timestamp_micros(F.lit(since)))
    return {r.run_date for r in eligible_articles(arrived)
            .join(F.broadcast(done), "run_date")
            .filter("seen_until is null or ingested_at > seen_until")
            .select("run_date").distinct().collect()}


def run_backfill(articles: DataFrame, rules: DataFrame, out_path: str, start: str, end: str,
                 days_per_run: int = 7, max_runs: int | None = None) -> DataFrame:
    """Collect every day of ``[start, end]``, resuming after a stop.

    A finished day is collected again only if eligible articles of that day have been
    ingested since.

    Days are processed in groups of ``days_per_run``.  Each group's day
    partitions are overwritten as a whole (days left without rows get
    tombstones), then the group's days are appended to a progress table under
    ``out_path/_progress``; a restart skips the days recorded there.
    ``max_runs`` stops after that many groups (for scheduled slices).
    """
    import datetime as _dt

    from newsflow.streaming.upsert import (overwrite_partitions, read_table_or_empty,
                                           tombstones)

    first, last = parse_date_range(start, end)
    spark = articles.sparkSession
    progress = f"{out_path}/_progress"
    done = (read_table_or_empty(spark, progress, "run_date date, seen_until timestamp")
            .groupBy("run_date").agg(F.max("seen_until").alias("seen_until"))).checkpoint()
    # Both lists hold days of the range at most.
    recorded = {r.run_date for r in done.collect()}
    finished = recorded - (late_days(articles, done, first, last) if recorded else set())
    seen_until = articles.agg(F.max("ingested_at")).first()[0]
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    todo = [d for d in days if d not in finished]
    groups = [todo[i:i + days_per_run] for i in range(0, len(todo), days_per_run)]
    for n, group in enumerate(groups):
        if max_runs is not None and n >= max_runs:
            break
        staged = backfill_frame(articles, rules, group[0], group[-1]).filter(
            F.col("run_date").isin(group))
        grid = _grid(spark, rules, group[0], group[-1]).filter(
            F.col("run_date").isin(group)).select(*STAGED_PARTITIONS)
        empty = grid.join(staged.select(*STAGED_PARTITIONS), STAGED_PARTITIONS, "left_anti")
        merged = staged.select(*[f.name for f in STAGED_SCHEMA]).unionByName(
            tombstones(spark, STAGED_SCHEMA, empty))
        overwrite_partitions(merged, out_path, STAGED_PARTITIONS, "backfill_group",
                             reads_destination=False)
        (spark.createDataFrame([(d, seen_until) for d in group],
                               "run_date date, seen_until timestamp")
         .coalesce(1).write.mode("append").parquet(progress))
    return read_staged_table(spark, out_path).filter(
        F.col("run_date").between(F.lit(first), F.lit(last)))
