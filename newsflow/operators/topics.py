"""Topic rules: the catalogue, the day-by-topic request grid and rule matching.

A topic's rule is a disjunction of clauses; a clause holds when every one of
its lower-case terms is among an article's words.  The rule table is tiny and
fixed, so matching broadcasts it (after checking its size) and evaluates every
topic's clauses inside the article row: no shuffle of the article side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.common import bounded_broadcast, broadcast_if_bounded

# Above this many topics, clauses are looked up by their rarest term instead of being
# broadcast and evaluated per article.
MAX_BROADCAST_TOPICS = 300
# Above this many clauses the "matches any topic" test looks them up too, instead
# of using one broadcast row holding every clause.
MAX_BROADCAST_CLAUSES = 1_000
# Terms or clauses of the index that is sent to every task, about 100 MB.
MAX_INDEXED_TERMS = 1_000_000


def topic_catalog(rules: DataFrame) -> DataFrame:
    """One row per topic: order, query, its clauses and its distinct terms."""
    return (rules.groupBy("topic")
            .agg(F.min("topic_order").alias("topic_order"),
                 F.min("query").alias("query"),
                 F.collect_list("terms").alias("clauses"))
            .withColumn("terms", F.array_distinct(F.flatten("clauses"))))


def date_range_frame(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]`` as ``run_date``, generated by Spark."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end),
                                         F.expr("INTERVAL 1 DAY"))).alias("run_date")))


def topic_day_grid(spark: SparkSession, rules: DataFrame, start: dt.date,
                   end: dt.date) -> DataFrame:
    """Each day with each topic, its rule, ISO request bounds and staging folder."""
    topics = topic_catalog(rules).select("topic", "topic_order", "query")
    days = date_range_frame(spark, start, end)
    fmt = "yyyy-MM-dd'T'00:00:00.000'Z'"
    # The grid is days x topics; the topic side is broadcast within its bound.
    return (days.crossJoin(broadcast_if_bounded(topics, MAX_BROADCAST_TOPICS))
            .select("run_date", "topic", "topic_order", "query",
                    F.date_format("run_date", fmt).alias("from_ts"),
                    F.date_format(F.date_add("run_date", 1), fmt).alias("to_ts"),
                    F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit("/"),
                             F.col("topic")).alias("folder")))


def _clauses_holding(words_col: str = "words"):
    """Clauses whose terms all occur; one without terms never holds."""
    return F.filter("clauses", lambda c: (F.size(c) > 0)
                    & (F.size(F.array_except(c, F.col(words_col))) == 0))


def _with_rule_words(docs: DataFrame, rules: DataFrame, words_col: str) -> DataFrame:
    """``docs`` with ``_known``: their words that some rule names.

    Only these can decide whether a clause holds, and they are few, so testing every clause
    against them is cheap.
    """
    terms = rules.agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("_terms"))
    return (docs.join(F.broadcast(terms), how="cross")
            .withColumn("_known", F.array_intersect(words_col, "_terms")).drop("_terms"))


def keep_matching(docs: DataFrame, rules: DataFrame, words_col: str = "words") -> DataFrame:
    """Rows of ``docs`` that :func:`topic_match` can return; repeated rows stay repeated.

    All rows are returned if there are too many topics to test them inside each row.
    """
    small = bounded_broadcast(topic_catalog(rules).select("clauses"), MAX_BROADCAST_TOPICS)
    if small is None:
        return docs
    return (_with_rule_words(docs, rules, words_col)
            .join(small, F.size(_clauses_holding("_known")) > 0, "left_semi").drop("_known"))


def topic_match(docs: DataFrame, rules: DataFrame, words_col: str = "words") -> DataFrame:
    """Rows of ``docs`` (which carry ``words``) once per topic whose rule holds.

    Adds ``topic``, ``topic_order``, ``terms`` (the topic's distinct terms) and
    ``n_clauses`` (clauses that hold).  ``docs`` must be distinct per article.
    """
    catalog = topic_catalog(rules).select("topic", "topic_order", "clauses", "terms")
    small = bounded_broadcast(catalog, MAX_BROADCAST_TOPICS)
    if small is not None:
        holding = F.size(_clauses_holding("_known"))
        return (_with_rule_words(docs, rules, words_col).join(small, holding > 0, "inner")
                .withColumn("n_clauses", holding)
                .drop("clauses", "_known"))
    return _topic_match_by_term(docs, rules, catalog, words_col)


def clauses_held(docs: DataFrame, clauses: DataFrame, words_col: str = "words") -> DataFrame:
    """(article_id, topic, clause_id, only) for every clause that holds; ``only`` says that no
    other clause of its topic does."""
    topics = bounded_broadcast(clauses.groupBy("topic").agg(
        F.collect_list(F.struct("clause_id", "terms")).alias("_clauses")), MAX_BROADCAST_TOPICS)
    if topics is None:
        found = _held_by_rarest_term(docs, clauses, words_col).groupBy("article_id", "topic").agg(
            F.collect_list("clause_id").alias("_ids"))
        return found.select("article_id", "topic", F.explode("_ids").alias("clause_id"), (F.size("_ids") == 1).alias("only"))
    held = F.filter("_clauses", lambda c: (F.size(c["terms"]) > 0) & (
        F.size(F.array_except(c["terms"], F.col(words_col))) == 0))
    found = docs.select("article_id", words_col).join(topics, how="cross").select(
        "article_id", "topic", held.alias("_held"))
    return found.select("article_id", "topic", F.explode("_held.clause_id").alias("clause_id"),
                        (F.size("_held") == 1).alias("only"))


def _held_by_rarest_term(docs: DataFrame, clauses: DataFrame, words_col: str) -> DataFrame:
    """(article_id, topic, clause_id) for every clause that holds, for any number of clauses.

    A clause is looked up by its rarest term only, and the few articles that have it are checked for
    all its terms.  Words that many articles share are the rarest of hardly any clause, so they
    bring up nothing, and the articles are not shuffled while the index can be broadcast.
    """
    terms = clauses.select("topic", "clause_id", F.array_distinct("terms").alias("terms"),
                           F.explode(F.array_distinct("terms")).alias("term"))
    known = broadcast_if_bounded(terms.select("term").distinct(), MAX_INDEXED_TERMS)
    words = docs.select("article_id", words_col, F.explode(F.array_distinct(words_col)).alias("term"))
    spread = words.select("term").join(known, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_articles"))
    # A term that no article has is the rarest of all, and spares its clause every check.
    rarest = F.min_by("term", F.struct(F.coalesce("n_articles", F.lit(0)), "term")).alias("term")
    index = terms.join(spread, "term", "left").groupBy("topic", "clause_id", "terms").agg(rarest)
    return (words.join(broadcast_if_bounded(index, MAX_INDEXED_TERMS), "term")
            .filter(F.size(F.array_except("terms", words_col)) == 0).select("article_id", "topic", "clause_id"))


def _clauses_held_by_term(docs: DataFrame, rules: DataFrame, words_col: str) -> DataFrame:
    """(article_id, topic, n_clauses) for every topic with a holding clause."""
    return (_held_by_rarest_term(docs, rules, words_col)
            .groupBy("article_id", "topic").agg(F.count("*").cast("int").alias("n_clauses")))


def _topic_match_by_term(docs: DataFrame, rules: DataFrame, catalog: DataFrame,
                         words_col: str) -> DataFrame:
    """Matching for rule sets too large to test whole inside each article."""
    held = _clauses_held_by_term(docs, rules, words_col)
    return (docs.join(held, "article_id")
            .join(catalog.select("topic", "topic_order", "terms"), "topic"))


def matches_any_topic(docs: DataFrame, rules: DataFrame, words_col: str = "words",
                      max_clauses: int = MAX_BROADCAST_CLAUSES) -> DataFrame:
    """``docs`` with a boolean ``matched``: some clause of some topic holds.

    Within the clause bound every clause is gathered into one broadcast row
    and tested inside each article row; beyond it, matching articles are found
    by the term join and flagged by an article-id join.
    """
    if rules.limit(max_clauses + 1).count() <= max_clauses:
        every = rules.agg(F.collect_list("terms").alias("clauses"))
        return (docs.join(F.broadcast(every), how="cross")
                .withColumn("matched", F.size(_clauses_holding(words_col)) > 0)
                .drop("clauses"))
    hits = (_clauses_held_by_term(docs, rules, words_col).select("article_id").distinct()
            .withColumn("_hit", F.lit(True)))
    return (docs.join(hits, "article_id", "left")
            .withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))
