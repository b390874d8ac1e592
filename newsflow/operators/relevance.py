"""BM25 relevance of matched articles and the top articles per day and topic.

Statistics are per publication day, so scoring one day never depends on the
others: a backfill equals the union of daily runs.  Corpus statistics are a
partial-then-final aggregation (map-side combine absorbs hot days); the
per-day statistics table has one row per day; it is broadcast to the matched
articles, which therefore are not shuffled by day before the top-k.
Scores are then computed inside each matched row with built-in higher-order
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.common import broadcast_if_bounded
from newsflow.session import checkpoint_root

K1 = 1.2
B = 0.75
# Rule terms are broadcast to the document-frequency join up to this many.
MAX_BROADCAST_TERMS = 100_000
# One row of statistics for each publication day; broadcast up to a century of them.
MAX_BROADCAST_DAYS = 36_525


def day_statistics(eligible: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ``run_date``: article count ``N``, mean length ``avgdl`` and a map of
    document frequencies of every rule term."""
    terms = rules.select(F.explode("terms").alias("term")).distinct()
    per_day = eligible.groupBy("run_date").agg(F.count(F.lit(1)).alias("N"),
                                                F.avg("dl").alias("avgdl"))
    doc_terms = eligible.select("run_date", F.explode(F.array_distinct("words")).alias("term"))
    df = (doc_terms.join(broadcast_if_bounded(terms, MAX_BROADCAST_TERMS), "term")
          .groupBy("run_date", "term").agg(F.count(F.lit(1)).alias("df")))
    df_maps = df.groupBy("run_date").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "df"))).alias("df_map"))
    return per_day.join(df_maps, "run_date", "left")


def day_counts(eligible: DataFrame, rules: DataFrame) -> DataFrame:
    """The same statistics as counts that can be added up as articles arrive.

    One row per ``run_date`` and rule ``term`` with the articles that have it, ``n``, and one without
    a term for all articles of the day and their ``n_words``.
    """
    terms = rules.select(F.explode("terms").alias("term")).distinct()
    days = eligible.groupBy("run_date").agg(F.count("*").alias("n"), F.sum("dl").alias("n_words")).select(
        "run_date", F.lit(None).cast("string").alias("term"), "n", "n_words")
    found = eligible.select("run_date", F.explode(F.array_distinct("words")).alias("term"))
    return days.unionByName(found.join(broadcast_if_bounded(terms, MAX_BROADCAST_TERMS), "term")
                            .groupBy("run_date", "term").agg(F.count("*").alias("n")), allowMissingColumns=True)


def added_statistics(counts: DataFrame) -> DataFrame:
    """:func:`day_statistics` from all :func:`day_counts` of the articles so far."""
    summed = counts.groupBy("run_date", "term").agg(F.sum("n").alias("n"), F.sum("n_words").alias("n_words"))
    whole = F.col("term").isNull()
    return summed.groupBy("run_date").agg(
        F.max(F.when(whole, F.col("n"))).alias("N"),
        F.max(F.when(whole, F.col("n_words") / F.col("n"))).alias("avgdl"),
        F.map_from_entries(F.collect_list(F.when(~whole, F.struct("term", F.col("n").alias("df"))))).alias("df_map"))


def bm25_score(words: str = "words", terms: str = "terms", dl: str = "dl") -> F.Column:
    """BM25 of the row's ``words`` against its topic ``terms`` with day stats."""
    def term_score(acc, t):
        tf = F.size(F.filter(F.col(words), lambda w: w == t))
        df = F.coalesce(F.element_at(F.col("df_map"), t), F.lit(0))
        idf = F.log(F.lit(1.0) + (F.col("N") - df + F.lit(0.5)) / (df + F.lit(0.5)))
        norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col(dl) / F.col("avgdl"))
        return acc + F.when(tf > 0, idf * tf * F.lit(K1 + 1) / norm).otherwise(F.lit(0.0))
    return F.aggregate(F.col(terms), F.lit(0.0).cast("double"), term_score)


def relevance_score(matched: DataFrame, eligible: DataFrame, rules: DataFrame,
                    max_days: int | None = None) -> DataFrame:
    """``matched`` (eligible rows × topics with ``terms``) plus a BM25 ``score``.

    ``max_days`` is given where ``eligible`` is known to hold that many days at most.  The statistics
    then need no count before they are broadcast, so they are planned together with the matches and
    both use the same shuffled articles.
    """
    if max_days is not None and max_days <= MAX_BROADCAST_DAYS:
        return _with_score(matched, F.broadcast(day_statistics(eligible, rules)))
    # Written out first, so that counting and broadcasting them doesn't compute them again.
    checkpoint_root(eligible.sparkSession)
    return score_matches(matched, day_statistics(eligible, rules).checkpoint())


def score_matches(matched: DataFrame, stats: DataFrame) -> DataFrame:
    """``matched`` plus a BM25 ``score`` under given day statistics."""
    return _with_score(matched, broadcast_if_bounded(stats, MAX_BROADCAST_DAYS))


def _with_score(matched: DataFrame, stats: DataFrame) -> DataFrame:
    return (matched.join(stats, "run_date")
            .withColumn("score", bm25_score())
            .drop("N", "avgdl", "df_map"))


def rank_order() -> list[F.Column]:
    return [F.round("score", 6).desc(), F.col("published_ts").desc(), F.col("article_id").asc()]


def top_k_per_topic_day(scored: DataFrame, k: int = 10) -> DataFrame:
    """Rank within each (run_date, topic) and keep ranks 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, applied before the
    shuffle as well as after it, so a hot day sends at most k rows per topic
    from each mapper.
    """
    w = Window.partitionBy("run_date", "topic").orderBy(*rank_order())
    return (scored.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))
