"""Judge documents by simple counts: fixed rules, then unusual combinations.

Each passing document becomes a point of four transformed statistics.  For every language and
source the smallest-determinant covariance is estimated: from a robust start, the mean and
covariance of the three quarters of points that lie closest are taken again and again until the
determinants stop shrinking.  Documents far from this core, by Mahalanobis distance, are rejected.
Rejected ones therefore hardly shape the measure that rejects them.  Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.common import materialize
from newsflow.operators.common import broadcast_if_bounded, evaluate_once

WHITE = r" \t\n\x0b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# The statistics that are compared, and the least standard deviation that each is taken to have.  Many
# sources have no symbols or repeated lines at all, and one must not make a document an outlier.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("ln(1 + n_symbols / n_words)", 0.05),
    "repeats": ("ln(1 + n_repeat_words / n_words)", 0.1),
    "lines": ("ln(1 + n_dup_lines)", 0.35),
}
# Of the chi-square distribution with one degree of freedom for each statistic.
MEDIAN, FAR = 3.357, 23.51
# Groups of one row each are sent to every task up to this many, about 20 MB.
SMALL_GROUPS = 100_000


def statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``doc_id``, the group columns and the counts of every text; null texts count as empty.

    ``n_words`` words between white space, ``word_chars`` their characters, ``n_symbols``
    characters such as # or $, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words within any three neighbouring words that occur again in the text.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    kept = [F.col(id_column).alias("doc_id"), *group_columns]
    split = evaluate_once(docs.select(*kept, F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("symbols"),
                                      words.alias("words"), lines.alias("lines")))
    hashed = evaluate_once(split.select("*", F.expr("""
        transform(slice(words, 1, greatest(size(words) - 2, 0)),
                  (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))""").alias("windows")))
    # Few texts repeat a window.  In those, sorting makes equal ones neighbours.
    ordered = evaluate_once(hashed.select("*", F.expr("""
        if(size(array_distinct(windows)) = size(windows), array(),
           sort_array(transform(windows, (hash, i) -> struct(hash, i as at))))""").alias("places")))
    covered = F.expr("""
        size(array_distinct(flatten(transform(
            filter(places, (p, i) -> coalesce(p.hash = get(places, i - 1).hash, false)
                                  or coalesce(p.hash = get(places, i + 1).hash, false)),
            p -> array(p.at, p.at + 1, p.at + 2)))))""")
    counts = [F.size("words"), F.length(F.array_join("words", "")), F.col("symbols"),
              F.size("lines") - F.size(F.array_distinct("lines")), covered]
    return ordered.select("doc_id", *group_columns, *[c.cast("long").alias(n) for n, c in zip(COUNTS, counts)])


def _grouped(points: DataFrame, columns: tuple[str, ...], least: int) -> DataFrame:
    """Add ``group``: the values of ``columns``, or fewer of them while a group has under ``least`` rows.

    So small sources of a language are judged together, and small languages too.
    """
    sizes = points.groupBy(*columns).agg(F.count("*").alias("rows"))
    group = F.lit(None).cast("string")
    for kept in range(len(columns), -1, -1):
        own = F.to_json(F.struct(F.lit(kept).alias("kept"), *columns[:kept]))
        # Rows that no finer group has taken yet.
        left = F.sum(F.when(group.isNull(), F.col("rows")).otherwise(0)).over(Window.partitionBy(own))
        taken = F.when(group.isNotNull(), group)
        sizes = sizes.select(*columns, "rows", (taken.when(left >= least, own) if kept else taken.otherwise(own))
                             .alias("group"))
        group = F.col("group")
    named = broadcast_if_bounded(sizes.select(*[F.col(c).alias(f"of_{c}") for c in columns], "group"), SMALL_GROUPS)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in columns])
    return points.join(named, same).drop(*[f"of_{c}" for c in columns])


def _factored(cores: DataFrame) -> DataFrame:
    """Turn ``group``, means ``m_i`` and covariances ``c_i_j`` into means, the triangular factor
    ``l_i_j`` of the covariance and the logarithm ``size`` of its determinant."""
    names = list(STATISTICS)
    for i in range(len(names)):
        for j in range(i + 1):
            inner = reduce(Column.__add__, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            rest = F.col(f"c_{i}_{j}") - inner
            cores = cores.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    size = reduce(Column.__add__, [2 * F.ln(f"l_{i}_{i}") for i in range(len(names))])
    return cores.withColumn("size", size).drop(*[c for c in cores.columns if c.startswith("c_")])


def _measured(points: DataFrame, cores: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each point from its group's core."""
    known = broadcast_if_bounded(cores, SMALL_GROUPS)
    found = points.join(known, "group")
    for i, name in enumerate(STATISTICS):
        inner = reduce(Column.__add__, [F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)], F.lit(0.0))
        found = found.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - inner) / F.col(f"l_{i}_{i}"))
    squares = reduce(Column.__add__, [F.col(f"z_{i}") ** 2 for i in range(len(STATISTICS))])
    return found.select(*points.columns, "size", squares.alias("distance"))


def fit(spark: SparkSession, points: DataFrame, core_share: float = 0.75, steps: int = 12) -> DataFrame:
    """The core of every ``group`` of ``points``: mean and factored covariance of its closest
    ``core_share``, after at most ``steps`` rounds."""
    names, floors = list(STATISTICS), [floor ** 2 for _, floor in STATISTICS.values()]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    quartiles = points.groupBy("group").agg(*[
        F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000).alias(name) for name in names])
    spread = [(F.get(name, F.lit(2)) - F.get(name, F.lit(0))) / 1.349 for name in names]
    cores = materialize(spark, _factored(quartiles.select(
        "group", *[F.get(name, F.lit(1)).alias(f"m_{i}") for i, name in enumerate(names)],
        *[(spread[i] ** 2 + floors[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs])), "cores")
    for _ in range(steps):
        measured = _measured(points, cores)
        reach = measured.groupBy("group").agg(F.percentile_approx("distance", core_share, 10_000).alias("reach"))
        near = measured.join(broadcast_if_bounded(reach, SMALL_GROUPS), "group").where("distance <= reach")
        cores = materialize(spark, _factored(near.groupBy("group").agg(
            F.max("size").alias("before"), *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) + (floors[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i, j in pairs])), "cores")
        if not cores.where("abs(size - before) > 1e-6").take(1):
            break
    return cores.drop("before")


def judge(spark: SparkSession, docs: DataFrame, least_words: int = 50, most_repeated: int = 50,
          least_group: int = 100, id_column: str = "doc_id", text_column: str = "text",
          group_columns: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: its counts (see :func:`statistics`), ``base_failed``, ``distance``, ``kept``.

    ``base_failed`` marks texts of under ``least_words`` words or with over ``most_repeated`` percent
    of them in repeated passages.  The others are ``kept`` unless their squared distance from the
    core of their language and source is one that a normal distribution exceeds once in ten thousand;
    ``distance`` is null for texts that failed.  Groups of under ``least_group`` documents are pooled.

    Null and empty texts fail.  Null languages or sources are groups of their own.  Repeated rows
    are judged each; an empty table gives no rows; further columns are ignored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = materialize(spark, statistics(docs, id_column, text_column, group_columns)
                          .withColumn("base_failed", failed), "document_counts")
    points = materialize(spark, _grouped(counted.where("not base_failed").select(
        "*", *[F.expr(made).alias(name) for name, (made, _) in STATISTICS.items()]), group_columns, least_group), "points")
    measured = _measured(points, fit(spark, points))
    # Cores are narrower than their groups; half of a normal group lies within MEDIAN.
    middle = measured.groupBy("group").agg(F.greatest(
        F.lit(1.0), F.percentile_approx("distance", 0.5, 10_000) / MEDIAN).alias("scale"))
    judged = measured.join(broadcast_if_bounded(middle, SMALL_GROUPS), "group").select(
        "doc_id", *COUNTS, "base_failed", (F.col("distance") / F.col("scale")).alias("distance"))
    failures = counted.where("base_failed").select("doc_id", *COUNTS, "base_failed",
                                                   F.lit(None).cast("double").alias("distance"))
    return judged.union(failures).withColumn("kept", F.coalesce(F.col("distance") <= FAR, F.lit(False)))
