"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``.  Every round links each node's larger neighbours,
    then its smaller ones, to its smallest neighbour, until each component is a star
    around its smallest node.  The number of rounds grows with the logarithm of a
    component's size.  Rounds are written out, which keeps plans short.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())

    def least_neighbour(df: DataFrame, extra: str) -> DataFrame:
        """``df`` (u, v) with ``m``, the smallest of u and its v."""
        mins = df.groupBy("u").agg(F.min("v").alias("m")).select(
            F.col("u").alias("w"), F.least("u", "m").alias("m"))
        return df.join(mins, F.col("u") == F.col("w")).where(extra)

    tree = materialize(spark, edges.where("a <> b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(), "links")
    before = state(tree)
    while before[0]:
        both = tree.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(
            tree.select(F.col("parent").alias("u"), F.col("child").alias("v")))
        large = least_neighbour(both, "v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = least_neighbour(large, "v < u").select(
            F.explode(F.array(F.struct(F.col("u").alias("child"), F.col("m").alias("parent")),
                              F.struct(F.col("v").alias("child"), F.col("m").alias("parent")))).alias("e"))
        tree = materialize(spark, small.select("e.*").where("child <> parent").distinct(), "links")
        after = state(tree)
        if after == before:
            break
        before = after
    return tree.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        tree.select("parent", "parent").distinct())
