"""Approximate nearest neighbours with balanced posting lists.

A sample of the vectors is halved again and again into lists of equal size.  Every
vector joins the list whose centre is nearest and, near a boundary, its neighbours too.
Centres are found by walking a graph that links each to those around it.  A query reads
the lists whose centres are nearly as close as the closest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow, materialize
from newsflow.session import ship_package


def _halve(vectors: np.ndarray, most: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Centres of equal halves, until no list holds more than ``most`` vectors."""
    if len(vectors) <= most:
        return [vectors.mean(axis=0)]
    pair = vectors[rng.choice(len(vectors), 2, replace=False)]
    for _ in range(6):
        lean = vectors @ (pair[1] - pair[0])
        half = np.argpartition(lean, len(lean) // 2)
        parts = vectors[half[:len(half) // 2]], vectors[half[len(half) // 2:]]
        pair = np.stack([p.mean(axis=0) for p in parts])
    return _halve(parts[0], most, rng) + _halve(parts[1], most, rng)


def _square_distances(points: np.ndarray, own: np.ndarray) -> np.ndarray:
    """From each point to each of its ``own`` vectors (one row of them for each point)."""
    return ((own - points[:, None, :]) ** 2).sum(axis=2)


@dataclass
class CentreGraph:
    """List centres, each linked to its nearest others."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray, degree: int = 24) -> CentreGraph:
        links = [np.argsort(((centres - c) ** 2).sum(axis=1), kind="stable")[1:degree + 1] for c in centres]
        # A link back from one random centre keeps the graph connected.
        rng = np.random.default_rng(0)
        far = rng.integers(0, len(centres), (len(centres), 4))
        return cls(centres, np.concatenate((np.array(links).reshape(len(centres), -1), far), axis=1),
                   rng.permutation(len(centres))[:32])

    def nearest(self, points: np.ndarray, count: int, beam: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """About the ``count`` nearest centres of each point, nearest first, and their distances.
        The walk keeps at least ``beam`` centres, as a narrow one can end far from the nearest."""
        wanted, count = min(count, len(self.centres)), min(max(count, beam), len(self.centres))
        found = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        before = None
        while True:
            seen = np.sort(found, axis=1)
            again = np.concatenate((np.zeros((len(seen), 1), bool), seen[:, 1:] == seen[:, :-1]), axis=1)
            far = np.where(again, np.inf, _square_distances(points, self.centres[seen]))
            order = np.argsort(far, axis=1, kind="stable")[:, :count]
            best, near = np.take_along_axis(seen, order, 1), np.take_along_axis(far, order, 1)
            if before is not None and before.shape == best.shape and (before == best).all():
                return best[:, :wanted], np.sqrt(near[:, :wanted])
            before = best
            found = np.concatenate((best, self.links[best[:, :16]].reshape(len(best), -1)), axis=1)


def build_index(vectors: DataFrame, sample_rows: int = 40_000, list_rows: int | None = None, most_lists: int = 8192) -> CentreGraph:
    """Fit list centres to a random sample of about ``sample_rows`` vectors, so that a list gets
    about ``list_rows`` of all vectors, or more where that would need over ``most_lists`` lists.
    Without a number, lists grow with the square root of the table, so that a fixed number of
    lists keeps finding the neighbours."""
    total = vectors.count()
    list_rows = list_rows or max(128, int(total ** 0.5))
    sample = vectors.where(F.rand(5) < sample_rows / max(total, 1)).select("vector").toPandas()["vector"]
    if not len(sample):
        sample = vectors.limit(1).select("vector").toPandas()["vector"]
    lists = min(most_lists, max(1, -(-total // list_rows)), len(sample))
    return CentreGraph.build(np.array(_halve(np.stack(sample), -(-len(sample) // lists), np.random.default_rng(0))))


def _assign(spark: SparkSession, df: DataFrame, graph: CentreGraph, ratio: float, most: int) -> DataFrame:
    """``df`` (``id``, ``vector``) once for each list whose centre is at most ``ratio`` times as
    far as the nearest, among the ``most`` nearest."""
    shared = spark.sparkContext.broadcast(graph)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                lists, far = shared.value.nearest(np.stack(part.column(1).to_numpy(zero_copy_only=False)), most)
                row, place = np.nonzero(far <= ratio * far[:, :1])
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, place].astype(np.int32)), *part.columns],
                                                 names=["list", "id", "vector"])

    return map_arrow(df.select("id", "vector"), run, "list int, id long, vector array<double>")


def search(spark: SparkSession, vectors: DataFrame, queries: DataFrame, neighbours: int = 10,
           probes: int = 128, probe_ratio: float = 1.5, copy_ratio: float = 1.05, copies: int = 4,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The nearest of ``vectors`` to each row of ``queries`` by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the exact distance in double
    precision), ties to the smaller id.  A row is no neighbour of its own id.  Vectors that are
    null, zero, of another length than most, or hold a null or a number that isn't finite take no
    part, and neither do null ids.
    """
    def usable(df: DataFrame) -> DataFrame:
        slim = df.select(F.col(id_column).cast("long").alias("id"),
                         F.col(vector_column).cast("array<double>").alias("vector"))
        return slim.where("id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> "
                          "x is not null and not isnan(x) and abs(x) < double('infinity'))")

    everything = usable(vectors)
    width = everything.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitting = F.size("vector") == width["w"]
    # Equal vectors are searched once.  Of their ids only the smallest can be among the nearest,
    # one more than asked for since a query leaves itself out.
    ranked = everything.where(fitting).withColumn("copy", F.expr(
        "row_number() over (partition by vector order by id)")).where(F.col("copy") <= neighbours + 1)
    distinct = materialize(spark, ranked.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
                           .select(F.col("ids")[0].alias("id"), "vector", "ids"), "distinct_vectors")
    asked = materialize(spark, usable(queries).where(fitting).select("id", "vector"), "queries")
    points = asked.groupBy("vector").agg(F.min("id").alias("id"))
    graph = build_index(distinct)

    def nearest(key: tuple, own: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(stored):
            matrix, ids = np.stack(stored["vector"]), stored["id"].to_numpy()
            for query, point in zip(own["id"], own["vector"]):
                far = np.sqrt(((matrix - point) ** 2).sum(axis=1))
                most = min(neighbours + 1, len(far))
                kept = np.flatnonzero(far <= np.partition(far, most - 1)[most - 1])
                kept = kept[np.lexsort((ids[kept], far[kept]))][:most]
                found.append(pd.DataFrame({"point": query, "id": ids[kept], "score": far[kept]}))
        return pd.concat(found) if found else pd.DataFrame({"point": [], "id": [], "score": []})

    ship_package(spark)
    posted = _assign(spark, distinct, graph, copy_ratio, copies)
    probed = _assign(spark, points, graph, probe_ratio, probes)
    hits = probed.groupBy("list").cogroup(posted.groupBy("list")).applyInPandas(
        nearest, "point long, id long, score double").distinct()
    best = "row_number() over (partition by {} order by score, id)"
    near = (hits.withColumn("rank", F.expr(best.format("point"))).where(F.col("rank") <= neighbours + 1)
            .select("point", "id", "score").join(distinct.select("id", "ids"), "id")
            .select("point", "score", F.explode("ids").alias("id")))
    named = asked.join(points.withColumnRenamed("id", "point"), "vector").select(F.col("id").alias("query_id"), "point")
    return (named.join(near, "point").where("id <> query_id")
            .withColumn("rank", F.expr(best.format("query_id"))).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
