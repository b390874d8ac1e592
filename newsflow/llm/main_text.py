"""Extract the main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow
from newsflow.llm.page_examples import labelled_pages
from newsflow.llm.page_tree import ContentModel, Forest, Tree

PAGES_TOGETHER = 256


def fit(pages: int = 1500, seed: int = 0) -> ContentModel:
    """A content model trained on that many labelled example pages."""
    trees = labelled_pages(pages, seed)
    model = ContentModel()
    model.fit(trees, [t.labels for t in trees])
    return model


def texts(pages: list[str], model: ContentModel) -> list[str]:
    """The content blocks of each page, one to a line."""
    trees = [Tree(p) for p in pages]
    if not trees:
        return []
    forest = Forest(trees)
    chance, _ = model.marginals(forest)
    return ["\n".join(text for node, text in tree.blocks if chance[start + node] > 0.5)
            for tree, start in zip(trees, forest.starts)]


def extract(spark: SparkSession, pages: DataFrame, model: ContentModel, id_column: str = "page_id",
            url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row.

    White space within a block becomes one space.  A null, empty or text-less page has an
    empty text.  Repeated rows stay.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_TOGETHER):
                part = batch.slice(at, PAGES_TOGETHER)
                found = texts([p or "" for p in part.column(2).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.string())],
                                                 names=["page_id", "url", "text"])

    slim = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.col(html_column).cast("string").alias("html"))
    return map_arrow(slim, run, "page_id long, url string, text string")
