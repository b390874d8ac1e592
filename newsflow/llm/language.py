"""Identify a document's language with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three letters is
the product of their vectors, each rotated by its place, and a text is the sum over
its runs.  Languages are sums of labelled texts; a document gets the language whose
vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow

DIMENSIONS = 512
UNDETERMINED = "und"
KEPT_RUNS = 40_000
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


class Profiles:
    """Turns texts into vectors; keeps the vectors of letter runs seen before."""

    def __init__(self) -> None:
        self.letter: dict[int, np.ndarray] = {}
        self.place: dict[int, int] = {}
        self.runs = np.empty((KEPT_RUNS, DIMENSIONS), np.float32)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letter:
            signs = np.random.default_rng(code).integers(0, 2, DIMENSIONS)
            self.letter[code] = (2 * signs - 1).astype(np.float32)
        return self.letter[code]

    def _run(self, code: int) -> np.ndarray:
        a, b, c = code >> 42, code >> 21 & 0x1FFFFF, code & 0x1FFFFF
        return np.roll(self._letter(a), 2) * np.roll(self._letter(b), 1) * self._letter(c)

    def vector(self, text: str | None) -> np.ndarray | None:
        """The text's vector with length 1; None if it has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            return None
        codes = np.where(letter, codes, _SPACE).astype(np.int64)
        codes = np.concatenate(([_SPACE], codes, [_SPACE]))
        codes = codes[np.concatenate(([True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)))]
        runs, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        total = np.zeros(DIMENSIONS, np.float64)
        for at in range(0, len(runs), KEPT_RUNS // 2):
            total += counts[at:at + KEPT_RUNS // 2].astype(np.float32) @ self._vectors(
                runs[at:at + KEPT_RUNS // 2].tolist())
        return total / max(np.linalg.norm(total), 1e-12)

    def _vectors(self, runs: list[int]) -> np.ndarray:
        new = [r for r in runs if r not in self.place]
        if len(self.place) + len(new) > KEPT_RUNS:
            self.place.clear()
            new = runs
        for run in new:
            self.place[run] = len(self.place)
            self.runs[self.place[run]] = self._run(run)
        return self.runs[[self.place[r] for r in runs]]


@lru_cache(maxsize=1)
def _profiles() -> Profiles:
    return Profiles()


def fit(spark: SparkSession, labelled: DataFrame, per_language: int = 2000,
        text_column: str = "text", label_column: str = "lang") -> dict[str, np.ndarray]:
    """A vector for each language of ``labelled``.

    Learns from about ``per_language`` random texts of each language.  Rows without a label or a letter are left out.
    """
    rows = labelled.select(F.col(label_column).cast("string").alias("lang"),
                           F.col(text_column).cast("string").alias("text")).where("lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    sample = rows.where(F.rand(7) < share[F.col("lang")])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = _profiles().vector(text.as_py())
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()),
             pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "total"])

    # A row for each language and task that read sampled texts: never more than the sample.
    found: dict[str, np.ndarray] = {}
    for row in map_arrow(sample, add_up, "lang string, total array<double>").collect():
        found[row.lang] = found.get(row.lang, 0) + np.array(row.total)
    return {lang: v / max(np.linalg.norm(v), 1e-12) for lang, v in sorted(found.items())}


def _best(text: str | None, names: list[str], vectors: np.ndarray) -> tuple[str, float]:
    vector = _profiles().vector(text) if names else None
    if vector is None:
        return UNDETERMINED, 0.0
    cosines = vectors @ vector
    best = int(cosines.argmax())
    return names[best], float(min(max(cosines[best], 0.0), 1.0))


def identify(spark: SparkSession, docs: DataFrame, languages: dict[str, np.ndarray],
             id_column: Column | str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    ``score`` is the cosine with the language's vector, at least 0.  A null text, one without
    a letter, or any text if no language is known is ``und`` with score 0.  Equal cosines go
    to the first language by name.
    """
    shared = spark.sparkContext.broadcast((list(languages), np.array(list(languages.values()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors = shared.value
        for batch in batches:
            chosen, scores = [], []
            for text in batch.column(1):
                name, score = _best(text.as_py(), names, vectors)
                chosen.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chosen, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string"))
    return map_arrow(slim, run, "doc_id long, lang_pred string, score double")


def keep_identified(spark: SparkSession, docs: DataFrame, languages: dict[str, np.ndarray],
                    text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a letter.

    Every such text is taken to be in one of the known languages; if none is known, it is kept too."""
    shared = spark.sparkContext.broadcast((list(languages), np.array(list(languages.values()))))
    column = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(column).to_pylist()
            yield batch.filter(pa.array([_best(text, *shared.value)[0] != UNDETERMINED if shared.value[0]
                                         else any(map(str.isalpha, text or "")) for text in texts], pa.bool_()))

    return map_arrow(docs, run, docs.schema)
