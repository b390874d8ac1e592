"""Score whole documents by their log-likelihood under models of the corpus.

The counts of every training word are gathered with Spark.  The most frequent words
travel to the workers with the recurrent model; all others are looked up by a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow, materialize
from newsflow.llm.gated_model import GatedModel

# Words hold no white space, so this can't be one.
END = " "
OPEN_CLASSES = 64
# Bytes of text that a worker splits into words at once.
TOGETHER = 4_000_000
COUNTED_TOGETHER = 32_000_000
# Tokens that a training task gathers before it learns from them.
STREAM_TOKENS = 60_000


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words between ASCII white space with A-Z in lower case, and the text each is from."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten()
    # White space at either side of a text leaves an empty word there.
    there = pc.greater(pc.binary_length(words), 0)
    return pc.list_parent_indices(lists).filter(there).to_numpy(), words.filter(there)


def tokens(text: str | None) -> list[bytes]:
    """The words of one text; the end is not included."""
    return split_words(pa.array([text], pa.string()))[1].cast(pa.binary()).to_pylist()


def _parts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Runs of whole texts that begin within the same ``size`` bytes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


def open_class(word: bytes) -> int:
    """The class of a word that is not among the frequent ones, by its last bytes."""
    return zlib.crc32(word[-3:]) % OPEN_CLASSES


def word_counts(spark: SparkSession, docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts; END counts the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _parts(batch.column(0), COUNTED_TOGETHER):
                words, n = split_words(texts)[1].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([words, n], names=["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([len(batch)], pa.int64())], names=["word", "n"])

    counted = map_arrow(docs.select(F.col(text_column).cast("string")), run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Scorer:
    """What a worker needs: the model, the known words with their token codes and counts,
    the summed counts of each open class, and how many tokens the model learned from."""

    model: GatedModel
    words: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    class_totals: np.ndarray
    learned_tokens: int = 0

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, pa.Array]:
        """For each text its token codes with the end, three sums (known tokens, the logarithms
        of their counts, and what open classes add to the score), and the words to look up
        elsewhere."""
        rows, words = split_words(texts)
        found = words.dictionary_encode()
        at = found.indices.to_numpy()
        # Everything is looked up once for each different word.
        places = pc.index_in(found.dictionary, self.words).fill_null(-1).to_numpy()
        codes, unknown = self.codes[places], places < 0
        codes[unknown] = [self.model.frequent + open_class(w) for w in
                          found.dictionary.filter(pa.array(unknown)).cast(pa.binary()).to_numpy(zero_copy_only=False)]
        counts = np.where(unknown, 0, self.counts[places])
        logs, opened = np.log10(counts + 1.0), codes >= self.model.frequent
        within = np.zeros(len(places))
        within[opened] = logs[opened] - np.log10(self.class_totals[codes[opened] - self.model.frequent])
        sums = np.stack([np.bincount(rows, v[at], len(texts)) for v in (counts > 0, logs, within)], axis=1)
        sums[:, :2] += self.counts[0] > 0, np.log10(self.counts[0] + 1.0)
        line = np.zeros(len(at) + len(texts), np.int64)
        line[np.arange(len(at)) + rows] = codes[at]
        ends = np.cumsum(np.bincount(rows, minlength=len(texts)) + 1)
        elsewhere = unknown[at]
        starts = np.append(0, np.cumsum(np.bincount(rows[elsewhere], minlength=len(texts))))
        rest = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words.filter(pa.array(elsewhere)))
        return np.split(line, ends[:-1]), sums, rest


def _commonest(counts: DataFrame, most: int) -> list[Row]:
    """At most ``most`` of the words with the highest counts, highest first.

    A histogram over the size of the counts, a few hundred rows, sets the least count, so that
    no task sends words that the driver would drop.
    """
    size = F.floor(F.log2("n") * 16)
    least, room = None, most
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r["size"]
    if least is None:
        return []
    return sorted(counts.where(size >= least).collect(), key=lambda r: (-r.n, r.word))


def _add(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def _weighted(row: Row) -> tuple:
    return row.n, row.n * np.frombuffer(row.weights, np.float32).astype(np.float64)


def _train(spark: SparkSession, texts: DataFrame, scorer: Scorer, rounds: int, passes: int) -> None:
    """Train the recurrent model inside tasks, on every text ``passes`` times.

    Each round takes its share of the texts.  All tasks start it from the same weights, and
    the mean of what they end with, by tokens read, starts the next.
    """
    shared = spark.sparkContext.broadcast(scorer)
    weights = scorer.model.weights
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights)
        rate = 0.01 * (1 - turn / rounds)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = copy(shared.value.model)
            model.weights = {k: w.copy() for k, w in start.value.items()}

            def streams() -> Iterator[np.ndarray]:
                held, size = [], 0
                for batch in batches:
                    for part in _parts(batch.column(0), TOGETHER):
                        for codes in shared.value.encode(part)[0]:
                            held.append(codes)
                            size += len(codes)
                            if size >= STREAM_TOKENS:
                                yield from [np.concatenate(held)] * passes
                                held, size = [], 0
                if held:
                    yield from [np.concatenate(held)] * passes

            n = model.fit(streams(), rate)
            if n:
                flat = np.concatenate([w.ravel() for w in model.weights.values()])
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([flat.tobytes()], pa.binary())],
                                                 names=["n", "weights"])

        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        # Sums are formed on the executors, so few of them reach the driver.
        n, flat = map_arrow(own, run, "n long, weights binary").rdd.map(_weighted).treeAggregate((0, 0.0), _add, _add)
        if n:
            ends = np.cumsum([w.size for w in weights.values()])[:-1]
            weights = {k: part.reshape(w.shape).astype(np.float32)
                       for (k, w), part in zip(weights.items(), np.split(flat / n, ends))}
            scorer.learned_tokens += n
    scorer.model.weights = weights


def fit(spark: SparkSession, train: DataFrame, counts: DataFrame, text_column: str = "text",
        frequent_words: int = 4096, known_words: int = 150_000, rounds: int = 4,
        steps: int = 500) -> Scorer:
    """Train the recurrent model on all texts of ``train``, in ``rounds`` parts.

    ``counts`` comes from :func:`word_counts` over all of ``train``.  The ``frequent_words``
    commonest words have token codes of their own; the workers hold at most ``known_words`` of
    the commonest.  A small corpus is read again until it makes ``steps`` steps of 2,048 tokens.
    """
    top = _commonest(counts.where(F.col("word") != END), known_words)
    ends = counts.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    words = [END.encode(), *[r.word.encode() for r in top]]
    numbers = np.array([ends, *[r.n for r in top]], np.int64)
    frequent = min(frequent_words, len(words))
    codes = np.arange(len(words))
    codes[frequent:] = [frequent + open_class(w) for w in words[frequent:]]
    kind = F.crc32(F.substring(F.col("word").cast("binary"), -3, 3)) % OPEN_CLASSES
    sums = np.zeros(OPEN_CLASSES)
    for r in counts.where(F.col("word") != END).groupBy(kind.alias("kind")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        sums[r.kind] = r.n
    # The frequent words are in the sums too, but have classes of their own.
    for word, n in zip(words[1:frequent], numbers[1:frequent]):
        sums[open_class(word)] -= n + 1
    scorer = Scorer(GatedModel(numbers[:frequent], sums), pa.array(words, pa.binary()).cast(pa.string()), codes,
                    numbers, sums + 1)
    tokens_there = counts.agg(F.sum("n")).first()[0]
    if tokens_there:
        _train(spark, train.select(F.col(text_column).cast("string").alias("text")), scorer, rounds,
               passes=-(-steps * 2048 // tokens_there))
    return scorer


def score(spark: SparkSession, docs: DataFrame, counts: DataFrame, scorer: Scorer,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (smoothed word frequencies)
    and ``score`` (the recurrent model).  A null text is an empty one, which is just an end.
    An unseen word has the chance of one word seen zero times in its class.
    """
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, vocabulary = int(size[0]), int(size[1])
    shared = spark.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not len(batch):
                continue
            codes, sums, rest = zip(*map(own.encode, _parts(batch.column(1), TOGETHER)))
            texts, sums = [*chain(*codes)], np.concatenate(sums)
            found = own.model.score(texts) / np.log(10) + sums[:, 2]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(batch))), batch.column(0),
                 pa.array([len(t) for t in texts], pa.int64()), pa.array(sums[:, 0].astype(np.int64)),
                 pa.array(sums[:, 1]), pa.array(found),
                 pa.concat_arrays(rest)],
                names=["row", "doc_id", "n_tokens", "known", "logs", "score", "rest"])
            row += len(batch)

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string"))
    scored = materialize(spark, map_arrow(
        slim, run, "row long, doc_id long, n_tokens long, known long, logs double, score double, "
                   "rest array<string>"), "scored")
    rare = scored.select("row", F.explode("rest").alias("word"))
    more = (rare.join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))

    def plus(column: str, extra: str) -> Column:
        return F.col(column) + F.coalesce(F.col(extra), F.lit(0))

    per_token = float(np.log10(train_tokens + vocabulary + 1))
    return scored.drop("rest").join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("known", "more_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("logs", "more_logs") - F.col("n_tokens") * per_token).alias("base_score"),
        plus("score", "more_logs").alias("score"))
