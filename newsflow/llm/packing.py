"""Pack tokenized documents into fixed-length training sequences.

The corpus is treated as one long stream of token ids, cut every
``sequence_length`` ids.  Only the very last sequence needs padding.  The
position of a document in that stream comes from two passes: the first
tokenizes and keeps a running total inside each partition; the partition
totals, one number each, are then summed up to give every partition its
starting offset.  No token is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm.common import map_arrow, materialize

# White space and the word after it.  No token of byte-level BPE reaches from a word into the
# white space behind it, so these pieces have the same ids alone as in their text.  Nor does one
# reach from a letter or digit into a punctuation mark, so marks are pieces of their own and a
# word is remembered once, whatever follows it.  Python counts the separators U+001C to U+001F
# as white space, but the tokenizer does not.
PIECES = re.compile(r"[^\S\x1c-\x1f]*(?:[A-Za-z0-9\xc0-\xd6\xd8-\xf6\xf8-\u024f]++(?![^\s.,;:!?])|[\S\x1c-\x1f]+)"
                    r"|[^\S\x1c-\x1f]+")
# Characters of pieces that a worker remembers, about 100 MB with their ids.
HELD_CHARACTERS = 5_000_000


def read_tokenizer(path: str | None = None) -> bytes:
    """The tokenizer's definition.  ``path`` defaults to the 50k byte-level BPE in the folder
    that TOKENIZER_DIR names.  Workers receive the content, a few megabytes, so only the driver
    needs the file."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        return f.read()


class Encoder:
    """Token ids of texts, packed as little-endian integers of type ``kind``.

    All ids come from the tokenizer.  Those of pieces seen before are remembered, and the new
    pieces of a text are tokenized together, which takes a fraction of the time."""

    def __init__(self, definition: bytes, end_id: int = 0):
        self.tokenizer = Tokenizer.from_buffer(definition)
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        # Bytes of text that each id stands for; ordinary tokens write every byte as one character.
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.sizes[i] = len(token.encode()) if token in special else len(token)
        self.kind = np.dtype("<u2" if max(end_id, len(self.sizes) - 1) < 1 << 16 else "<u4")
        self.held: dict[str, bytes] = {}
        self.characters = 0

    def _ids(self, text: str) -> np.ndarray:
        # The fast form leaves out where in the text each token lies.
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)

    def _learn(self, pieces: list[str]) -> None:
        # A piece from white space to a word keeps its ids between others of this form.
        joined = [p for p in pieces if p[0] in " \n" and not p[-1].isspace()]
        text = "".join(joined)
        sizes = map(len, joined if text.isascii() else map(str.encode, joined))
        ids = self._ids(text)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(np.fromiter(sizes, np.int64, len(joined)))) + 1
        packed, start = ids.tobytes(), 0
        for piece, end in zip(joined, (ends * self.kind.itemsize).tolist()):
            self.held[piece] = packed[start:end]
            start = end
        if len(joined) < len(pieces):
            for piece in set(pieces).difference(joined):
                self.held[piece] = self._ids(piece).tobytes()
        self.characters += sum(map(len, pieces))

    def encode(self, text: str) -> bytes:
        if self.characters > HELD_CHARACTERS:
            # Common pieces are met early, so the first half is worth more than the rest.
            self.held = dict(islice(self.held.items(), len(self.held) // 2))
            self.characters = sum(map(len, self.held))
        pieces = PIECES.findall(text)
        found = list(map(self.held.get, pieces))
        if None in found:
            new = [i for i, ids in enumerate(found) if ids is None]
            self._learn(list({pieces[i] for i in new}))
            for i in new:
                found[i] = self.held[pieces[i]]
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(definition: bytes, end_id: int = 0) -> Encoder:
    """The encoder, built once in a worker process."""
    return Encoder(definition, end_id)


def tokenize(spark: SparkSession, docs: DataFrame, definition: bytes, end_id: int,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``part``, ``start`` (ids before it in its
    partition), ``n`` and ``ids`` (packed little-endian integers, two bytes each if
    the vocabulary allows).  A null text is an empty one; the end id is always added."""
    shared = spark.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value, end_id)
        end = np.array([end_id], own.kind).tobytes()
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            starts, counts, blobs = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py() or "") + end
                starts.append(total)
                counts.append(len(ids) // len(end))
                blobs.append(ids)
                total += counts[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(counts), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(blobs, pa.binary())], names=["id", "part", "start", "n", "ids"])

    slim = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    return map_arrow(slim, run, "id long, part int, start long, n long, ids binary")


def pack(spark: SparkSession, docs: DataFrame, definition: bytes, sequence_length: int = 2048,
         end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut the stream of all documents into sequences of ``sequence_length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``token_ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Repeated rows and null ids are packed like any other row; an empty table gives no
    rows.  Other columns are ignored.
    """
    tokens = materialize(spark, tokenize(spark, docs, definition, end_id, id_column, text_column),
                         "tokens")
    # One row per partition of the input, so this fits the driver at any size.
    totals = sorted(tuple(r) for r in tokens.groupBy("part").agg(F.sum("n")).collect())
    before = dict(zip((p for p, _ in totals),
                      np.cumsum([0] + [n for _, n in totals]).tolist()))
    offsets = spark.sparkContext.broadcast(before)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            blobs = []
            for doc, part, start, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                at = offsets.value[part] + start
                wide = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4").tobytes()
                done = 0
                while done < n:
                    sequence, offset = divmod(at + done, sequence_length)
                    length = min(n - done, sequence_length - offset)
                    rows.append((doc, done, length, n, sequence, offset))
                    blobs.append(wide[4 * done:4 * (done + length)])
                    done += length
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(blobs, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])

    return map_arrow(tokens, cut, "doc_id long, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, token_ids binary")


def sequences(pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences from the pieces of :func:`pack`: ``sequence_id``, ``token_ids``
    (binary, padded to ``sequence_length``) and ``n_tokens`` without padding.  A group
    holds at most ``sequence_length`` ids."""
    joined = F.expr("aggregate(array_sort(collect_list(struct(offset, token_ids))), X'', "
                    "(a, x) -> concat(a, x.token_ids))")
    pad = F.lit(bytearray(np.full(sequence_length, pad_id, "<u4").tobytes()))
    whole = pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))
    return whole.select("sequence_id", "n_tokens", F.substring(
        F.concat("ids", pad), 1, 4 * sequence_length).alias("token_ids"))
