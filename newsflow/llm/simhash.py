"""Find near-duplicate documents by SimHash fingerprints within a few bits.

Two fingerprints that differ in at most ``2 * r`` bits have a value in common
that lies within ``r`` bits of each.  So every distinct fingerprint emits all
its variants within ``r`` bits; equal variants meet, and by the triangle
inequality everything that meets is within ``2 * r`` bits.  Variants are not
shuffled one by one: they are dealt out by their leading bits, a fingerprint is
sent once to each group of leading bits that it can reach, and the group's task
makes the variants.  Links leave a task as stars, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.common import map_arrow, materialize
from newsflow.llm.components import connected_components

HASH_SEED = 42
BITS = 64
# Variants that a task sorts at once.
BLOCK_VARIANTS = 2_000_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as an unsigned integer.

    Words are separated by ASCII white space and A-Z become lower case.  Each run of
    ``shingle_words`` words, repeats included, votes with its XXH64; a text with fewer
    words is one run, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - last].tolist(), ends[last:].tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(rows), 1 << 16):
        votes += np.unpackbits(rows[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the same bits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    slim = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return map_arrow(slim, run, "doc_id long, fingerprint long")


def _flips(bits: int, most: int) -> np.ndarray:
    """Every mask of at most ``most`` set bits among the lowest ``bits``, fewest first."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1)
                     for chosen in combinations(range(bits), n)], np.uint64)


def _count(bits: int, most: int) -> int:
    return len(_flips(bits, most))


def _stars(prints: np.ndarray, left: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Links among fingerprints that share a variant, as rows (smallest, other).

    ``left`` says how many of the lowest ``bits`` bits each may still flip; the higher bits
    of all variants made here are the same.  Large inputs are split by the next bits.
    """
    most = int(left.max(initial=0))
    sizes = np.array([_count(bits, n) for n in range(most + 1)])
    if len(prints) < 2:
        return
    if sizes[left].sum() > BLOCK_VARIANTS and bits > 8:
        step = 4
        part = (prints >> np.uint64(bits - step)) & np.uint64(15)
        for value in range(1 << step):
            rest = left - np.bitwise_count(part ^ np.uint64(value)).astype(np.int64)
            near = rest >= 0
            yield from _stars(prints[near], rest[near], bits - step)
        return
    low = prints & np.uint64((1 << bits) - 1)
    masks = _flips(bits, most)
    variants, owners = [], []
    for n in range(most + 1):
        own = np.flatnonzero(left == n)
        variants.append((low[own][:, None] ^ masks[:sizes[n]][None, :]).ravel())
        owners.append(np.repeat(own, sizes[n]))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.concatenate(([False], variant[1:] == variant[:-1]))
    keep = same.copy()
    keep[:-1] |= same[1:]
    if not keep.any():
        return
    owner, first = owner[keep], np.flatnonzero(~same[keep])
    group = np.cumsum(~same[keep]) - 1
    # Small labels spread over the groups until each connected part has one.
    by_value = np.argsort(np.argsort(prints, kind="stable"), kind="stable")
    label = by_value.copy()
    while True:
        least = np.minimum.reduceat(label[owner], first)
        new = label.copy()
        np.minimum.at(new, owner, least[group])
        if (new == label).all():
            break
        label = new
    linked = np.flatnonzero(label != by_value)
    if len(linked):
        yield np.stack((np.sort(prints)[label[linked]], prints[linked]), axis=1)


def links(spark: SparkSession, prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` whose connected parts are those of all pairs of distinct
    fingerprints at most ``max_distance`` bits apart.  ``prints`` has one row for each
    distinct ``fingerprint``."""
    if max_distance % 2:
        raise ValueError("max_distance must be even: its half is the radius of the variants")
    radius = max_distance // 2
    # Enough groups for about a thousand fingerprints in each.
    lead = int(np.clip(np.ceil(np.log2(max(prints.count(), 1) / 1000)), 4, 20))
    reach = F.array(*[F.lit(int(m)) for m in _flips(lead, radius)])
    dealt = (prints.select("fingerprint", F.explode(reach).alias("flip"))
             .select("fingerprint", F.shiftrightunsigned("fingerprint", BITS - lead)
                     .bitwiseXOR(F.col("flip")).alias("lead"))
             .repartition("lead").sortWithinPartitions("lead"))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        """The fingerprints of each value of ``lead``, which follow one another."""
        held: list[np.ndarray] = []
        current = None
        for batch in batches:
            value = batch.column(1).to_numpy()
            prints_here = batch.column(0).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(value)) + 1
            for piece, at in zip(np.split(prints_here, cuts), np.concatenate(([0], cuts))):
                if len(piece) == 0:
                    continue
                if value[at] != current and held:
                    yield current, np.concatenate(held)
                    held = []
                current = int(value[at])
                held.append(piece)
        if held:
            yield current, np.concatenate(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, members in groups(batches):
            used = np.bitwise_count((members >> np.uint64(BITS - lead)) ^ np.uint64(value))
            for found in _stars(members, radius - used.astype(np.int64), BITS - lead):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, i].copy().view(np.int64)) for i in (0, 1)], names=["a", "b"])

    return map_arrow(dealt, run, "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4,
                    max_distance: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest
    ``doc_id`` of the group.  Null and empty texts have fingerprint 0 and form groups like
    any other.  Repeated rows stay; a group whose ids are all null has a null
    ``component_id``.
    """
    found = materialize(spark, fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = materialize(spark, found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
                           "distinct_fingerprints")
    parts = connected_components(spark, links(spark, distinct.select("fingerprint"), max_distance))
    labelled = distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("part"))
    smallest = labelled.groupBy("part").agg(F.min("least").alias("component_id"))
    named = labelled.join(smallest, "part").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
