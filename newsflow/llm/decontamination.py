"""Find benchmark passages inside documents, even with some words replaced.

A spaced seed looks at fixed positions of a short run of words and ignores the
others, so a replaced word at an ignored position does no harm.  Seeds of every
benchmark item meet the seeds of every position of every document; each hit is
then verified by comparing all words around it.  Only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word offsets that each seed looks at.  Two neighbouring replaced words, or any one
# word in eleven, leave at least one of them whole.
SEEDS = ((0, 1, 2, 4, 7, 8, 10), (0, 2, 3, 5, 6, 9, 10), (0, 1, 4, 5, 6, 8, 10))
SPAN = 11
# At least one of these is whole in any item of 11 to 20 words of which a quarter is replaced.
DENSE_SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
# Word positions of a document that are searched together.
PIECE = 512
# Seeds of benchmark items that are broadcast at once, about 50 MB.
BLOCK_SEEDS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits.  The first may be empty."""
    return F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+")


def _hashed(words: Column) -> Column:
    """Each word as a number, which is quicker to compare and to copy than its text."""
    return F.transform(words, lambda word: F.xxhash64(word))


def _pieces(rows: DataFrame, reach: int) -> DataFrame:
    """``words`` cut into pieces, so that what a task holds does not grow with the text.

    A piece has :data:`PIECE` word positions of its own, from ``own`` on, and ``reach`` more
    words on either side as far as the text goes.  ``begin`` is its place in the text.
    """
    def piece(at: Column) -> Column:
        begin = F.greatest(at - reach, F.lit(0))
        return F.struct(begin.alias("begin"), (at - begin).alias("own"),
                        F.slice("words", begin + 1, at - begin + PIECE + reach).alias("words"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    # explode_outer, as explode would add a filter that splits every text twice.
    cut = rows.select("doc_id", F.explode_outer(F.transform(starts, piece)).alias("piece"))
    return cut.select("doc_id", "piece.begin", "piece.own", _hashed(F.col("piece.words")).alias("words"))


def _seeded(rows: DataFrame, lengths: list[int], first: Column, most: Column) -> DataFrame:
    """A row for each seed at each position ``at`` of ``words``, from ``first`` on and at ``most``
    so many, with its hash ``seed`` and number ``kind``.  Runs of each of ``lengths`` words are
    seeds too."""
    kinds = [*SEEDS, *DENSE_SEEDS, *[tuple(range(n)) for n in lengths]]
    last = F.least(F.size("words") - min(o[-1] + 1 for o in kinds), first + most - 1)
    placed = rows.select("*", F.explode_outer(
        F.when(last >= first, F.sequence(first, last))).alias("at"))
    seeds = F.array(*[F.when(F.col("at") + offsets[-1] < F.size("words"), F.xxhash64(
        F.lit(n), *[F.get("words", F.col("at") + o) for o in offsets])) for n, offsets in enumerate(kinds)])
    return placed.select("*", F.posexplode(seeds).alias("kind", "seed")).where("at is not null and seed is not null")


def overlaps(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, margin: int = 4,
             least_share: float = 0.75, id_column: str = "doc_id", text_column: str = "text",
             item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A hit counts if, in the eleven words of its seed and ``margin`` words on either side as
    far as item and document go, or in the whole item, at least ``least_share`` of the words
    agree.  Items of under eleven words count where all their words agree.  Returns one
    row per document and item: ``doc_id``, ``item_id``, ``matched_words`` (equal words along
    the best alignment), ``item_words`` and ``doc_position`` (where the item would start,
    counted in words; below zero if its start is cut off).  Documents without a passage,
    null texts and items without words give no rows; repeated rows count once.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"),
                             _hashed(F.array_remove(words_of(F.col(item_text_column)), "")).alias("item")) \
        .where(F.size("item") > 0).distinct()
    size = F.size("words")
    lengths = sorted(n for n, in items.where(F.size("item") < SPAN).select(F.size("item")).distinct().collect())
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    whole = len(SEEDS) + len(DENSE_SEEDS)
    # A short item has one seed, the run of all its words.
    own_length = F.element_at(F.array(*[F.lit(n) for n in [*[0] * whole, *lengths]]), F.col("kind") + 1)
    wanted = _seeded(items.withColumnRenamed("item", "words"), lengths, F.lit(0), size) \
        .where(F.when(size < SPAN, own_length == size).otherwise(F.col("kind") < whole)) \
        .select("item_id", F.xxhash64("words").alias("item_key"), size.alias("item_words"),
                F.col("at").alias("item_at"), "seed", (F.col("kind") < len(SEEDS)).alias("wide"))
    blocks = wanted.count() // BLOCK_SEEDS + 1
    slim = docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("words"))
    pieces = _pieces(slim, longest)

    def equal(begin: Column, end: Column) -> Column:
        """Equal words where item positions ``begin`` to ``end`` lie on the document."""
        length = F.greatest(end - begin, F.lit(0))
        return F.size(F.filter(F.zip_with(
            F.slice("item", begin + 1, length), F.slice("passage", begin - F.col("first") + 1, length),
            lambda a, b: a == b), lambda same: same))

    def found_in(block: int) -> DataFrame:
        own = F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block
        shift = F.col("at") - F.col("item_at")
        # A hit takes along only the words on which the item lies.
        first = F.greatest(F.lit(0), -shift)
        last = F.least(F.col("item_words"), size - shift)
        hits = (_seeded(pieces, lengths, F.col("own"), F.lit(PIECE))
                .join(F.broadcast(wanted.where(own)), "seed")
                .select("doc_id", "item_id", "item_key", "item_at", "wide", first.alias("first"), last.alias("last"),
                        (F.col("begin") + shift).alias("shift"),
                        F.slice("words", shift + first + 1, F.greatest(last - first, F.lit(0))).alias("passage")))
        keyed = items.where(own).select(F.col("item_id").alias("id"), F.xxhash64("item").alias("key"), "item")
        both = hits.join(F.broadcast(keyed), F.col("item_id").eqNullSafe(F.col("id"))
                         & (F.col("item_key") == F.col("key")))
        begin = F.greatest(F.col("first"), F.col("item_at") - margin)
        end = F.least(F.col("last"), F.col("item_at") + SPAN + margin)
        whole_item = equal(F.col("first"), F.col("last"))
        agrees = F.when(F.col("wide"), equal(begin, end) >= least_share * (end - begin)) \
            .otherwise(whole_item >= least_share * F.size("item"))
        return (both.where(agrees)
                .select("doc_id", "item_id", F.struct(
                    whole_item.alias("matched_words"), F.size("item").alias("item_words"),
                    F.col("shift").alias("doc_position")).alias("best")))

    verified = reduce(DataFrame.union, map(found_in, range(blocks)))
    return verified.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")) \
        .select("doc_id", "item_id", "best.*")
