"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else None.

    The count runs on the (small) dimension table only; callers fall back to
    a shuffled join when the table is larger than the bound.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   count_col: str | None = None, count_distinct: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Uses ``max_by`` over a struct, an aggregate with a map-side partial step,
    so a hot key is reduced on every mapper before the shuffle.  Optionally
    counts rows (``count_col``) or distinct values of ``count_distinct``.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias("n_distinct_" + count_distinct))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_row.*", *[c for c in out.columns
                                          if c not in keys and c != "_row"])


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` within the row bound, else ``df`` for a shuffled join."""
    small = bounded_broadcast(df, max_rows)
    return df if small is None else small


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass ``df`` through a one-element ``inline`` so its derived columns are
    computed once, where they are defined.

    Without it, the optimizer substitutes the definitions of derived columns
    into later filters; with a JSON parse referenced by many derived columns,
    the substituted predicate repeats the parse many times and outgrows code
    generation.  A filter on a generator's output stays above the generator.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per entity for tables whose repeated rows are exact copies.

    Where the source promises that rows sharing a key are identical, removing
    whole-row duplicates equals keeping one row per key.  ``distinct`` plans as
    a hash aggregate with a map-side partial step; keeping "any row per key"
    over wide text columns would plan as a sort-based aggregate instead.
    Select only the needed columns first.
    """
    return df.distinct()
