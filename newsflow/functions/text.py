"""Column expressions that cut text into words and tokens.

All of them are built-in Spark expressions (JVM side, no Python worker), so
they run inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab to carriage return, space, NEL,
# no-break space, Ogham space mark, the en quad to hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# A stand-in tokenizer token: a maximal run of non-whitespace characters.
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"
# A search word: a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# A scoring token for ROUGE and BERTScore: a run of ASCII letters or digits
# taken after lower-casing, so accented letters separate words.
SCORE_TOKEN_PATTERN = "[a-z0-9]+"
# A METEOR token: a run of letters or digits, or any other single
# non-whitespace character.
METEOR_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}" + WHITESPACE_CLASS + "]"

# The same two patterns as Java regular expressions run them.  With the
# UNICODE_CHARACTER_CLASS flag, (?U), Java's \s is the Unicode White_Space
# property, exactly the class above, and a predefined class is matched several
# times faster than the explicit list of ranges.  The explicit forms stay for
# engines whose (?U) means something else.
JVM_TOKEN_PATTERN = r"(?U)\S+"
JVM_METEOR_TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def search_words(*cols: Column | str) -> Column:
    """Lower-cased letter-or-digit runs of the given columns, nulls empty."""
    text = F.concat_ws(" ", *[_col(c) for c in cols])
    runs = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.transform(runs, lambda w: F.lower(w))


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal non-whitespace runs; an empty array for null or blank text."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")),
                                F.lit(JVM_TOKEN_PATTERN), 0)


def whitespace_token_count(c: Column | str) -> Column:
    """Number of maximal non-whitespace runs, 0 for null or blank text."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")),
                          F.lit(JVM_TOKEN_PATTERN)).cast("int")


def score_tokens(c: Column | str) -> Column:
    """ROUGE / BERTScore tokens: lower-case, then runs of a-z and 0-9."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(SCORE_TOKEN_PATTERN), 0)


def meteor_tokens(c: Column | str) -> Column:
    """METEOR tokens: lower-cased letter/digit runs and single other marks."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(JVM_METEOR_TOKEN_PATTERN), 0)


def chunk_count(n_tokens: Column, window: int, overlap: int) -> Column:
    """Windows needed for ``n_tokens``: 1 up to ``window``, else ceil(n/stride)."""
    stride = window - overlap
    return (F.when(n_tokens <= window, F.lit(1))
            .otherwise(F.ceil(n_tokens / F.lit(stride)))).cast("int")
