"""Object keys of the staging bucket and of the enrichment zones.

A staged key is ``{run_date}/{topic}/{title with spaces as _}.json``.  Only
the space character changes; ``/`` in a title makes extra folders, exactly as
the bucket sees it.  Zone keys are derived from a staged key by splitting at
its first ``/``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_stem(title: Column | str) -> Column:
    return F.replace(_col(title), F.lit(" "), F.lit("_"))


def staged_key(run_date: Column | str, topic: Column | str, title: Column | str) -> Column:
    return F.concat(F.date_format(_col(run_date), "yyyy-MM-dd"), F.lit("/"), _col(topic),
                    F.lit("/"), title_stem(title), F.lit(".json"))


def key_date(key: Column | str) -> Column:
    """The part of a key before its first ``/``."""
    return F.substring_index(_col(key), "/", 1)


def key_rest(key: Column | str) -> Column:
    """The part of a key after its first ``/``."""
    k = _col(key)
    return F.substr(k, F.instr(k, "/") + F.lit(1))


def original_text_key(key: Column | str) -> Column:
    """``date/original/rest`` with every ``.json`` replaced by ``.txt``."""
    rest = F.replace(key_rest(key), F.lit(".json"), F.lit(".txt"))
    return F.concat(key_date(key), F.lit("/original/"), rest)


def original_metadata_key(key: Column | str) -> Column:
    """``date/original/rest`` with every ``.json`` replaced by ``_metadata.json``."""
    rest = F.replace(key_rest(key), F.lit(".json"), F.lit("_metadata.json"))
    return F.concat(key_date(key), F.lit("/original/"), rest)


def summarized_base(key: Column | str) -> Column:
    """``date/summarized/rest`` without the key's final ``.json``."""
    rest = F.regexp_replace(key_rest(key), r"\.json$", "")
    return F.concat(key_date(key), F.lit("/summarized/"), rest)


def summarized_keys(key: Column | str, chunk_no: Column | str,
                    n_chunks: Column | str) -> tuple[Column, Column]:
    """(text key, metadata key) of a chunk summary; ``_i`` only with several chunks."""
    suffix = F.when(_col(n_chunks) > 1,
                    F.concat(F.lit("_"), _col(chunk_no).cast("string"))).otherwise(F.lit(""))
    base = F.concat(summarized_base(key), suffix)
    return (F.concat(base, F.lit(".txt")), F.concat(base, F.lit("_metadata.json")))


def has_unsafe_segment(key: Column | str) -> Column:
    """True when a key would leave its export root (a ``..`` segment or absolute)."""
    k = _col(key)
    return (F.array_contains(F.split(k, "/"), "..") | k.startswith("/")
            | (F.length(k) == 0))
