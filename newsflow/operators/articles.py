"""Article eligibility: publication window, locale and required fields.

Filters run before de-duplication: copies of an article are identical, so a
row-level filter keeps or drops all of them alike, and filtering first shrinks
the shuffle that de-duplication needs.  The simple comparisons are pushed into
the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.dates import published_ts, utc_date
from newsflow.functions.text import search_words
from newsflow.operators.common import distinct_copies
from newsflow.operators.topics import keep_matching

REQUIRED_FIELDS = ("title", "description", "content", "published_at")


def locale_condition(lang: str = "en", country: str = "us",
                     required: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """Exact language and country, and every required field present."""
    cond = (F.col("lang") == F.lit(lang)) & (F.col("country") == F.lit(country))
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def locale_required_filter(articles: DataFrame, lang: str = "en", country: str = "us",
                           nullable: tuple[str, ...] = ("image",),
                           columns: tuple[str, ...] = ("article_id", "source_name")) -> DataFrame:
    """Distinct articles of one locale whose non-optional fields are present,
    projected to ``columns`` before the copies are removed."""
    required = tuple(f for f in REQUIRED_FIELDS if f not in nullable)
    return distinct_copies(articles.filter(locale_condition(lang, country, required))
                           .select(*columns))


def with_publication(articles: DataFrame) -> DataFrame:
    """Add ``published_ts`` (UTC) and its date ``run_date``; null when malformed."""
    return (articles.withColumn("published_ts", published_ts("published_at"))
            .withColumn("run_date", utc_date("published_ts")))


def published_in(start: dt.date, end: dt.date) -> F.Column:
    """Whether the text ``published_at`` can lie in whole days ``start`` to ``end``.

    Well-formed times sort as text, so this coarse test reaches the file scan and skips row
    groups; what it lets through is still parsed.
    """
    after = end + dt.timedelta(days=1)
    return (F.col("published_at") >= start.isoformat()) & (F.col("published_at") < after.isoformat())


def day_window_filter(articles: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows published in ``[start 00:00, end + 1 day 00:00)`` UTC, tagged with their day.

    Repeated input rows stay repeated: this is a pure row filter.
    """
    utc = dt.timezone.utc
    lo = dt.datetime.combine(start, dt.time(), tzinfo=utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=utc)
    ts = with_publication(articles.filter(published_in(start, end)))
    return ts.filter((F.col("published_ts") >= F.lit(lo)) & (F.col("published_ts") < F.lit(hi)))


BASE_COLUMNS = ("article_id", "title", "description", "published_at", "source_name",
                "ingested_at")


def eligible_articles(articles: DataFrame, lang: str = "en", country: str = "us",
                      with_content: bool = False, check_content: bool = True,
                      rules: DataFrame | None = None) -> DataFrame:
    """Distinct articles that the collection job may stage, with their words.

    Eligible: the locale, title/description/content present and a well-formed
    publication time.  Adds ``published_ts``, ``run_date``, ``words`` (the
    lower-cased letter-or-digit runs of title and description) and ``dl``.
    ``content`` is carried only when asked for, since the copies are removed
    by hashing whole rows.  ``check_content=False`` is for inputs already
    reduced to eligible rows, so that ranking never reads the content column.
    With ``rules``, articles that match no topic are left out before the copies are removed,
    so their text is never shuffled.
    """
    keep = BASE_COLUMNS + (("content",) if with_content else ())
    required = ("title", "description") + (("content",) if check_content else ()) + (
        "published_at",)
    base = (articles.filter(locale_condition(lang, country, required))
            .select(*keep))
    dated = with_publication(base).filter(F.col("published_ts").isNotNull())
    if rules is not None:
        words = search_words("title", "description")
        dated = keep_matching(dated.withColumn("words", words), rules).drop("words")
    return (distinct_copies(dated)
            .withColumn("words", search_words("title", "description"))
            .withColumn("dl", F.size("words")))
