"""Streams end equal to their batch queries, across several micro-batches and
restarts with the same checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import Row

from newsflow.functions.summarizers import ConstantSummarizer
from newsflow.plans import collection, enrichment, search
from newsflow.sources.tables import SCHEMAS, read_table
from newsflow.streaming import agents, collect, enrich, landing
from newsflow.streaming.sources import folder_stream

from oracle import rows_of_spark


def _split(tables_dir: str, name: str, order: str, folder: str, parts: int = 3) -> list[str]:
    """Write the table as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(os.path.join(tables_dir, name + ".parquet"))
    table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(lo, hi - lo), _held(path))
    return paths


def _held(path: str) -> str:
    """Where a part waits, outside the watched folder, until it is released."""
    held = os.path.join(os.path.dirname(os.path.dirname(path)), "held")
    os.makedirs(held, exist_ok=True)
    return os.path.join(held, os.path.basename(path))


def _release(path: str) -> None:
    os.rename(_held(path), path)


def _order(row):
    return tuple((x is None, repr(x)) for x in row)


def _same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b)
    assert ca == cb
    assert sorted(ra, key=_order) == sorted(rb, key=_order)
    return len(ra)


def _run_in_steps(spark, scratch, tables_dir, name, order, start, restarts=True):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    paths = _split(tables_dir, name, order, folder)
    for path in paths:
        _release(path)
        stream = folder_stream(spark, folder, name, max_files_per_trigger=1)
        start(stream).awaitTermination()


def test_search_landing_over_restarts(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")

    def start(stream):
        return landing.start_search_landing(stream, out + "/landing", out + "/quarantine",
                                            out + "/checkpoint")
    _run_in_steps(spark, scratch, sf_small, "search_responses", "requested_at", start)
    got = landing.read_landing(spark, out + "/landing")
    assert _same(got, search.search_response_flatten(spark, sf_small)) > 0


def test_incremental_enrich_equals_batch_job(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")

    def start(stream):
        return enrich.start_incremental_enrich(stream, out + "/dest", out + "/checkpoint")
    _run_in_steps(spark, scratch, sf_small, "staged_objects", "last_modified", start)
    got = enrich.read_summaries(spark, out + "/dest").select(*enrich.OUTPUT_COLUMNS)
    want = enrichment.enrich_summarized_zone(spark, sf_small)
    assert _same(got, want) > 0


def test_stream_collect_equals_batch_collect(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")
    rules = read_table(spark, sf_small, "topic_rules")

    def start(stream):
        return collect.start_collect_stream(stream, rules, out + "/dest", out + "/checkpoint")
    _run_in_steps(spark, scratch, sf_small, "news_articles", "ingested_at", start)
    got = collect.read_staged(spark, out + "/dest")
    assert _same(got, collection.collect_news(spark, sf_small)) > 0


PUTS = "object_key string, body binary, last_modified timestamp, size bigint, etag string"


def _put(key, words, day, word="w"):
    """A made-up staged object whose content has ``words`` tokens."""
    body = json.dumps({"title": "t", "content": " ".join([word] * words),
                       "publishedAt": "2026-03-02T00:00:00Z", "topic": "inflation"}, indent=4).encode()
    return (key, body, dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc), len(body), "")


def _enrich(spark, scratch, puts, summarizer, **options):
    """Land ``puts``, run the stream until it ends and return the summaries."""
    landing_folder, dest = scratch + "/landing", scratch + "/dest"
    os.makedirs(landing_folder, exist_ok=True)
    if puts:
        spark.createDataFrame(puts, PUTS).coalesce(1).write.mode("append").parquet(landing_folder)
    enrich.start_incremental_enrich(folder_stream(spark, landing_folder, "staged_objects"), dest,
                                    scratch + "/checkpoint", summarizer, **options).awaitTermination()
    return {(r.source_key, r.chunk_no): r.summary for r in enrich.read_summaries(spark, dest).collect()}


def test_incremental_enrich_replaces_reuses_and_ignores_older_puts(spark, scratch):
    a, b = "2026-03-02/inflation/A.json", "2026-03-02/inflation/B.json"
    rows = _enrich(spark, scratch, [_put(a, 2000, 3), _put(b, 50, 3)], ConstantSummarizer("one"))
    assert sorted(rows) == [(a, 1), (a, 2), (a, 3), (b, 1)]
    rows = _enrich(spark, scratch, [_put(a, 500, 5), _put(b, 50, 5), _put(a, 10, 1)], ConstantSummarizer("two"))
    assert rows == {(a, 1): "two", (b, 1): "one"}
    compacted = enrich.compact(spark, scratch + "/dest", scratch + "/compacted")
    assert {(r.source_key, r.chunk_no): r.summary for r in compacted.collect()} == rows
    # Puts that were processed before change nothing, nor does an unusable put of another key.
    bad = ("2026-03-02/inflation/C.json", b"[1]", dt.datetime(2026, 3, 6), 3, "")
    assert _enrich(spark, scratch, [_put(a, 500, 5), _put(a, 700, 4), bad, bad], ConstantSummarizer("three")) == rows
    assert [r.status for r in enrich.read_quarantine(spark, scratch + "/dest").collect()] == ["not_object"]


def test_failed_calls_succeed_later_without_a_new_put(spark, scratch):
    class Failing:
        """A made-up model that is out of service for one word."""

        name = "failing"

        def summarize_batch(self, texts):
            if "bad" in texts[0]:
                raise RuntimeError("out of service")
            return [{"summary_text": t[:3]} for t in texts]

    a, b = "2026-03-02/inflation/A.json", "2026-03-02/inflation/B.json"
    puts = [_put(a, 1500, 3, "bad"), _put(b, 3, 3, "good")]
    assert _enrich(spark, scratch, puts, Failing(), retry_after=0) == {(b, 1): "goo"}
    assert enrich.read_quarantine(spark, scratch + "/dest").count() == 2
    rows = _enrich(spark, scratch, [], ConstantSummarizer("later"), retry_after=0)
    assert rows == {(a, 1): "later", (a, 2): "later", (b, 1): "goo"}
    assert enrich.read_quarantine(spark, scratch + "/dest").count() == 0


def test_collect_batch_without_eligible_rows_changes_nothing(spark, sf_small, scratch):
    from pyspark.sql import functions as F
    articles = read_table(spark, sf_small, "news_articles")
    rules = read_table(spark, sf_small, "topic_rules")
    dest = os.path.join(scratch, "dest")
    # Rows that fail the locale test only: a batch of them stores and stages nothing.
    foreign = articles.limit(20).withColumn("lang", F.lit("xx"))
    collect.process_articles(foreign, 0, dest, rules)
    assert collect.read_staged(spark, dest).count() == 0
    collect.process_articles(articles, 1, dest, rules)
    assert _same(collect.read_staged(spark, dest), collection.collect_news(spark, sf_small)) > 0


def test_late_article_changes_its_day_without_rereading_the_others(spark, sf_small, scratch):
    articles, rules = read_table(spark, sf_small, "news_articles"), read_table(spark, sf_small, "topic_rules")
    late = articles.filter("lang = 'en' and article_id % 40 = 7")
    dest = os.path.join(scratch, "dest")
    collect.process_articles(articles.join(late.select("article_id"), "article_id", "left_anti").select(articles.columns),
                             0, dest, rules)
    # What the first batch kept of other articles is their id, and copies that come again don't count.
    others = spark.read.parquet(dest + "/seen").filter("title is null").drop("article_id", "batch_id", "run_date")
    assert others.count() > 0 and all(value is None for row in others.distinct().collect() for value in row)
    collect.process_articles(late.union(articles.filter("article_id % 3 = 0")), 1, dest, rules)
    collect.process_articles(late.union(articles.filter("article_id % 3 = 0")), 1, dest, rules)  # repeated
    assert _same(collect.read_staged(spark, dest), collection.collect_news(spark, sf_small)) > 0


def test_agent_stream_keeps_late_first_deliveries(spark, scratch):
    # Made-up requests of days 20, 2 and 21, each in a batch of its own, then a late copy.
    schema = SCHEMAS["agent_events"]
    for batch, day in enumerate((20, 2, 21, 2)):
        row = (day, dt.datetime(2026, 3, day), "s", "1.0", "{}", "g", "get_weather", None)
        agents.process_events(spark.createDataFrame([row], schema), batch, scratch + "/out")
    rows = agents.read_agent_events(spark, scratch + "/out").collect()
    assert sorted(r.event_id for r in rows) == [2, 20, 21]


class _State:
    """A value or map state in memory."""

    def __init__(self):
        self.value, self.rows = None, {}

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def updateValue(self, key, value):
        self.rows[key] = value

    def iterator(self):
        return iter(list(self.rows.items()))

    def clear(self):
        self.rows.clear()


class _Handle:
    def getValueState(self, *_):
        return _State()

    getMapState = getValueState


def test_puts_of_a_key_are_settled_row_by_row():
    def put(time, chunk, text):
        values = {"source_key": "2026-01-01/t/a.json", "put_time": time, "status": "ok", **dict.fromkeys(enrich.WINDOW)}
        return Row(**{**values, "chunk_no": chunk, "chunk_text": text})

    processor = enrich.PutProcessor(ConstantSummarizer("short"), 300)
    processor.init(_Handle())
    rows = [put(1, 1, "old"), put(2, 1, "new"), put(2, 2, "more"), put(1, 2, "old"), put(2, 1, "new")]
    found = list(processor.handleInputRows(("2026-01-01/t/a.json",), iter(rows), None))
    assert [(r.put_time, r.chunk_no, r.chunk_text, r.status, r.summary) for r in found] == [
        (2, 1, "new", "ok", "short"), (2, 2, "more", "ok", "short")]
    assert not list(processor.handleInputRows(("2026-01-01/t/a.json",), iter(rows[:1]), None))
