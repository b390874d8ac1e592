"""The record of model calls: what is sent again, and what a resumed job takes from old replies.

All texts, puts and replies here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle

from newsflow.operators.calls import summarize_once
from newsflow.plans import enrichment

# Workers cannot import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUTS = "object_key string, body binary, last_modified timestamp, size bigint, etag string"
REPLIES = ("reply_id bigint, source_key string, chunk_no int, model string, requested_at timestamp, "
           "http_status int, body string")


class Recorder:
    """A model that leaves a file for each text and fails for texts with a word of ``failing``."""

    name = "recorder"

    def __init__(self, folder, failing=""):
        self.folder, self.failing = folder, failing

    def summarize_batch(self, texts):
        for text in texts:
            with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
                f.write(text)
            if self.failing and self.failing in text:
                raise RuntimeError("out of service")
        return [{"summary_text": text.upper()} for text in texts]

    def seen(self):
        """The texts sent since the last look, in order of the alphabet."""
        found = []
        for name in os.listdir(self.folder):
            path = os.path.join(self.folder, name)
            with open(path) as f:
                found.append(f.read())
            os.remove(path)
        return sorted(found)


@pytest.fixture
def calls(tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    return str(folder)


def test_only_unknown_and_failed_texts_are_sent(spark, scratch, calls):
    record = scratch + "/record"
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "bad"), (5, None)], "id int, text string")

    def run(rows, failing="", **options):
        model = Recorder(calls, failing)
        got = {r.id: r for r in summarize_once(rows, "text", model, record, **options).collect()}
        return got, model.seen()

    got, sent = run(df, "bad")
    assert sent == ["", "a", "b", "bad"]
    assert [got[i].summary for i in range(1, 6)] == ["A", "B", "A", None, ""]
    assert got[4].status == "call_failed" and "out of service" in got[4].error
    got, sent = run(df, "bad")
    assert sent == ["bad"] and (got[4].n_calls, got[4].origin, got[1].origin, got[1].n_calls) == (1, "called", "saved", 1)
    got, sent = run(df, most_calls=2)
    assert sent == [] and got[4].status == "call_failed"
    more = df.union(spark.createDataFrame([(6, "new")], df.schema))
    got, sent = run(more)
    assert sent == ["bad", "new"] and {got[4].summary, got[6].summary} == {"BAD", "NEW"}
    assert run(more)[1] == []
    assert run(more.limit(0)) == ({}, [])


def test_a_stopped_run_keeps_the_calls_it_made(spark, scratch, calls):
    class Stopping(Recorder):
        """Ends its worker at one text, as the loss of a machine would."""

        def summarize_batch(self, texts):
            if "last" in texts:
                import time
                time.sleep(5)
                os._exit(1)
            return super().summarize_batch(texts)

    df = spark.createDataFrame([(t,) for t in ("a", "b", "c", "d", "last")], "text string")
    with pytest.raises(Exception):
        summarize_once(df, "text", Stopping(calls), scratch + "/record", partitions=3).collect()
    first = Recorder(calls).seen()
    model = Recorder(calls)
    assert summarize_once(df, "text", model, scratch + "/record").where("status = 'ok'").count() == 5
    again = model.seen()
    assert "last" in again and set(first + again) == {"a", "b", "c", "d", "last"} and len(again) < 5


def put(key, words, hour):
    body = json.dumps({"content": words, "publishedAt": "p", "topic": "t"}).encode()
    return (key, body, dt.datetime(2026, 3, 2, hour), len(body), "")


def test_summarization_job_repeats_failed_calls_only(spark, scratch, calls):
    puts = spark.createDataFrame([put("2026-03-02/t/a.json", "rates rise", 1), put("2026-03-02/t/b.json", "jobs fall", 1),
                                  put("2026-03-02/t/c.json", "rates rise", 1)], PUTS)
    for failing, sent, summarized in (("jobs", ["jobs fall", "rates rise"], 2), ("", ["jobs fall"], 3), ("", [], 3)):
        model = Recorder(calls, failing)
        out = enrichment.run_summarized_zone(puts, model, scratch + "/out")
        assert model.seen() == sent
        assert out["summaries"].where("status = 'ok'").count() == summarized
        assert out["quarantine"].count() == 3 - summarized


def test_resumed_job_keeps_summaries_whose_text_still_stands(spark, scratch, calls):
    a, b, c, d, e = (f"2026-03-02/t/{name}.json" for name in "abcde")
    long = " ".join(f"w{i}" for i in range(1100))
    puts = [put(a, "same text", 1), put(a, "same text", 5), put(b, "old text", 1), put(b, "new text", 5),
            put(c, "same text", 4), put(d, long, 1), put(e, "asked too early", 6), put(a, "same text", 5)]

    def reply(i, key, chunk, hour, text, status=200, model="summ_small_v1"):
        return (i, key, chunk, model, dt.datetime(2026, 3, 2, hour), status, json.dumps({"summary_text": text}))

    replies = [reply(1, a, 1, 2, "first"), reply(2, a, 1, 3, "second"), reply(3, a, 1, 3, "third"), reply(4, b, 1, 4, "of old"),
               reply(5, d, 2, 2, "tail"), reply(6, d, 1, 2, "head"), reply(7, d, 1, 3, "", 500), reply(8, d, 3, 2, "none"),
               reply(9, e, 1, 5, "early"), reply(10, b, 1, 6, "other model", model="summ_large_v2"), reply(11, "gone", 1, 2, "x")]
    spark.createDataFrame(puts, PUTS).write.parquet(scratch + "/tables/staged_objects.parquet")
    spark.createDataFrame(replies, REPLIES).write.parquet(scratch + "/tables/endpoint_replies.parquet")
    model = Recorder(calls)
    got = {(r.source_key[-6], r.chunk_no): (r.origin, r.n_calls, r.reply_id, r.summary) for r in enrichment.resume_summaries(
        spark, scratch + "/tables", model, record=scratch + "/record").collect()}
    head = " ".join(long.split()[:1024])
    assert got == {
        ("a", 1): ("saved", 3, 3, "third"), ("c", 1): ("saved", 3, 3, "third"),
        ("b", 1): ("called", 0, None, "NEW TEXT"), ("d", 1): ("called", 2, None, head.upper()),
        ("d", 2): ("saved", 1, 5, "tail"), ("e", 1): ("called", 0, None, "ASKED TOO EARLY")}
    assert model.seen() == sorted(["new text", head, "asked too early"])
    again = enrichment.resume_summaries(spark, scratch + "/tables", model, record=scratch + "/record")
    assert {r.origin for r in again.collect()} == {"saved"} and model.seen() == []


def test_command_line_takes_a_summarizer_by_name(spark, sf_tiny, scratch, capsys):
    from newsflow.__main__ import main
    for job in ("infer", "summarize"):
        main([job, "--tables", sf_tiny, "--out", f"{scratch}/{job}", "--summarizer",
              "newsflow.functions.summarizers:ConstantSummarizer"])
        assert json.loads(capsys.readouterr().out.splitlines()[-1])
    assert os.listdir(f"{scratch}/infer") == ["model=constant"]
    assert {r.summary for r in spark.read.parquet(f"{scratch}/summarize/summaries").where("status = 'ok'").collect()} == {""}
