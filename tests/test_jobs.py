"""Jobs that write files and tables: exact-key export, the original zone,
the summarized zone, batch summarization and the results CSV round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from newsflow.functions.summarizers import ConstantSummarizer, EndpointSummarizer, LeadSummarizer
from newsflow.operators.summarize import summarize
from newsflow.plans import collection, enrichment
from newsflow.sources.csv_results import read_results_csv, write_results_csv
from newsflow.sources.export import write_files
from newsflow.sources.file_sets import current_files, replace_files
from newsflow.sources.tables import read_table
from newsflow.streaming.upsert import read_table_or_empty


def test_staged_json_export_round_trips(spark, sf_small, scratch):
    staged = collection.collect_news(spark, sf_small)
    report = enrichment.run_export_staged_json(staged, scratch).collect()
    rows = {r.object_key: r for r in staged.collect()}
    written = [r for r in report if r.status == "written"]
    # Every other key is attempted; what fails is the local file system's limit on names.
    assert {r.file_key for r in report} == set(rows)
    for r in report:
        if r.status != "written":
            assert ".." in r.file_key.split("/") or "too long" in r.error
    for r in written:
        with open(os.path.join(scratch, r.file_key), "rb") as f:
            raw = f.read()
        assert raw.isascii() and not raw.endswith(b"\n")
        body = json.loads(raw)
        src = rows[r.file_key]
        assert list(body) == ["title", "description", "publishedAt", "topic", "content"]
        assert body["title"] == src.title and body["content"] == src.content
        assert raw.decode().startswith('{\n    "title": ')


def test_unsafe_and_odd_keys(spark, scratch):
    # Made-up keys: a parent-folder escape, a colon, a leading dot and spaces.
    rows = [("../escape.json", "x"), ("2026-03-02/t/Fed:_5%_+_más.json", "é"),
            ("2026-03-02/t/.hidden.json", "h"), ("a/ b .json", "s")]
    df = spark.createDataFrame(rows, "file_key string, body string")
    got = {r.file_key: r.status for r in write_files(df, scratch).collect()}
    assert got["../escape.json"] == "unsafe_key"
    for key in rows[1:]:
        assert got[key[0]] == "written"
        with open(os.path.join(scratch, key[0]), encoding="utf-8") as f:
            assert f.read() == key[1]
    assert not os.path.exists(os.path.join(os.path.dirname(scratch), "escape.json"))


def test_original_zone_job_writes_text_and_sidecars(spark, sf_small, scratch):
    out = enrichment.run_original_zone(read_table(spark, sf_small, "staged_objects"), scratch)
    zone = {r.source_key: r for r in out["zone"].collect()}
    report = out["report"].collect()
    assert zone and {r.status for r in report} <= {"written", "collision", "unsafe_key",
                                                   "failed"}
    assert sum(r.status == "written" for r in report) > len(report) / 2
    some = next(iter(zone.values()))
    if ".." not in some.metadata_key.split("/"):
        with open(os.path.join(scratch, "files", some.metadata_key), encoding="utf-8") as f:
            meta = f.read()
        assert json.loads(meta) == {"publishedAt": some.published_at, "topic": some.topic}
        assert meta.startswith('{\n  "publishedAt": ')
    assert out["quarantine"].count() > 0


def test_summarized_zone_job_replaces_earlier_chunks(spark, sf_small, scratch):
    puts = read_table(spark, sf_small, "staged_objects")
    first = enrichment.run_summarized_zone(puts, ConstantSummarizer("old"), scratch)["summaries"]
    n = first.filter("status = 'ok'").count()
    again = enrichment.run_summarized_zone(puts, LeadSummarizer(5), scratch)["summaries"]
    assert again.filter("status = 'ok'").count() == n
    assert again.filter(F.col("summary") == "old").count() == 0


def test_summarized_zone_job_clears_bad_puts_and_writes_files(spark, scratch):
    # Made-up puts; the second run stages one key again with a body that is not JSON.
    def put(key, body, hour):
        return (key, body.encode(), dt.datetime(2026, 3, 2, hour), len(body), "")

    def run(puts):
        return enrichment.run_summarized_zone(spark.createDataFrame(
            puts, "object_key string, body binary, last_modified timestamp, size bigint, etag string"),
            LeadSummarizer(2), scratch)

    good = '{"content": "one two three", "publishedAt": "p", "topic": "t"}'
    run([put("2026-03-02/t/a.json", good, 1), put("2026-03-02/t/b.json", good, 1),
         put("2026-03-03/t/c.json", good, 1)])
    out = run([put("2026-03-02/t/a.json", "no JSON", 2), put("2026-03-03/t/c.json", good, 1)])
    assert {r.source_key for r in out["summaries"].collect()} == {"2026-03-02/t/b.json", "2026-03-03/t/c.json"}
    assert [(r.object_key, r.status) for r in out["quarantine"].collect()] == [("2026-03-02/t/a.json", "invalid_json")]
    files = {r.file_key: r.path for r in current_files(spark, scratch + "/files").collect()}
    assert set(files) == {f"2026-03-0{day}/summarized/t/{name}{end}" for day, name in ((2, "b"), (3, "c"))
                          for end in (".txt", "_metadata.json")}
    with open(files["2026-03-03/summarized/t/c.txt"], encoding="utf-8") as f:
        assert f.read() == "one two"
    with open(files["2026-03-03/summarized/t/c_metadata.json"], encoding="utf-8") as f:
        assert json.loads(f.read()) == {"publishedAt": "p", "topic": "t"}


def test_shortened_article_keeps_its_current_chunks_only(spark, scratch):
    # Made-up puts of one article, first of two windows, then of one.
    def run(words, hour):
        body = json.dumps({"content": " ".join(["w"] * words)}).encode()
        puts = spark.createDataFrame([("2026-03-02/t/a.json", body, dt.datetime(2026, 3, 2, hour), len(body), "")],
                                     "object_key string, body binary, last_modified timestamp, size bigint, etag string")
        enrichment.run_summarized_zone(puts, LeadSummarizer(2), scratch)
        return {r.file_key.rsplit("/")[-1] for r in current_files(spark, scratch + "/files").collect()}

    assert run(1500, 1) == {"a_1.txt", "a_2.txt", "a_1_metadata.json", "a_2_metadata.json"}
    assert run(900, 2) == {"a.txt", "a_metadata.json"}


def test_failed_run_leaves_the_earlier_files_in_force(spark, scratch):
    rows = [("a", "x/1", "one"), ("a", "x/2", "two"), ("b", "y", "é"), ("b", "../z", "outside")]
    schema = "owner string, file_key string, body string"
    report = {r.file_key: r.status for r in replace_files(spark.createDataFrame(rows, schema), scratch).collect()}
    assert report == {"x/1": "written", "x/2": "written", "y": "written", "../z": "unsafe_key"}
    before = current_files(spark, scratch).collect()
    broken = spark.createDataFrame([("a", "x/1", "new"), ("b", "y", None)], schema).repartition(2).withColumn(
        "body", F.when(F.col("owner") == "b", F.raise_error(F.lit("lost"))).otherwise(F.col("body")))
    with pytest.raises(Exception):
        replace_files(broken, scratch)
    assert sorted(current_files(spark, scratch).collect()) == sorted(before)
    with open({r.file_key: r.path for r in before}["x/1"]) as f:
        assert f.read() == "one"
    replace_files(spark.createDataFrame([("a", "x/2", "2"), ("b", None, None)], schema), scratch)
    assert [r.file_key for r in current_files(spark, scratch).collect()] == ["x/2"]


def test_each_text_reaches_the_model_once(spark, scratch):
    # A made-up model that records its calls as files and fails for one text.
    class Recorder:
        name = "recorder"

        def summarize_batch(self, texts):
            for text in texts:
                with open(os.path.join(scratch, f"{text}-{uuid.uuid4().hex}"), "w"):
                    pass
            if "bad" in texts:
                raise RuntimeError("x" * 5000)
            return [{"summary_text": t} for t in texts]

    df = spark.createDataFrame([(t,) for t in ("a", "b", "bad", "c")], "text string").coalesce(1)
    got = {r.text: (r.status, r.error) for r in summarize(df, "text", Recorder()).collect()}
    assert sorted(name.split("-")[0] for name in os.listdir(scratch)) == ["a", "b", "bad", "c"]
    assert [got[t][0] for t in ("a", "b", "c")] == ["ok"] * 3
    assert got["bad"] == ("call_failed", "RuntimeError: " + "x" * 5000)


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    assert read_table_or_empty(spark, os.path.join(scratch, "none"), "a int").count() == 0
    with open(os.path.join(scratch, "broken.parquet"), "w") as f:
        f.write("not a Parquet file")
    with pytest.raises(Exception):
        read_table_or_empty(spark, scratch, "a int").collect()


def test_summarize_isolates_failures(spark):
    # A made-up transport: fails for texts containing "boom", else echoes.
    def transport(payload: bytes):
        text = json.loads(payload)["inputs"]
        if "boom" in text:
            return 424, '{"ErrorCode": "CLIENT_ERROR_FROM_MODEL"}'
        return 200, json.dumps([{"summary_text": text}] if "list" in text
                               else {"summary_text": text[:3]})
    df = spark.createDataFrame([("1", "hello"), ("2", "boom"), ("3", "a list")],
                               "id string, text string")
    got = {r.id: (r.status, r.summary) for r in
           summarize(df, "text", EndpointSummarizer(transport), partitions=2).collect()}
    assert got == {"1": ("ok", "hel"), "2": ("model_error", None), "3": ("bad_reply", None)}


def test_results_csv_round_trip_keeps_nulls_empties_and_newlines(spark, scratch):
    # Made-up results with the awkward values the CSV must preserve.
    rows = [("p1", 'a, "quoted"\nline', " padded ", "NA", "m1"),
            ("p2", "", None, "x\r\ny", "m1"),
            ("p3", "back\\slash", "h", None, "m2")]
    df = spark.createDataFrame(rows, "pair_id string, article string, highlights string, "
                                     "model_summary string, model string")
    write_results_csv(df, scratch)
    back = {r.pair_id: tuple(r) for r in read_results_csv(spark, scratch).collect()}
    assert back == {r[0]: r for r in rows}
    subset = read_results_csv(spark, scratch, ["pair_id", "model"]).collect()
    assert len(subset) == 3 and len(subset[0]) == 2
    # Writing one model again leaves the other as it was.
    write_results_csv(df.filter("pair_id = 'p2'"), scratch)
    assert {r.pair_id for r in read_results_csv(spark, scratch).collect()} == {"p2", "p3"}


def test_exported_objects_read_back_whole(spark, sf_small, scratch):
    from newsflow.sources.objects import read_object_folder, read_objects_by_key
    staged = collection.collect_news(spark, sf_small)
    report = enrichment.run_export_staged_json(staged, scratch)
    written = report.filter("status = 'written'").select(F.col("file_key").alias("object_key"))
    keys = {r.object_key for r in written.collect()}
    folder = read_object_folder(spark, scratch)
    listed = {r.object_key: bytes(r.body) for r in folder.collect()}
    visible = {k for k in keys if not any(p.startswith((".", "_")) for p in k.split("/"))}
    assert set(listed) == visible
    by_key = {r.object_key: r for r in read_objects_by_key(written, scratch).collect()}
    assert set(by_key) == keys and all(r.status == "ok" for r in by_key.values())
    for k in visible:
        assert bytes(by_key[k].body) == listed[k]
    odd = spark.createDataFrame([("none",), ("2026-04-01",)], "object_key string")
    os.makedirs(os.path.join(scratch, "2026-04-01"), exist_ok=True)
    got = {r.object_key: r.status for r in read_objects_by_key(odd, scratch).collect()}
    assert got["none"] == "missing" and got["2026-04-01"] not in ("ok", "missing")  # a folder
    month = read_object_folder(spark, scratch, "2026-04")
    assert all(r.object_key.startswith("2026-04") for r in month.collect())


def test_corpus_csv_reads_extra_columns_and_subsets(spark, scratch):
    from newsflow.sources.csv_results import read_csv_table
    # A made-up corpus file with an extra column and a quoted multi-line field.
    path = os.path.join(scratch, "corpus.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,article,highlights,extra\n1,"line one\nline two","a, b",x\n2,,"",y\n')
    rows = {r.id: r for r in read_csv_table(spark, path).collect()}
    assert rows["1"].article == "line one\nline two" and rows["1"].highlights == "a, b"
    assert rows["2"].article is None and rows["2"].highlights == ""
    assert read_csv_table(spark, path, ["id", "extra"]).columns == ["id", "extra"]


def test_paths_without_a_scheme_are_on_the_default_file_system(spark, scratch):
    from newsflow.session import resolved_root
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    kept = conf.get("fs.defaultFS")
    assert resolved_root(spark, scratch) == scratch
    conf.set("fs.defaultFS", "hdfs://shared:8020")
    try:
        assert resolved_root(spark, "/data/out") == "hdfs://shared:8020/data/out"
        assert resolved_root(spark, "s3a://b/out") == "s3a://b/out"
    finally:
        conf.set("fs.defaultFS", kept)
