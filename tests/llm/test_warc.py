"""Archive round trip: records parse back to the pages that they came from."""

import base64
import hashlib

import pytest

from newsflow.llm import warc

PAGES = "page_id long, url string, html string, payload string, sha256 int"


def test_records_round_trip(spark, tmp_path):
    rows = [(5, "http://a", "<p>x</p>"), (3, "http://b", "<p>x</p>"), (9, None, "é\r\n\r\nWARC-Type: revisit\r\n"),
            (4, "http://c\r\nX: 1", None), (7, "u", ""), (None, "v", "<p>x</p>"), (8, "w", "same"), (8, "w", "same")]
    pages = spark.createDataFrame([(*r, "other", 1) for r in rows], PAGES).repartition(3)
    folder = str(tmp_path / "archive")
    warc.write_archive(spark, pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    found = warc.read_records(spark, folder).collect()
    expected = {}
    for page, url, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        response = page == min(same)
        expected[page] = (len(data), digest, "response" if response else "revisit",
                          None if response else min(same))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in found if r.page_id != 8}
    assert got == {k: v for k, v in expected.items() if k != 8}
    assert sorted((r.record_type, r.refers_to or 0) for r in found if r.page_id == 8) == [
        ("response", 0), ("revisit", 8)]
    restored = warc.restore_records(spark, folder).collect()
    assert sorted(bytes(r.payload) for r in restored) == sorted((h or "").encode() for _, _, h in rows)
    for r in restored:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert rest[length:] == b"\r\n\r\n"
        body = rest[:length].partition(b"\r\n\r\n")[2]
        assert body == (b"" if b"WARC-Type: revisit\r\n" in head + b"\r\n" else bytes(r.payload))


def test_small_payloads_are_responses_and_damage_is_found(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", "abc", "", 0) for i in range(3)], PAGES)
    folder = str(tmp_path / "small")
    warc.write_archive(spark, pages, folder, min_revisit_bytes=4)
    assert {r.record_type for r in warc.read_records(spark, folder).collect()} == {"response"}
    damaged = spark.read.parquet(f"{folder}/payloads").selectExpr("sha256", "cast('abd' as binary) payload").collect()
    spark.createDataFrame(damaged, "sha256 string, payload binary").write.mode("overwrite").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_records(spark, folder).collect()
    warc.write_archive(spark, pages.limit(0), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0
