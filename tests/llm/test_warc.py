"""Archives: every page comes back from its record, and the index finds captures by URL."""

import base64
import gzip
import hashlib

import tarn.llm.warc as warc


def test_round_trip_and_look_up(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    pages = [tuple(r) for r in spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html").collect()]
    pages += [(9001, "http://www.example.com/a b?q=é\n", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"), (9002, None, None), (9003, "http://[bad", ""), (9004, "https://example.com/", pages[0][2]), (9005, "x" * 5000, "é" * 200_000)]
    pages += [(10_000 + i, "http://hot.example.com/", "same") for i in range(30)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), i)
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((i, len(body), digest, *(("response", None) if last[html or ""] == i else ("revisit", last[html or ""]))))
    got = warc.archive_pages(df, str(tmp_path / "w")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    found = warc.look_up(spark, str(tmp_path / "w/index"), str(tmp_path / "w/archives"), ["http://hot.example.com/", "http://www.example.com/a b?q=é\n", "http://none.example.com/"]).collect()
    assert {r["page_id"] for r in found} == {9001, *range(10_000, 10_030)}
    assert next(r["payload"] for r in found if r["page_id"] == 9001).decode() == pages[-35][2]
    assert [bytes(r["payload"]) for r in found if r["record_type"] == "response" and r["page_id"] > 9999] == [b"same"]
    # an archive is a valid sequence of records without the index, too
    for file in (tmp_path / "w/archives").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_small_payloads_are_not_revisits_and_empty_tables_work(spark, tmp_path):
    schema = "page_id long, url string, html string, last int"
    df = spark.createDataFrame([(1, "u", "ab", 1), (2, "u", "ab", 1), (3, "u", "abc", 1), (4, "u", "abc", 1), (4, "u", "abc", 1), (None, "u", "abc", 1)], schema)
    got = warc.archive_pages(df, str(tmp_path / "a"), least_bytes=3).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in got) == [("1", "response", None), ("2", "response", None), ("3", "revisit", 4), ("4", "response", None), ("4", "response", None), ("None", "revisit", 4)]
    assert warc.archive_pages(df.where("false"), str(tmp_path / "b")).collect() == []


def test_keys_sort_by_host():
    assert warc.reversed_host_key("https://www.News.example.com:8080/a?b=1") == "com,example,news:8080)/a?b=1"
    assert warc.reversed_host_key("http://example.com") == "com,example)/"
