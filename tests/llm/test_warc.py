import hashlib
import re

import pytest

from shopflow.llm import warc
from tests.llm.frames import table_rows


def expected(pages):
    stored = {}
    for page, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 1000:
            stored[data] = max(page, stored.get(data, page))
    rows = set()
    for page, _, html in pages:
        data = (html or "").encode()
        other = stored.get(data, page)
        rows.add((page, len(data), hashlib.sha1(data).hexdigest(), "response" if other == page else "revisit",
                  None if other == page else other))
    return rows


# Made-up pages: records, openings and header-like text inside of payloads.
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
ODD = [(1, "http://a.example/", None), (2, None, ""), (3, "http://b.example/ü x\r\nInjected: 1", "é" * 700),
       (4, "http://b.example/", "é" * 700), (5, "u", RECORD), (6, "u", RECORD * 40), (7, "u", "x\r\n\r\nWARC/1.0\r\n"),
       (8, "u", "WARC/1.0\r\nWARC/1.0\r\nContent-Length: 9999999\r\n\r\n"), (9, "u", "a" * 999), (10, "u", "a" * 999),
       (11, "u", "WARC/1.0\r\n" * 300), (12, "u", "WARC/1.0\r\n" * 300), (13, "u", "y" * 300_000 + RECORD),
       (14, "u", "\r\n\r\n"), (15, "u", "WWARC/1.0\r\nWARC/1.0\r"), (16, "u", "é" * 700),
       (17, "data:text/html," + "z" * 70_000, "after a long address")]


@pytest.mark.parametrize("part_bytes", ["128m", "20000"])
def test_round_trip(spark, data_root, part_bytes):
    pages = table_rows(data_root, "sf0.01", "pages", "page_id + 100, url, html") + ODD
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        rows = warc.archived_pages(frame, warc.fresh_subdir(spark, "archives")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(pages)
    assert {tuple(r) for r in rows} == expected(pages)


def test_records_stand_one_after_the_other(spark, tmp_path):
    frame = spark.createDataFrame(ODD, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(frame, str(tmp_path / "archives"))
    (file,) = (tmp_path / "archives").glob("part-*")
    data, at, ids = file.read_bytes(), 0, []
    while at < len(data):
        assert data.startswith(b"WARC/1.0\r\n", at)
        end = data.index(b"\r\n\r\n", at)
        header = data[at:end].decode()
        ids.append(int(re.search(r"WARC-Record-ID: <urn:page:(\d+)>", header)[1]))
        at = end + 4 + int(re.search(r"\r\nContent-Length: (\d+)$", header)[1])
        assert data[at:at + 4] == b"\r\n\r\n"
        at += 4
    assert sorted(ids) == [page for page, _, _ in ODD]


def test_repeated_rows_stay_as_many(spark):
    text, other = "a" * 1500, "b" * 1500
    pages = [(5, "u", text), (5, "u", text), (9, "u", text), (9, "u", text), (9, "u", other), (3, "u", other), (1, "u", "c")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS refers_to")
    rows = warc.archived_pages(frame, warc.fresh_subdir(spark, "archives")).collect()
    assert len(rows) == len(pages)
    assert {tuple(r) for r in rows} == expected(pages)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(none, warc.fresh_subdir(spark, "archives")).count() == 0
