"""Pages survive the round trip through web archives, also with record marks inside payloads."""

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from clickstar.llm import archives

# Made-up pages; some payloads imitate archive records, with a false length or a right one.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: {}\r\n\r\n"
HTML = [None, "", "<p>é</p>", "x\r\n\r\n" + FAKE.format(5) + "hello\r\n\r\nrest", "y\r\n\r\n" + FAKE.format(10 ** 6),
        "\r\n\r\nWARC/1.0\r\n", "\r\n\r\n" * 3, "z" * 200_000, "a\r\n\r\n" + FAKE.format(3) + "abc", "<p>é</p>", "tail\r\n",
        FAKE.format(3) + "abc", "WARC/1.0\r\n", "WARC/1.0\r\n" * 2 + "b", "WARC/1.0", "c\r\n\r\nWARC/1.0", "WARC/1.0\r\n\r\nWARC/1.0\r\n"]


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(params=["64k", "4k"])
def splits(spark, request):
    settings = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": "1k"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


@pytest.mark.parametrize("files", [1, 3])
def test_round_trip(spark, scratch, splits, files):
    rows = [(i, None if i % 7 == 0 else f"http://h/{i}\n", HTML[i % len(HTML)] if i % 3 else f"page {i} " * (i % 90)) for i in range(1, 400)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(files)
    path = os.path.join(scratch, f"warc-{files}")
    archives.write_archives(spark, pages, path)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", i))
    want = sorted((i, len((h or "").encode()), sha1(h), "response" if last[h or ""] == i else "revisit",
                   None if last[h or ""] == i else last[h or ""]) for i, _, h in rows)
    assert sorted(map(tuple, archives.archived_pages(spark, path).collect())) == want
    read = archives.read_archives(spark, path).collect()
    for r in read:
        with open(r["file"].removeprefix("file:"), "rb") as file:
            file.seek(r["at"])
            assert file.read(21) == b"WARC/1.0\r\nWARC-Type: "
    texts = {archives_id(r["record_id"]): (r["url"], r["payload"].decode()) for r in read if r["record_type"] == "response"}
    assert texts == {i: (u and u.replace("\n", "%0A"), h or "") for i, u, h in rows if last[h or ""] == i}


def archives_id(name):
    return int(name.removeprefix("<urn:page:").rstrip(">"))


def test_short_payloads_are_all_responses(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id int, url string, html string")
    archives.write_archives(spark, pages, os.path.join(scratch, "w"), revisit_from=3)
    got = {r["page_id"]: r["record_type"] for r in archives.archived_pages(spark, os.path.join(scratch, "w")).collect()}
    assert got == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_pages_without_page_id(spark, scratch):
    rows = [(1, "u", "a"), (None, "u", "b"), (None, None, "c"), (None, "u", "c"), (2, "u", "a"), (None, "u", "a"), (3, "u", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    archives.write_archives(spark, pages, os.path.join(scratch, "w"))
    got = [(r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"])
           for r in archives.archived_pages(spark, os.path.join(scratch, "w")).collect()]
    want = [(i, sha1(h), "revisit" if h == "a" and i != 2 else "response", 2 if h == "a" and i != 2 else None) for i, _, h in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id int, url string, html string, value string")
    archives.write_archives(spark, pages, os.path.join(scratch, "w"))
    assert archives.archived_pages(spark, os.path.join(scratch, "w")).count() == 0


def test_nothing_is_read_behind_damage(spark, scratch):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: {}\r\n\r\nabc\r\n\r\n"
    os.makedirs(scratch, exist_ok=True)
    with open(os.path.join(scratch, "a.warc"), "w", newline="") as file:
        file.write(record.format(1, 3) + record.format(2, 4) + record.format(3, 3))  # the second one is deliberately corrupted
    got = [r["page_id"] for r in archives.archived_pages(spark, os.path.join(scratch, "a.warc")).collect()]
    assert 1 in got and 3 not in got


def test_a_damaged_file_is_an_error_where_all_of_it_is_needed(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: {}\r\n\r\nabc\r\n\r\n"
    with open(os.path.join(scratch, "a.warc"), "w", newline="") as file:
        file.write(record.format(1, 3) + record.format(2, 4) + record.format(3, 3))  # the second one is deliberately corrupted
    with pytest.raises(RuntimeError, match="a.warc"):
        archives.archived_pages(spark, os.path.join(scratch, "a.warc"), whole=True)


def test_repeated_rows_and_page_ids(spark, scratch):
    rows = [(1, "u", "a"), (5, "u", "a"), (5, "u", "a"), (5, "u", "b"), (2, "u", "b"), (2, "u", "b")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    archives.write_archives(spark, pages, os.path.join(scratch, "w"))
    got = sorted((r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"])
                 for r in archives.archived_pages(spark, os.path.join(scratch, "w"), whole=True).collect())
    want = sorted((i, sha1(h), "response" if i == 5 else "revisit", None if i == 5 else 5) for i, _, h in rows)
    assert got == want


def test_many_empty_pages_at_usual_settings(spark, scratch):
    html = F.when(F.col("id") % 2 == 0, F.lit("")).otherwise(F.repeat(F.lit("p\r\n"), (F.col("id") * 7919 % 97).cast("int")))
    pages = spark.range(40_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h/"), "id").alias("url"), html.alias("html"))
    archives.write_archives(spark, pages.coalesce(1), os.path.join(scratch, "w"), revisit_from=1 << 30)
    read = archives.archived_pages(spark, os.path.join(scratch, "w"), whole=True)
    assert read.agg(F.count("*"), F.count_distinct("page_id")).first() == (40_000, 40_000)
