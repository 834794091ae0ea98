"""Archives written and read back. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from roadledger.llm.web_archive import (
    look_up,
    read_records,
    url_key,
    with_contents,
    write_archives,
    write_index,
)


def expected(pages):
    """(id, bytes, digest, type, refers to) of every page, from the definition."""
    first, out = {}, []
    for i, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        body = (html or "").encode()
        original = first.setdefault(body, i) if len(body) >= 100 else i
        revisit = original != i
        out.append((i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if revisit else "response", original if revisit else None))
    return sorted(out, key=repr)


def test_address_keys():
    assert url_key("https://www.Example.org:8080/a/b?c=d e#top") == "org,example,www:8080)/a/b?c=d%20e"
    assert url_key("http://example.org") == "org,example)/"
    assert [url_key(u) for u in (None, "", "/no/host\n", "http://[half")] == ["", "", "/no/host", "http://%5Bhalf"]


def test_round_trip(spark, tmp_dir, data_root):
    long, head = "<p>é😀</p>" * 20, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        (1, "http://a.org/1", long), (2, "http://a.org/1", long), (3, None, long), (4, "http://b.org/", None), (5, "http://b.org/", ""),
        (6, "http://a.org/short", "x" * 99), (7, "http://a.org/short", "x" * 99), (8, "bad\r\nurl: 1", head * 9), (9, "http://[half", head * 9),
        (10, "http://a.org/big", "y" * 3_000_000), (-5, "http://a.org/1", "z" * 100), (None, "http://a.org/1", "z" * 100), (None, None, None),
    ]
    pages += [(i, "http://same.org/", f"{i % 3}" * 200) for i in range(100, 400)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    captures = write_archives(table.repartition(3), f"{tmp_dir}/archives", archive=2000)
    files = write_index(captures, f"{tmp_dir}/index", lines=7)
    archives = list(Path(tmp_dir, "archives").glob("*.warc.gz"))
    assert len(archives) > 3 and all(gzip.decompress(a.read_bytes()).startswith(b"WARC/1.1\r\n") for a in archives)

    known = table.where("page_id is not null")
    read = read_records(look_up(known, files, f"{tmp_dir}/index"), f"{tmp_dir}/archives")
    everything = read_records(captures, f"{tmp_dir}/archives")
    assert sorted((tuple(r)[:5] for r in everything.collect()), key=repr) == expected(pages)
    assert sorted((tuple(r)[:5] for r in read.collect()), key=repr) == [r for r in expected(pages) if r[0] is not None]
    assert {r.page_id: r.payload for r in with_contents(read).collect()} == {i: html or "" for i, _, html in pages if i is not None}

    def found(*urls):
        wanted = spark.createDataFrame([(u, None) for u in urls], "url string, page_id long")
        return sorted((r.page_id for r in look_up(wanted, files, f"{tmp_dir}/index").collect()), key=repr)

    assert found("https://a.org/1#x") == [-5, 1, 2, None]
    assert found("http://same.org", "http://none.org/") == list(range(100, 400))
    assert found(None) == [3, None]


def test_empty_table(spark, tmp_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = write_index(write_archives(pages, f"{tmp_dir}/a"), f"{tmp_dir}/i")
    assert read_records(look_up(pages, files, f"{tmp_dir}/i"), f"{tmp_dir}/a").collect() == []


def test_pages_of_the_corpus(spark, tmp_dir, data_root):
    pages = spark.read.parquet(str(data_root / "odd" / "pages.parquet"))
    files = write_index(write_archives(pages, f"{tmp_dir}/a"), f"{tmp_dir}/i")
    read = read_records(look_up(pages, files, f"{tmp_dir}/i"), f"{tmp_dir}/a", contents=False)
    rows = pages.select("page_id", "url", F.col("html")).collect()
    assert sorted((tuple(r)[:5] for r in read.collect()), key=repr) == expected(map(tuple, rows))
