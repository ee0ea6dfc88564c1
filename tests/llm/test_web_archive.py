"""Web archives: what is written comes back, whole and by URL."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from tonetide.llm import web_archive
from tonetide.llm.web_archive import look_up, read_archives, read_index, url_key, write_archives, write_index

SCHEMA = "page_id long, url string, html string, id string"


def made_up_pages() -> list[tuple]:
    rng = random.Random(1)
    rows = [(i, f"http://h{i % 7}.example/p/{i % 50}", f"<p>{rng.randrange(60)} é\r\n\r\nWARC/1.1\0</p>", "x") for i in range(300)]
    big = "".join(rng.choices("abcdefgh", k=1 << 16)) * 257  # over 16 MiB
    return rows + [
        (1000, None, None, None),
        (1001, "not a url\r\nX: 1", "", "y"),
        (1002, "http://[bad", big, "y"),
        (1003, "http://h1.example/p/1", big, "y"),
    ]


def test_round_trip(spark, tmp_path):
    pages = made_up_pages()
    path = str(tmp_path)
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(5), f"{path}/records")
    write_index(read_archives(spark, f"{path}/records"), f"{path}/index", block=20)
    first: dict = {}
    for i, _, html, _ in sorted(pages):
        first.setdefault(html or "", i)
    got = {int(r.id): r for r in read_index(spark, f"{path}/index").collect()}
    assert len(got) == len(pages)
    for i, url, html, _ in pages:
        data = (html or "").encode()
        r = got[i]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.record_type == ("response" if first[html or ""] == i else "revisit")
        assert r.refers_to == (None if first[html or ""] == i else str(first[html or ""]))
    urls = ["https://h3.example:80/p/3#top", "http://h1.example/p/1", "http://nowhere.example/"]
    found = look_up(spark, f"{path}/records", f"{path}/index", urls).collect()
    wanted = {i: h for i, u, h, _ in pages if u in ("http://h3.example/p/3", "http://h1.example/p/1")}
    assert {int(r.id) for r in found} == set(wanted) and 1003 in wanted
    assert all(r.record_type == "revisit" or r.payload.decode() == wanted[int(r.id)] for r in found)


def test_look_up_reads_no_whole_archive(spark, tmp_path):
    write_archives(spark.createDataFrame(made_up_pages()[:20], SCHEMA).coalesce(1), f"{tmp_path}/records")
    write_index(read_archives(spark, f"{tmp_path}/records"), f"{tmp_path}/index")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, 10)  # reading a longer file whole is an error
    try:
        (row,) = look_up(spark, f"{tmp_path}/records", f"{tmp_path}/index", ["http://h3.example/p/3"]).collect()
    finally:
        spark.conf.unset(limit)
    assert row.payload.decode() == made_up_pages()[3][2]


def test_look_up_where_only_spark_can_open_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "_can_seek", lambda path: False)
    write_archives(spark.createDataFrame(made_up_pages()[:20], SCHEMA).coalesce(1), f"{tmp_path}/records")
    write_index(read_archives(spark, f"{tmp_path}/records"), f"{tmp_path}/index")
    (row,) = look_up(spark, f"{tmp_path}/records", f"{tmp_path}/index", ["http://h3.example/p/3"]).collect()
    assert row.payload.decode() == made_up_pages()[3][2]


def test_files_are_plain_gzip(spark, tmp_path):
    write_archives(spark.createDataFrame(made_up_pages()[:20], SCHEMA).coalesce(1), f"{tmp_path}/records")
    (file,) = (tmp_path / "records").glob("part-*")
    assert gzip.decompress(file.read_bytes()).count(b"WARC-Record-ID") == 20


def test_keys():
    assert url_key("http://a.b.example/x?y=1#z") == "example,b,a)/x?y=1"


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/records")
    write_index(read_archives(spark, f"{tmp_path}/records"), f"{tmp_path}/index")
    assert read_index(spark, f"{tmp_path}/index").count() == 0
    assert look_up(spark, f"{tmp_path}/records", f"{tmp_path}/index", ["http://a.example"]).count() == 0
