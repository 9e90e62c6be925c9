"""Web archives: what is written comes back, and damage is reported. All pages are made up."""

import glob
import hashlib
import struct

import pytest
import zstandard

from kpiloom.llm import web_archives

LONG = "<p>é" + "word " * 40


@pytest.fixture(scope="module")
def rows():
    pages = [(7, "http://a.example/1", LONG), (3, "http://a.example/2", LONG), (9, None, LONG), (None, " ", LONG)]
    pages += [(1, "u", "short"), (2, "u", "short"), (4, "u", None), (5, "u", ""), (6, "u", "x" * 3_000_000)]
    pages += [(8, "http://a.example/\r\nX: 1", "\r\n\r\nWARC/1.1\r\n"), (10, "u", "y" * 100), (10, "u", "y" * 100), (11, "u", "y" * 100), (12, "u", "z" * 99), (13, "u", "z" * 99)]
    return pages + [(i, f"http://b.example/{i}", f"<html><head><title>page {i}</title></head>" + f"<p>line {i % 7}</p>" * 9) for i in range(100, 400)]


def expected(rows):
    out = []
    for page, _, html in rows:
        payload = (html or "").encode()
        ids = [p for p, _, h in rows if h == html and p is not None]
        first = min(ids) if len(payload) >= 100 else None
        revisit = first is not None and (page is None or page > first)
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_pages_come_back(spark, rows, tmp_path):
    schema = "page_id long, url string, html string, digest string, first long, frame string"
    pages = spark.createDataFrame([(*r, "clash", 0, "clash") for r in rows], schema).repartition(3)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    assert in_order(web_archives.page_archives(spark, str(tmp_path)).collect()) == in_order(expected(rows))
    web_archives.write_archives(spark, pages, str(tmp_path / "archives"))
    found = web_archives.read_archives(spark, str(tmp_path / "archives")).collect()
    assert not [r for r in found if r.problem]
    texts = {(r.record_id, bytes(r.payload)) for r in found if r.record_type == "response"}
    assert texts == {(f"<urn:page:{'' if p is None else p}>", (h or "").encode()) for (p, _, h), e in zip(rows, expected(rows)) if e[3] == "response"}
    assert {r.url for r in found if r.record_id == "<urn:page:8>"} == {"http://a.example/X:1"}


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert web_archives.page_archives(spark, str(tmp_path)).collect() == []


def test_archives_lead_with_their_dictionary(spark, rows, tmp_path):
    pages = spark.createDataFrame(rows[15:], "page_id long, url string, html string").coalesce(1)
    web_archives.write_archives(spark, pages, str(tmp_path / "archives"))
    (file,) = glob.glob(str(tmp_path / "archives" / "part-*"))
    archive = open(file, "rb").read()
    magic, size = struct.unpack("<II", archive[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(archive[8 : 8 + size]))
    assert dictionary.dict_id() > 0
    first = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(archive[8 + size :])
    assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"</p>\r\n\r\n")


def test_damage_is_reported(spark, tmp_path):
    good = web_archives.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    records = [good, good.replace(b"WARC/1.1", b"WARC/9"), good.replace(b"payload", b"pay"), good.replace(b"payload", b"pAyload"), good.replace(b"WARC-Date", b"Date"), good]
    frames = [zstandard.compress(r) for r in records]
    (tmp_path / "a.warc.zst").write_bytes(b"".join([*frames, frames[0][:-9]]))
    found = web_archives.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    problems = [r.problem for r in found]
    assert [p is None for p in problems] == [True, False, False, False, False, True, False]
    assert "version" in problems[1] and "Content-Length" in problems[2] and "digest" in problems[3] and "warc-date" in problems[4] and "cut off" in problems[6]
