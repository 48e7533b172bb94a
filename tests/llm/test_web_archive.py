"""Archives written and read back, in one piece and cut into many small blocks."""

import base64
import hashlib

import pytest

from reelcat.llm import web_archive

PAGES = "page_id long, url string, html string, digest string"
# Looks like a record, but stands inside pages.
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"


def made_pages():
    rows = [(i, f"http://a.org/{i}", "é" * (i * 37 % 200) + RECORD * (i % 4) + "end" * (i % 5)) for i in range(40)]
    rows += [(100, None, None), (101, "a\r\nb", ""), (102, "u", "WARC/1.0\r\n" * 50), (103, "u", "WARC/1.0\r\n" * 50), (104, "u", "x" * 3000)]
    return [(*row, "-") for row in rows]


@pytest.fixture(params=[None, "700"])
def block_size(spark, request):
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_pages_come_back(spark, tmp_path, block_size):
    path = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(made_pages(), PAGES).repartition(2), path)
    found = {r.page_id: r for r in web_archive.page_records(web_archive.read_archive(spark, path)).collect()}
    first, rows = {}, made_pages()
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        original = first.setdefault(data, page_id)
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if original == page_id:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", original, None)


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = [(1, None, "abc", "-"), (2, None, "abc", "-"), (3, None, "abcd", "-"), (4, None, "abcd", "-"), (None, None, "abcd", "-"), (3, None, "abcd", "-")]
    web_archive.write_archive(spark.createDataFrame(rows, PAGES), path, least_bytes=4)
    found = web_archive.page_records(web_archive.read_archive(spark, path)).collect()
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found)) == [
        (0, "revisit", 3), (1, "response", 0), (2, "response", 0), (3, "response", 0), (3, "response", 0), (4, "revisit", 3)]


def test_empty_and_broken_archives(spark, tmp_path):
    assert web_archive.archive_pages(spark.createDataFrame([], PAGES), str(tmp_path / "empty")).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "a.warc").write_bytes(RECORD.encode() + RECORD.replace("5", "500").encode())
    with pytest.raises(ValueError, match="break off"):
        web_archive.read_archive(spark, str(tmp_path / "broken"))
