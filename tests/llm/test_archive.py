import glob
import gzip
import hashlib
import re

import pytest

from feedkeeper.llm import archive

LONG = "<p>" + "long enough to be revisited " * 50 + "é</p>"
ROWS = [
    (1, "http://a/1", LONG),
    (2, "http://a/2", LONG),
    (3, "http://a/3\r\nWARC-Type: revisit", LONG),
    (3, "http://a/3\r\nWARC-Type: revisit", LONG),
    (4, None, "short"),
    (5, "http://a/5", "short"),
    (6, "http://a/6", None),
    (7, "http://a/7", ""),
    (None, "http://a/8", LONG),
    (9, "http://a/9", "a record\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "inside" * 200),
]


@pytest.fixture
def written(spark, scratch):
    pages = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "page_id long, url string, html string, address string, largest int")
    archive.write_archive(pages, f"{scratch}/archive")
    return f"{scratch}/archive"


def test_records_come_back_with_their_whole_payload(spark, written):
    found = archive.read_archive(spark, written).collect()
    assert sorted((str(r["page_id"]), bytes(r["payload"]).decode()) for r in found) == sorted((str(i), html or "") for i, _, html in ROWS)
    for r in found:
        assert r["payload_digest"] == hashlib.sha1(r["payload"]).hexdigest() and r["payload_bytes"] == len(r["payload"])
    kinds = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in found}
    assert kinds == {
        1: ("revisit", 3), 2: ("revisit", 3), None: ("revisit", 3), **{k: ("response", None) for k in (3, 4, 5, 6, 7, 9)}
    }


def test_equal_payloads_are_stored_once(spark, written):
    assert archive.read_payloads(spark, written).count() == len({html or "" for _, _, html in ROWS})


def read_warc(data: bytes):
    """Split a WARC file into (header lines, block) by the length that each header gives."""
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert rest[length : length + 4] == b"\r\n\r\n"
        yield head.decode().split("\r\n"), rest[:length]
        data = rest[length + 4 :]


def test_exported_files_are_whole_warc_records(spark, written, scratch):
    archive.export_warc(spark, written, f"{scratch}/warc")
    files = glob.glob(f"{scratch}/warc/part-*.gz")
    records = [r for path in files for r in read_warc(gzip.open(path).read())]
    assert len(records) == len(ROWS) and all(head[0] == "WARC/1.1" for head, _ in records)
    held = sorted(block.split(b"\r\n\r\n", 1)[1].decode() for head, block in records if "WARC-Type: response" in head)
    assert held == sorted([LONG, LONG, "short", "short", "", "", ROWS[-1][2]])


def test_damaged_payloads_are_noticed(spark, scratch):
    spark.createDataFrame([("00", b"changed")], "address string, payload binary").write.parquet(f"{scratch}/payloads")
    with pytest.raises(Exception, match="does not match its address"):
        archive.read_payloads(spark, scratch).collect()


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert archive.read_archive(spark, f"{scratch}/none").count() == 0
