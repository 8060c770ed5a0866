"""Archived log files: the written texts themselves, byte for byte."""

import datetime
import glob
import hashlib

from feedkeeper.operators.log_files import archive_log_files, write_log_files
from feedkeeper.sources import schemas

DAY = datetime.date(2024, 3, 15)


def archived(found, target):
    """Each text as its place in the archive gives it."""
    volumes = {}
    for volume in {r["volume"] for r in found}:
        (path,) = glob.glob(f"{target}/texts/volume={volume}/*.txt")
        volumes[volume] = open(path, "rb").read()
    assert sum(map(len, volumes.values())) == sum(r["bytes"] for r in found)
    return {(r["file"], r["day"]): volumes[r["volume"]][r["start"] : r["start"] + r["bytes"]] for r in found}


def test_texts_hold_the_messages_in_event_order(spark, scratch):
    long_name = "a/" + "ü*" * 60 + ".log"
    rows = [
        ("c", 3, "s/h/x.log", "third", "2024-03-15T10:00:01Z"),
        ("b", 2, "s/h/x.log", "second\r\nwith \"two\" lines ", "2024-03-15 10:00:00"),
        ("a", 2, "s/h/x.log", "", "1710496800000"),  # the same instant and version as b
        ("d", 9, "s/h/x.log", "next day", "2024-03-15T23:30:00-01:00"),
        ("e", 1, "s/h/x.log", "old", "2024-03-15T10:00:00Z"),
        ("e", 5, "s/h/x.log", None, "2024-03-15T10:00:00Z"),  # the newest version has no message
        ("f", 7, "s/h/x.log", "late", "junk"),
        ("g", 6, "s/h/x.log", "early", None),
        ("h", 1, None, "no file", "2024-03-15T10:00:00Z"),
        ("i", 1, "", "empty name", "2024-03-15T10:00:00Z"),
        ("j", 1, long_name, "long name", "2024-03-15T10:00:00Z"),
    ]
    expected = {
        ("s/h/x.log", DAY): "\nsecond\r\nwith \"two\" lines \nthird\n",
        ("s/h/x.log", DAY + datetime.timedelta(1)): "next day\n",
        ("s/h/x.log", None): "early\nlate\n",
        ("", DAY): "empty name\n",
        (long_name, DAY): "long name\n",
    }
    docs = spark.createDataFrame(rows * 2, schemas.DOCS)
    found = archive_log_files(docs, f"{scratch}/logs").collect()
    assert {(r["file"], r["day"]): (r["bytes"], r["sha256"]) for r in found} == {
        key: (len(text.encode()), hashlib.sha256(text.encode()).hexdigest()) for key, text in expected.items()
    }
    assert sum(r["lines"] for r in found) == 8
    assert archived(found, f"{scratch}/logs") == {key: text.encode() for key, text in expected.items()}
    write_log_files(docs, f"{scratch}/files")
    written = [open(path, "rb").read() for path in glob.glob(f"{scratch}/files/*/*/*.txt")]
    assert sorted(written) == sorted(text.encode() for text in expected.values())


def test_written_order_holds_in_large_texts(spark, scratch):
    docs = spark.range(60_000).selectExpr(
        "cast(id AS string) AS id", "id AS version", "concat('f', id % 3) AS file", "cast(id AS string) AS message",
        "cast(1710460800000 + (id * 7919) % 60000 AS string) AS timeStamp",
    )
    found = archive_log_files(docs, f"{scratch}/logs").collect()
    texts = archived(found, f"{scratch}/logs")
    write_log_files(docs, f"{scratch}/files")
    for name in ("f0", "f1", "f2"):
        (path,) = glob.glob(f"{scratch}/files/file={name}/day=2024-03-15/*.txt")
        text = open(path, "rb").read()
        assert text == texts[name, DAY]
        times = [int(line) * 7919 % 60000 for line in text.split()]
        assert len(times) == 20_000 and times == sorted(times)
        assert hashlib.sha256(text).hexdigest() == next(r["sha256"] for r in found if r["file"] == name)


def test_many_small_texts_share_files(spark, scratch):
    docs = spark.range(3000).selectExpr(
        "cast(id AS string) AS id", "id AS version", "concat('f', id % 1000) AS file", "repeat('é', int(id % 7)) AS message",
        "'2024-03-15T10:00:00Z' AS timeStamp",
    )
    found = archive_log_files(docs, f"{scratch}/logs").collect()
    texts = archived(found, f"{scratch}/logs")
    assert len(texts) == 1000 and len({r["volume"] for r in found}) <= 8
    assert all(texts[f"f{n}", DAY] == "".join("é" * (i % 7) + "\n" for i in range(n, 3000, 1000)).encode() for n in range(1000))


def test_nothing_to_archive(spark, scratch):
    assert archive_log_files(spark.createDataFrame([], schemas.DOCS), f"{scratch}/logs").count() == 0
