"""Source log files put together again from their documents, one text per file and day."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedkeeper.functions.timestamps import normalize_instant
from feedkeeper.operators.latest import latest_per_key

NAMED_BYTES = 80  # a longer file name, each of its characters escaped, may be too long for a folder


CONTENTS = pa.schema(
    [("file", pa.string()), ("day", pa.date32()), ("lines", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()),
     ("volume", pa.int32()), ("start", pa.int64())]
)


def ordered_lines(docs: DataFrame, *first: str) -> DataFrame:
    """The lines of every log file and day (``name``, ``date``, ``message``), each day in one partition and in event order.

    ``file`` and ``day`` are names for folders and ``volume`` is the partition's number; partitions are in order of
    ``first``, then of file and day. Each document counts with its newest version; those without a file or a message are
    left out. Lines without a readable event time are a day of their own.
    """
    newest = latest_per_key(docs.select("id", "version", "file", "message", "timeStamp"), "id", ["version", "file", "message", "timeStamp"])
    happened = newest.where("file IS NOT NULL AND message IS NOT NULL").withColumn("at", normalize_instant(F.col("timeStamp")))
    folder = F.when(F.octet_length("file").between(1, NAMED_BYTES), F.col("file")).otherwise(F.sha2("file", 256))
    # Folder names are never null, so that the writer takes the rows in the order they have.
    lines = happened.select(
        F.coalesce(folder, F.lit("")).alias("file"), F.coalesce(F.to_date("at").cast("string"), F.lit("undated")).alias("day"),
        F.col("file").alias("name"), F.to_date("at").alias("date"), "message", "at", "version", "id",
    )
    placed = lines.repartition("file", "day").withColumn("volume", F.spark_partition_id())
    return placed.sortWithinPartitions(*first, "file", "day", "at", "version", "id")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, SHA-256 and place of each text, from its lines in order; only one batch is held at a time."""
    text, digest = None, hashlib.sha256()
    for batch in batches:
        ended = []
        for name, date, volume, message in zip(*(column.to_pylist() for column in batch.columns)):
            if text is None or (text["file"], text["day"], text["volume"]) != (name, date, volume):
                start = 0
                if text:
                    ended.append(text | {"sha256": digest.hexdigest()})
                    start = text["start"] + text["bytes"] if text["volume"] == volume else 0
                text = {"file": name, "day": date, "lines": 0, "bytes": 0, "volume": volume, "start": start}
                digest = hashlib.sha256()
            line = message.encode() + b"\n"
            digest.update(line)
            text["lines"] += 1
            text["bytes"] += len(line)
        yield pa.RecordBatch.from_pylist(ended, CONTENTS)
    if text:
        yield pa.RecordBatch.from_pylist([text | {"sha256": digest.hexdigest()}], CONTENTS)


def _write_texts(ordered: DataFrame, folders: list[str], target: str) -> None:
    """Write the messages, each followed by a newline, as one file per folder."""
    ordered.select(*folders, "message").write.partitionBy(*folders).option("maxRecordsPerFile", 0).option("lineSep", "\n").text(target)


def archive_log_files(docs: DataFrame, target: str) -> DataFrame:
    """Write each log file's text of each day to ``target``, and return what was written.

    Whole texts follow each other in a few large files, ``<target>/texts/volume=<n>/*.txt``, every message followed by a
    newline. The result (``file, day, lines, bytes, sha256, volume, start``) is kept as ``<target>/contents``: a text is
    the ``bytes`` bytes of its volume from byte ``start`` on. One task writes and hashes a text from start to end, reading it
    as a stream; a busy file is spread over tasks by its days.
    """
    schema = from_arrow_schema(CONTENTS)
    ordered = ordered_lines(docs, "volume").persist(StorageLevel.DISK_ONLY)
    try:
        _write_texts(ordered, ["volume"], f"{target}/texts")
        ordered.select("name", "date", "volume", "message").mapInArrow(_contents, schema).write.parquet(f"{target}/contents")
    finally:
        ordered.unpersist()
    return docs.sparkSession.read.schema(schema).parquet(f"{target}/contents")


def write_log_files(docs: DataFrame, target: str) -> None:
    """Write each text as a file of its own, ``<target>/file=<name>/day=<date>/*.txt``, for tools that read files.

    Meant for chosen log files: storage is slow with very many small files. Names that are empty or too long for a folder
    are written as their SHA-256.
    """
    _write_texts(ordered_lines(docs), ["file", "day"], target)
