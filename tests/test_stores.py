"""Trackers in SQL stores, up to the statements and values that reach the store."""

import glob
import json

import pytest

from feedkeeper.sources import schemas
from feedkeeper.sources.dbapi import upsert_rows, upsert_statement
from feedkeeper.sources.jdbc import _merge, merge_statement
from feedkeeper.streaming import ingest


def recording_connection(folder):
    """Opens connections, made up for the test, that keep each committed batch as a file in ``folder``."""

    def connect():
        import json
        import uuid

        class Connection:
            sent = []

            def cursor(self):
                return self

            def executemany(self, statement, rows):
                self.sent = [statement, rows]

            def commit(self):
                with open(f"{folder}/{uuid.uuid4().hex}.json", "w") as file:
                    json.dump(self.sent, file)

            def close(self):
                self.sent = None

        return Connection()

    return connect


def committed(folder):
    return [json.load(open(path)) for path in glob.glob(f"{folder}/*.json")]


def test_upsert_sends_the_newest_row_of_each_key_in_batches(spark, scratch):
    rows = [(f"k{i % 25}", "metadata", "{}", i) for i in range(100)]
    upsert_rows(spark.createDataFrame(rows, schemas.TRACKER).coalesce(1), recording_connection(scratch), upsert_statement("logs.TRACKER"), 10)
    batches = committed(scratch)
    assert {statement for statement, _ in batches} == {"UPSERT INTO logs.TRACKER (ID, KIND, PAYLOAD, VERSION) VALUES (?, ?, ?, ?)"}
    assert max(len(sent) for _, sent in batches) <= 10
    assert sorted(tuple(row) for _, sent in batches for row in sent) == sorted((f"k{i}", "metadata", "{}", 75 + i) for i in range(25))


def test_topic_is_followed_into_a_store(spark, scratch, tmp_path):
    docs = [("a", 1, "x/error.log", "m", "t1"), ("b", 2, "x/error.log", "m", "t1"), ("c", 3, "x/error.log", "m", None), ("d", 4, "x/access.log", "m", "t2")]
    spark.createDataFrame(docs, schemas.DOCS).write.parquet(f"{scratch}/feed")
    connect, statement = recording_connection(str(tmp_path)), upsert_statement("TRACKER")
    query = ingest.ingest_topic_into(
        spark, f"{scratch}/feed", f"{scratch}/rejects", f"{scratch}/checkpoint", "file:*/error.log", ["id", "timeStamp"],
        lambda rows: upsert_rows(rows, connect, statement),
    )
    query.awaitTermination()
    assert [row for _, sent in committed(tmp_path) for row in sent] == [["t1", "metadata", '{"id":"b","timeStamp":"t1"}', 2]]
    assert ingest.read_batches(spark, f"{scratch}/rejects", schemas.REJECTS).count() == 1


def test_own_merge_statement_names_both_tables():
    assert _merge("T", "T_STAGE", "UPSERT INTO {table} SELECT * FROM {staging}") == "UPSERT INTO T SELECT * FROM T_STAGE"
    assert _merge("T", "T_STAGE", None) == merge_statement("T", "T_STAGE")
    with pytest.raises(ValueError):
        upsert_statement("T; DROP TABLE T")
