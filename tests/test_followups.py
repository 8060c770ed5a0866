"""Rejected documents are settled by newer versions only, whatever the order and split of deliveries."""

from feedkeeper.sources import schemas
from feedkeeper.streaming import followups, ingest
from feedkeeper.streaming.topic import finish


def test_open_documents_are_kept_from_run_to_run(spark, scratch):
    sink, table = ingest.sink_under(f"{scratch}/state"), f"{scratch}/versions"

    def run(*rows):
        docs = [(i, v, "f", f"message {v}", key) for i, v, key in rows]
        spark.createDataFrame(docs, schemas.DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        finish(followups.follow_rejects(spark, f"{scratch}/feed", sink, table))
        return {r["id"]: tuple(r)[1:] for r in followups.read_followups(spark, table).collect()}

    assert run(("a", 5, None), ("a", 5, None), ("b", 1, "k1"), ("c", 9, None)) == {"a": (1, 5, None), "c": (1, 9, None)}
    # An older version settles nothing; empty text is a key.
    assert run(("a", 3, "k3"), ("c", 11, ""), ("c", 10, "k10")) == {"a": (1, 5, None), "c": (1, 9, 10)}
    # A newer rejection opens a document again, and a late one may show that it was rejected at all.
    assert run(("c", 12, None), ("a", 7, "k7"), ("b", 0, None)) == {"a": (1, 5, 7), "b": (1, 0, 1), "c": (2, 12, None)}
    assert [r["id"] for r in followups.open_documents(spark, table).collect()] == ["c"]
    assert {r["ID"]: r["version"] for r in sink.read_tracker(spark).collect()} == {"k1": 1, "k3": 3, "": 11, "k10": 10, "k7": 7}
