"""What must hold when tables are folders, streams restart, and documents are nearly right."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedkeeper.functions import payloads, timestamps
from feedkeeper.operators import topics
from feedkeeper.plans import raw, streams
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import read_batches
from feedkeeper.sources.tables import read_table
from feedkeeper.streaming import ingest, positions
from feedkeeper.streaming.topic import finish, read_sink, run_topic
from helpers import assert_same, spark_rows


def land(spark, folder, rows, schema=schemas.DOCS):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def doc(i, version, key="k"):
    return (f"doc-{i}", version, "a/b/error.log", "m", key)


@pytest.mark.parametrize(
    "job",
    [streams.topic_subscribe, streams.topic_restart, streams.ingest_raw_topic, streams.reject_summary, streams.collection_mirror]
    + [lambda s, d: streams.ingest_topic(s, d, available_now=True)],
)
def test_streams_read_tables_that_are_folders(spark, data_root, scratch, job):
    folder = os.path.join(data_root, "sf0.001")
    for table in ("doc_feed", "raw_docs", "log_docs", "topics", "topic_checkpoints"):
        read_table(spark, folder, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    expected = spark_rows(job(spark, folder))
    assert expected
    assert_same(spark_rows(job(spark, scratch)), expected)


def test_streams_with_new_checkpoints_keep_each_others_rows(spark, scratch):
    for n in (1, 2):
        land(spark, f"{scratch}/feed{n}", [doc(n, n, f"k{n}")])
        sink = ingest.TrackerSink(f"{scratch}/tracker", f"{scratch}/rejects", f"{scratch}/checkpoint{n}")
        finish(ingest.ingest_topic(spark, f"{scratch}/feed{n}", sink, "*", schemas.DOC_FIELDS))
    assert {r["ID"] for r in sink.read_tracker(spark).collect()} == {"k1", "k2"}


def test_backlog_in_several_runs_and_from_a_start(spark, scratch):
    for n in range(1, 5):
        land(spark, f"{scratch}/feed", [doc(n, n, f"k{n}")])
    sink = ingest.sink_under(f"{scratch}/state")
    query = finish(ingest.ingest_topic(spark, f"{scratch}/feed", sink, "*", schemas.DOC_FIELDS, max_files_per_trigger=1, after=1))
    assert len([p for p in query.recentProgress if p["numInputRows"]]) >= 3  # the first file holds nothing to read
    assert {r["ID"] for r in sink.read_tracker(spark).collect()} == {"k2", "k3", "k4"}


def test_topic_ids_that_look_alike_and_topics_without_a_query(spark, scratch):
    land(spark, f"{scratch}/feed", [doc(1, 1)])
    schema = schemas.DOCS["id"], schemas.DOCS["version"]
    for topic_id, q, count in (("a/b", "*", 1), ("a_b", "*", 1), ("none", None, 0)):
        sink = f"{scratch}/sink-{ord(topic_id[1])}"
        run_topic(spark, f"{scratch}/feed", sink, f"{scratch}/checkpoints", topic_id, q, ("id",))
        assert read_sink(spark, sink, type(schemas.DOCS)(list(schema))).count() == count


def test_restarted_topic_delivers_only_what_is_new(spark, scratch):
    def restart(checkpoint):
        finish(positions.resume(spark, f"{scratch}/feed", "t/1", "*", 5, f"{scratch}/sink", f"{scratch}/saves", f"{scratch}/{checkpoint}"))
        return positions.last_position(spark, f"{scratch}/saves", "t/1")

    land(spark, f"{scratch}/feed", [doc(1, 100), doc(0, 3)])
    assert restart("first") == 100
    land(spark, f"{scratch}/feed", [doc(3, 120)])
    assert restart("second") == 120
    assert sorted(r["version"] for r in read_batches(spark, f"{scratch}/sink", schemas.DOCS).collect()) == [100, 120]


def test_late_documents_do_not_set_a_position_back(spark, scratch):
    write = positions._ResumeBatchWriter("errors", f"{scratch}/sink", f"{scratch}/saves", 5)
    for epoch, version in enumerate([100, 50]):
        write(spark.createDataFrame([doc(epoch, version)], schemas.DOCS), epoch)
    saves = positions.read_positions(spark, f"{scratch}/saves").collect()
    assert [r["checkpoint_version"] for r in saves] == [100, 100]


def valid(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(payloads.parse_object(F.col("t")).isNotNull()).collect()]


def test_only_whole_json_objects_are_documents(spark):
    bad = ['{"k":"v"}}', '{"k":"v"}{"x":1}', '{"k":"v"} junk }', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1},"w":{"b":2}', "[1]", "", "{", "1"]
    assert valid(spark, [*bad, ' {"k":"v"}\n', "{}"]) == [False] * len(bad) + [True, True]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.text("abü{}", max_size=3), st.integers(0, 9) | st.text("}{]", max_size=2)), st.text('}{],:" x1', min_size=1, max_size=4)), min_size=8, max_size=20))
def test_text_after_a_document_is_refused(spark, cases):
    texts = [json.dumps(document) + more for document, more in cases]
    assert valid(spark, texts) == [not more.strip(" ") for _, more in cases]


def test_lists_with_nulls_are_not_lists_of_strings(spark):
    rows = spark.createDataFrame([(x,) for x in ('["a",null]', "[null]", "[]", '["a"]', "[1]")], "t string")
    obj = payloads.parse_object(F.concat(F.lit('{"tags":'), "t", F.lit("}")))
    assert [r[0] for r in rows.select(payloads.string_list_member(obj, "tags")).collect()] == [None, None, [], ["a"], None]


def test_times_with_a_line_break_denote_nothing(spark):
    rows = spark.createDataFrame([("2024-03-16T10:50:55Z",), ("2024-03-16T10:50:55Z\n",), ("2024-03-16T10:50:55Z\r\n",)], "t string")
    found = [r[0] for r in rows.select(F.col("t").rlike(timestamps.ISO_Z)).collect()]
    assert found == [True, False, False]


def test_inferred_table_can_be_written_with_every_member(spark, scratch):
    payloads_ = ['{"timeStamp":"a","timestamp":1,"ID":"x"}', '{"TIMESTAMP":true}']
    land(spark, f"{scratch}/raw_docs.parquet", [(f"raw-{i}", i, p) for i, p in enumerate(payloads_)], schemas.RAW_DOCS)
    table = raw.raw_schema_inference(spark, scratch)
    table.write.parquet(f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert {c.lower() for c in back.columns} == {"id", "version", "id_2", "timestamp", "timestamp_2", "timestamp_3"}
    assert sorted(str(v) for r in back.collect() for v in r if v is not None) == sorted(["raw-0", "raw-1", "0", "1", "a", "1", "x", "True"])


def test_no_number_of_topics_is_refused(spark):
    settings = spark.range(1001).selectExpr("CAST(id AS STRING) topic_id", "'*' q", "'*' fl", "500 rows", "1000L interval_ms")
    assert len(topics.load_topics(settings)) == 1001


def test_a_stop_between_saving_and_committing_loses_nothing(spark, scratch, monkeypatch):
    """The position is saved, but the batch isn't committed; the restart repeats it and more arrives meanwhile."""

    def restart():
        checkpoint = f"{scratch}/checkpoint"
        finish(positions.resume(spark, f"{scratch}/feed", "errors", "*", 5, f"{scratch}/sink", f"{scratch}/saves", checkpoint))

    land(spark, f"{scratch}/feed", [doc(i, 100 + i) for i in range(8)])
    save = positions.save_progress

    def save_then_stop(*args, **kwargs):
        save(*args, **kwargs)
        raise RuntimeError("made-up failure for the test, after the position was saved")

    monkeypatch.setattr(positions, "save_progress", save_then_stop)
    with pytest.raises(Exception):
        restart()
    assert positions.last_position(spark, f"{scratch}/saves", "errors") == 107
    monkeypatch.undo()
    land(spark, f"{scratch}/feed", [doc(1, 50), doc(2, 300), doc(3, 4)])
    restart()
    restart()
    found = sorted(r["version"] for r in read_batches(spark, f"{scratch}/sink", schemas.DOCS).collect())
    assert found == [50, *range(100, 108), 300]
