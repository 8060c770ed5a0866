"""Streams over a landing folder that the test fills file by file: restarts, splits, replays."""

import os
import time

import pytest
from pyspark.sql import types as T

from feedkeeper.operators import tracker
from feedkeeper.plans import streams
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import read_batches, write_batch
from feedkeeper.streaming import ingest, positions, volumes
from feedkeeper.streaming.topic import Trigger, deliver, finish, read_sink, subscribe


def land(spark, landing, rows, schema=schemas.DOCS):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def doc(i, file="svc/h/error.log", ts=None):
    return (f"d{i % 7}", i, file, f"message {i}", ts if ts is not None else f"2024-01-01T00:00:{i % 5:02d}Z")


def test_restart_resumes_without_loss_or_repeats(spark, scratch):
    landing, sink, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(spark, landing, [doc(i) for i in range(10)] + [doc(3)])  # a repeated delivery
    for _ in range(2):  # second run finds nothing new
        finish(deliver(subscribe(spark, landing, where="file:*/error.log", fields=("id",)), sink, ck))
    assert read_sink(spark, sink, T.StructType([schemas.DOCS["id"], schemas.DOCS["version"]])).count() == 11
    land(spark, landing, [doc(i) for i in range(10, 15)] + [doc(99, file="svc/h/app.log")])
    finish(deliver(subscribe(spark, landing, where="file:*/error.log", fields=("id",)), sink, ck))
    out = spark.read.parquet(sink)
    assert out.count() == 16 and out.where("version = 3").count() == 2


def test_two_topic_ids_keep_separate_positions(spark, scratch):
    landing = f"{scratch}/in"
    land(spark, landing, [doc(i) for i in range(5)])
    finish(deliver(subscribe(spark, landing, fields=("id",)), f"{scratch}/a", f"{scratch}/ck/a"))
    land(spark, landing, [doc(i) for i in range(5, 8)])
    finish(deliver(subscribe(spark, landing, fields=("id",)), f"{scratch}/b", f"{scratch}/ck/b"))
    finish(deliver(subscribe(spark, landing, fields=("id",)), f"{scratch}/a", f"{scratch}/ck/a"))
    assert spark.read.parquet(f"{scratch}/a").count() == 8
    assert spark.read.parquet(f"{scratch}/b").count() == 8


def test_start_position_skips_older_versions(spark, scratch):
    landing = f"{scratch}/in"
    land(spark, landing, [doc(i) for i in range(10)])
    finish(deliver(subscribe(spark, landing, after=6, fields=("id",)), f"{scratch}/o", f"{scratch}/ck"))
    assert sorted(r["version"] for r in spark.read.parquet(f"{scratch}/o").collect()) == [7, 8, 9]


def test_ingest_split_order_and_repeats_give_one_tracker(spark, scratch):
    rows = [doc(i) for i in range(40)] + [doc(40, ts=None), ("n1", 41, "svc/h/error.log", "no key", None)]
    rows[-2] = ("n0", 40, "svc/h/error.log", "no key", None)
    odd = [r for r in rows if r[1] % 2]
    even = [r for r in rows if not r[1] % 2]
    landing = f"{scratch}/in"
    for part in (odd, even, odd):
        land(spark, landing, part)
    sink = ingest.sink_under(f"{scratch}/state")
    finish(ingest.ingest_topic(spark, landing, sink, "file:*/error.log", schemas.DOC_FIELDS, max_files_per_trigger=1))
    expected = tracker.resolve(tracker.tracker_rows(spark.createDataFrame(rows, schemas.DOCS)))
    got = sink.read_tracker(spark)
    assert sorted(got.collect()) == sorted(expected.collect())
    rejects = sink.read_rejects(spark).collect()
    assert sorted(r["id"] for r in rejects) == ["n0", "n1"] and {r["reason"] for r in rejects} == {"missing_key"}


def test_field_list_without_key_is_refused_before_start(spark, scratch):
    landing = f"{scratch}/in"
    land(spark, landing, [doc(1)])
    sink = ingest.sink_under(f"{scratch}/state")
    with pytest.raises(ValueError, match="timeStamp"):
        ingest.ingest_topic(spark, landing, sink, "*", ["id", "file"])
    assert not os.path.exists(f"{scratch}/state")
    assert not spark.streams.active


def test_replayed_epoch_does_not_double_rows(spark, scratch):
    """A batch written again under the same epoch (failure after write, before commit) changes nothing."""
    sink = ingest.sink_under(f"{scratch}/state")
    sink.create(spark)
    writer = ingest._DocBatchWriter(sink, schemas.DOC_FIELDS, schemas.DEFAULT_KEY)
    batch = spark.createDataFrame([doc(1), doc(2), ("x", 3, "f", "m", None)], schemas.DOCS)
    writer(batch, 0)
    writer(batch, 0)
    assert tracker.read_rows(spark, sink.tracker).count() == 2
    assert read_batches(spark, sink.rejects, schemas.REJECTS).count() == 1


def test_poll_bounds_intake_per_run(spark, scratch):
    landing = f"{scratch}/in"
    for k in range(4):
        land(spark, landing, [doc(10 * k + i) for i in range(3)])
    query = deliver(
        subscribe(spark, landing, fields=("id",), max_files_per_trigger=1), f"{scratch}/o", f"{scratch}/ck", Trigger(200)
    )
    finish(query)
    runs = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(runs) == 4 and all(p["numInputRows"] == 3 for p in runs)
    assert spark.read.parquet(f"{scratch}/o").count() == 12


def test_poll_does_not_wait_between_runs_while_files_are_waiting(spark, scratch):
    for k in range(4):
        land(spark, f"{scratch}/doc_feed.parquet", [doc(10 * k + i) for i in range(3)])
    began = time.monotonic()
    assert streams.topic_poll(spark, scratch, interval_ms=30_000).count() == 12
    assert time.monotonic() - began < 30


def test_mirror_ignores_older_and_equal_versions(spark, scratch):
    landing, mirror = f"{scratch}/in", f"{scratch}/mirror"
    snapshot = spark.createDataFrame([("a", 5, "snap", "m", "t"), ("b", 1, "snap", "m", "t")], schemas.DOCS)
    ingest.seed_mirror(snapshot, mirror)
    land(spark, landing, [("a", 4, "old", "m", "t"), ("a", 5, "same", "m", "t"), ("b", 2, "new", "m", "t"), ("c", 1, "new", "m", "t")])
    finish(ingest.mirror_feed(spark, landing, mirror, f"{scratch}/ck"))
    got = {r["id"]: (r["version"], r["file"]) for r in ingest.read_mirror(spark, mirror).collect()}
    assert got == {"a": (5, "snap"), "b": (2, "new"), "c": (1, "new")}


def test_raw_ingest_sets_aside_and_upserts(spark, scratch):
    landing = f"{scratch}/in"
    # Made-up documents for the test; the last one is deliberately broken JSON.
    rows = [("r1", 1, '{"timeStamp": "k", "v": 1}'), ("r2", 2, '{"timeStamp": "k", "v": 2}'),
            ("r3", 3, '{"timeStamp": 3}'), ("r3", 3, '{"timeStamp": 3}'), ("r4", 4, "{bad")]
    land(spark, landing, rows, schemas.RAW_DOCS)
    sink = ingest.sink_under(f"{scratch}/state")
    finish(ingest.ingest_raw(spark, landing, sink))
    assert [(r["ID"], r["version"]) for r in sink.read_tracker(spark).collect()] == [("k", 2)]
    assert sorted((r["id"], r["reason"]) for r in sink.read_rejects(spark).collect()) == [
        ("r3", "non_string_key"), ("r4", "malformed_json")]


def test_failure_after_the_write_replays_the_batch_on_restart(spark, scratch):
    """The first run writes its batch, then fails before committing; the restart replays it exactly once."""
    from feedkeeper.streaming.topic import read_feed, select_topic

    landing = f"{scratch}/in"
    rows = [doc(i) for i in range(12)] + [("n0", 50, "svc/h/error.log", "no key", None)]
    land(spark, landing, rows)
    sink = ingest.sink_under(f"{scratch}/state")
    sink.create(spark)

    class FailAfterWrite(ingest._DocBatchWriter):
        def __call__(self, batch, epoch):
            super().__call__(batch, epoch)
            raise RuntimeError("made-up failure for the test, after the batch was written")

    stream = select_topic(read_feed(spark, landing), "file:*/error.log")
    failing = (
        stream.writeStream.foreachBatch(FailAfterWrite(sink, schemas.DOC_FIELDS, schemas.DEFAULT_KEY))
        .option("checkpointLocation", sink.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        finish(failing)
    finish(ingest.ingest_topic(spark, landing, sink, "file:*/error.log", schemas.DOC_FIELDS))
    expected = tracker.resolve(tracker.tracker_rows(spark.createDataFrame(rows, schemas.DOCS)))
    assert sorted(sink.read_tracker(spark).collect()) == sorted(expected.collect())
    assert read_batches(spark, sink.rejects, schemas.REJECTS).count() == 1


def test_sql_condition_and_console_preview(spark, scratch):
    from feedkeeper.streaming.topic import console_preview, read_feed, select_topic

    landing = f"{scratch}/in"
    land(spark, landing, [doc(i) for i in range(6)])
    odd = select_topic(read_feed(spark, landing), sql="version % 2 = 1 AND file RLIKE 'error'", fields=("id",))
    finish(deliver(odd, f"{scratch}/odd", f"{scratch}/ck"))
    assert sorted(r["version"] for r in spark.read.parquet(f"{scratch}/odd").collect()) == [1, 3, 5]
    finish(console_preview(subscribe(spark, landing, fields=("id",)), rows=3))


def test_compaction_between_runs_of_a_stream_changes_nothing_and_opens_fewer_files(spark, scratch):
    landing, sink = f"{scratch}/in", ingest.sink_under(f"{scratch}/topic")
    for start in (0, 10, 20):
        land(spark, landing, [doc(i) for i in range(start, start + 10)])
        finish(ingest.ingest_topic(spark, landing, sink, "*", ["id", "timeStamp"]))
        before = sorted(tuple(r) for r in sink.read_tracker(spark).collect())
        if start < 20:
            new = tracker.compact_new_batches(spark, sink.tracker)
            assert len(new) == (2 if start == 0 else 1)  # the first also covers the empty batch that made the table
            assert tracker.compact_new_batches(spark, sink.tracker) == []
            assert sorted(tuple(r) for r in sink.read_tracker(spark).collect()) == before
    assert {r[3] for r in before} == {25, 26, 27, 28, 29}
    opened = tracker.read_rows(spark, sink.tracker).inputFiles()
    assert {"compacted" in name for name in opened} == {True, False}
    assert len([name for name in opened if "compacted" not in name]) < len(spark.read.parquet(f"{sink.tracker}/batch=*").inputFiles())


def test_interrupted_compaction_is_ignored(spark, scratch):
    rows = [("k1", "metadata", "{}", 1), ("k2", "metadata", "{}", 2)]
    tracker.append(spark.createDataFrame(rows, schemas.TRACKER), scratch, "one")
    # A view without its list of covered batches: the compaction ended before it was complete.
    write_batch(spark.createDataFrame(rows[:1], schemas.TRACKER), f"{scratch}/compacted", "000000001-broken")
    assert tracker.read(spark, scratch).count() == 2
    assert tracker.compact_new_batches(spark, scratch) == ["one"]
    assert tracker.read(spark, scratch).count() == 2


def test_position_is_saved_with_each_written_batch(spark, scratch):
    landing, sink, saves = f"{scratch}/in", ingest.sink_under(f"{scratch}/topic"), f"{scratch}/saves"
    land(spark, landing, [doc(i) for i in range(8)] + [("late", 3, "svc/h/error.log", "no key", None)])

    def save(batch, label):
        positions.save_progress(batch, label, "errors", saves, 2)

    finish(ingest.ingest_topic(spark, landing, sink, "*", ["id", "timeStamp"], after=2, written=save))
    assert positions.last_position(spark, saves, "errors") == 7
    assert [r["id"] for r in sink.read_rejects(spark).collect()] == ["late"]


def test_catch_up_stopped_on_the_way_keeps_the_old_position(spark, scratch):
    landing, reached, saves = f"{scratch}/in", f"{scratch}/reached", f"{scratch}/saves"
    land(spark, landing, [doc(i, ts=f"k{i}") for i in (8, 9)])  # newer versions come in the first file
    land(spark, landing, [doc(i, ts=f"k{i}") for i in (3, 4)])
    sink = ingest.sink_under(f"{scratch}/t")
    runs = []

    def catch_up(checkpoint, runs_allowed):
        def written(batch, label):
            positions.save_progress(batch, label, "errors", reached, 2)
            runs.append(label)
            if len(runs) == runs_allowed:
                raise RuntimeError("stopped on the way")

        state = ingest.TrackerSink(sink.tracker, sink.rejects, f"{scratch}/{checkpoint}")
        query = ingest.ingest_topic(spark, landing, state, "*", ["id", "timeStamp"], max_files_per_trigger=1, after=2, written=written)
        positions.finish_catch_up(query, spark, "errors", reached, saves)

    with pytest.raises(Exception, match="stopped on the way"):
        catch_up("first", 1)
    assert positions.last_position(spark, saves, "errors") is None
    catch_up("second", None)
    assert positions.last_position(spark, saves, "errors") == 9
    assert {r["ID"] for r in sink.read_tracker(spark).collect()} == {"k3", "k4", "k8", "k9"}


def test_counts_follow_documents_that_move(spark, scratch):
    landing, tables = f"{scratch}/in", volumes.tables_under(f"{scratch}/volumes")
    first = [("a", 1, "x.log", "m", "2024-01-01T05:10:00Z"), ("b", 2, "x.log", "m", "2024-01-01T05:59:59Z"), ("c", 3, None, "m", "junk")]
    volumes.count_documents(spark.createDataFrame(first, schemas.DOCS), tables, "snapshot")

    def counts():
        return {(r["file"], r["hour"] and r["hour"].hour): r["documents"] for r in volumes.read_counts(spark, tables).collect()}

    assert counts() == {("x.log", 5): 2, (None, None): 1}
    land(spark, landing, [("a", 9, "y.log", "m", "2024-01-01 07:00:00"), ("b", 1, "old.log", "m", None), first[1]])
    finish(volumes.follow_feed(spark, landing, tables))
    assert counts() == {("x.log", 5): 1, ("y.log", 7): 1, (None, None): 1}
    land(spark, landing, [("a", 10, "y.log", "again", "2024-01-01 07:00:00"), ("a", 9, "y.log", "m", "2024-01-01 07:00:00")])
    finish(volumes.follow_feed(spark, landing, tables))  # resumes behind the first file
    assert counts() == {("x.log", 5): 1, ("y.log", 7): 1, (None, None): 1}
    again = spark.createDataFrame(first, schemas.DOCS)
    volumes.count_documents(again, tables, "repeated")
    volumes.count_documents(again, tables, "repeated")
    assert counts() == {("x.log", 5): 1, ("y.log", 7): 1, (None, None): 1}
