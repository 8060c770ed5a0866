"""Past states of a tracker, with compactions, repeated batches and batches of a stream."""

from feedkeeper.operators import tracker, tracker_times
from feedkeeper.sources import schemas
from feedkeeper.sources.batches import read_labelled
from feedkeeper.streaming import ingest
from feedkeeper.streaming.topic import finish


def entries(spark, *rows):
    return spark.createDataFrame([(k, "metadata", f'{{"v":{v}}}', v) for k, v in rows], schemas.TRACKER)


def state(df):
    return {r["ID"]: r["version"] for r in df.collect()}


def test_past_states_equal_the_batches_written_by_then(spark, scratch):
    path = f"{scratch}/tracker"
    batches = [[("a", 1), ("b", 5)], [("a", 3), ("b", 4)], [("c", 2)], [("a", 2), ("c", 9)]]
    for day, rows in enumerate(batches, 1):
        tracker_times.append_at(entries(spark, *rows), path, f"batch-{day}", f"2024-01-0{day} 12:00:00")
        if day in (2, 3):
            tracker.compact_new_batches(spark, path)
    tracker_times.append_at(entries(spark, *batches[0]), path, "batch-1", "2024-02-01 00:00:00")  # repeated after a failure
    as_of = lambda time: state(tracker_times.read_as_of(spark, path, time))
    assert as_of("2024-01-01 11:59:59") == {}
    assert as_of("2024-01-01 12:00:00") == {"a": 1, "b": 5}
    assert as_of("2024-01-02 12:00:00") == {"a": 3, "b": 5}
    assert as_of("2024-01-03 23:00:00") == {"a": 3, "b": 5, "c": 2}
    assert as_of("2025-01-01 00:00:00") == {"a": 3, "b": 5, "c": 9} == state(tracker.read(spark, path))


def test_past_reads_start_from_a_compacted_view(spark, scratch, monkeypatch):
    path, opened = f"{scratch}/tracker", []
    for day in (1, 2, 3):
        tracker_times.append_at(entries(spark, ("a", day)), path, f"batch-{day}", f"2024-01-0{day} 00:00:00")
        tracker.compact_new_batches(spark, path)

    def noted(spark, table, schema, labels):
        labels = list(labels)
        opened.extend(x for x in labels if table == path)
        return read_labelled(spark, table, schema, labels)

    monkeypatch.setattr(tracker, "read_labelled", noted)
    assert state(tracker_times.read_as_of(spark, path, "2024-01-02 00:00:00")) == {"a": 2} and opened == []


def test_streams_list_the_times_of_their_batches(spark, scratch):
    sink = ingest.sink_under(f"{scratch}/state")
    spark.createDataFrame([("d", 1, "f", "m", "k")], schemas.DOCS).write.parquet(f"{scratch}/feed")
    finish(ingest.ingest_topic(spark, f"{scratch}/feed", sink, "*", schemas.DOC_FIELDS, written=tracker_times.timed(sink.tracker)))
    assert state(tracker_times.read_as_of(spark, sink.tracker, "2020-01-01 00:00:00")) == {}
    assert state(tracker_times.read_as_of(spark, sink.tracker, "2999-01-01 00:00:00")) == {"k": 1}
